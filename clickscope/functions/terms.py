"""Matching fields against lists of literal terms.

A list of terms means "contains any of them"; an empty list (after dropping
empty terms) is no constraint.  Terms are literal text, never patterns.
A literal term list becomes a balanced OR tree of ``contains`` tests, which
the parquet reader can use as a pushed filter and which stays shallow for long
lists.  Per-row term lists (one list per request) use ``exists`` over the array.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_terms(terms: Iterable[str] | None) -> list[str]:
    """Drop empty and repeated terms, keeping the first occurrence order."""
    out: list[str] = []
    for t in terms or []:
        if t is not None and t != "" and t not in out:
            out.append(t)
    return out


def _balanced_or(preds: list[Column]) -> Column:
    while len(preds) > 1:
        nxt = [preds[i] | preds[i + 1] for i in range(0, len(preds) - 1, 2)]
        if len(preds) % 2:
            nxt.append(preds[-1])
        preds = nxt
    return preds[0]


def lower_each(text: Column) -> Column:
    """Lower case of each character on its own; ``lower`` alone writes a capital sigma by its place in the word."""
    return F.lower(F.translate(text, "Σ", "σ"))


def contains_any(field: Column, terms: Iterable[str] | None, ignore_case: bool = False) -> Column | None:
    """``field`` contains at least one term; None when there is no term (no constraint)."""
    terms = clean_terms(terms)
    if not terms:
        return None
    if ignore_case:
        low = lower_each(field)
        preds = [low.contains(lower_each(F.lit(t))) for t in terms]
    else:
        preds = [field.contains(t) for t in terms]
    return _balanced_or(preds)


def equals_any(field: Column, terms: Iterable[str] | None) -> Column | None:
    """``field`` equals one of the terms exactly; None when there is no term."""
    terms = clean_terms(terms)
    if not terms:
        return None
    return field.isin(terms)


def contains_any_of_array(field: Column, terms: Column) -> Column:
    """Per-row form: true when the term array is empty or ``field`` contains one of its terms."""
    return (F.size(terms) == 0) | F.exists(terms, lambda t: field.contains(t))


def all_of(preds: Iterable[Column | None]) -> Column | None:
    """AND of the given predicates, skipping absent ones; None when none is given."""
    out = None
    for p in preds:
        if p is None:
            continue
        out = p if out is None else (out & p)
    return out
