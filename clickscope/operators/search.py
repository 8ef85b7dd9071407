"""Searching clicks by time range, user, keyword, URL and result position.

Every criterion is optional and an absent one is no constraint; the given ones
are ANDed.  Times compare as text, which orders zero-padded ``HH:MM:SS``
correctly and keeps malformed bounds harmless (they simply select nothing or
everything, as plain text comparison dictates).  Terms are literal substrings.
The whole search is one ``where``: on a parquet table the ranges, equality
lists and ``contains`` tests reach the scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.terms import all_of, contains_any, equals_any


def time_predicate(start: str | None = None, end: str | None = None, col: str = "visit_time") -> Column | None:
    """``start <= visit_time <= end`` as text, both inclusive, each bound optional."""
    c = F.col(col)
    preds = []
    if start is not None and start != "":
        preds.append(c >= F.lit(start))
    if end is not None and end != "":
        preds.append(c <= F.lit(end))
    return all_of(preds)


def _range(col: str, lo: int | None, hi: int | None) -> Column | None:
    c = F.col(col)
    preds = []
    if lo is not None:
        preds.append(c >= F.lit(lo))
    if hi is not None:
        preds.append(c <= F.lit(hi))
    return all_of(preds)


def _where(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


def filter_time(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose ``visit_time`` lies in the inclusive text range; ``start > end`` gives none."""
    return _where(log, time_predicate(start, end))


def filter_users(log: DataFrame, ids: Iterable[str] | None, exact: bool = False) -> DataFrame:
    """Rows whose user ID contains any term (``exact``: equals one)."""
    pred = equals_any(F.col("user_id"), ids) if exact else contains_any(F.col("user_id"), ids)
    return _where(log, pred)


def filter_keywords(log: DataFrame, terms: Iterable[str] | None) -> DataFrame:
    """Rows whose query text, brackets included, contains any term."""
    return _where(log, contains_any(F.col("query"), terms))


def filter_urls(log: DataFrame, terms: Iterable[str] | None) -> DataFrame:
    """Rows whose whole URL, host and path, contains any term."""
    return _where(log, contains_any(F.col("url"), terms))


def filter_positions(log: DataFrame, rank: tuple | None = None, click_order: tuple | None = None) -> DataFrame:
    """Rows whose result rank and click order lie in inclusive ranges; a null fails its bound."""
    rank = rank or (None, None)
    click_order = click_order or (None, None)
    return _where(log, all_of([_range("result_rank", *rank), _range("click_order", *click_order)]))


def search_predicate(
    start: str | None = None,
    end: str | None = None,
    users: Iterable[str] | None = None,
    keywords: Iterable[str] | None = None,
    urls: Iterable[str] | None = None,
    ignore_case: bool = False,
    exact_users: bool = False,
    rank: tuple | None = None,
    click_order: tuple | None = None,
) -> Column | None:
    """The AND of all given criteria, in the order time, user, keyword, URL, position."""
    if exact_users:
        user_pred = equals_any(F.col("user_id"), users)
    else:
        user_pred = contains_any(F.col("user_id"), users, ignore_case)
    rank = rank or (None, None)
    click_order = click_order or (None, None)
    return all_of([
        time_predicate(start, end),
        user_pred,
        contains_any(F.col("query"), keywords, ignore_case),
        contains_any(F.col("url"), urls, ignore_case),
        _range("result_rank", *rank),
        _range("click_order", *click_order),
    ])


def search(log: DataFrame, start=None, end=None, users=None, keywords=None, urls=None,
           ignore_case: bool = False, exact_users: bool = False, rank=None, click_order=None) -> DataFrame:
    """All rows meeting every given criterion; no criteria returns every row."""
    return _where(log, search_predicate(start, end, users, keywords, urls, ignore_case,
                                        exact_users, rank, click_order))
