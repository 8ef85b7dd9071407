"""Words that repeat with a fixed period, such as stuck generators and pasted menus.

A run is a stretch of words in which words ``period`` apart are equal.  Two
words of a run that lie one period apart start equal word windows, and the
windows' least guaranteed length grows with the period.  So periods are
searched by classes, each twice as long as the one before, with an index of
windows of that length.  Such a window lasts longer than the period, and
therefore its next occurrence lies exactly one period on: the pairs of
neighbouring occurrences suffice, at most one for each word and class.

Each pair is extended both ways along its lag.  A table of the furthest word
covered for each lag skips the pairs inside a stretch that is known already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import from_texts

LEAST_WORDS = 6
LEAST_PERIODS = 4

SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def mixed(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    value = one * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(32)
    value = (value + two) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(29)


def seeds(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of equal windows that follow each other, one pair of arrays for each class of lags."""
    windows = mixed(mixed(ids[:-2], ids[1:-1]), ids[2:])
    width, lag = 3, 1
    places = np.arange(len(windows))
    while len(places):
        span = max(LEAST_WORDS, LEAST_PERIODS * lag) - lag
        windows = mixed(windows[:width - span], windows[span - width:])
        width = span
        places = places[places < len(windows)]
        own = windows[places]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        one, two = places[order[:-1][same]], places[order[1:][same]]
        near = (two - one >= lag) & (two - one < 2 * lag)
        yield one[near], (two - one)[near]
        places = np.union1d(one, two)  # a longer window repeats only where this one does
        lag *= 2


def equal_words(ids: np.ndarray, place: int, lag: int, step: int) -> int:
    """Words from ``place`` on, in direction ``step``, that equal the word ``lag`` later."""
    size, found = 64, 0
    while True:
        if step > 0:
            a, b = place + found, min(place + found + size, len(ids) - lag)
        else:
            a, b = max(0, place - found - size + 1), place - found + 1
        if a >= b:
            return found
        other = np.flatnonzero(ids[a:b] != ids[a + lag:b + lag])
        if len(other):
            return found + int(other[0] if step > 0 else b - a - 1 - other[-1])
        found += b - a
        size *= 2


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of the word numbers ``ids``, in this order."""
    runs = []
    if len(ids) < LEAST_WORDS:
        return runs
    for places, lags in seeds(ids):
        covered: dict[int, int] = {}
        order = np.argsort(places, kind="stable")
        for place, lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            start = place + 1 - equal_words(ids, place, lag, -1)
            covered[lag] = end = place + equal_words(ids, place, lag, 1)
            length = end - start + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, length, lag))
    return sorted(runs)


def collapser():
    """The function that finds the runs of one text and shortens each to its first period."""

    def each(text: bytes) -> tuple[list[tuple[int, int, int]], str]:
        words = text.split()
        numbers: dict[bytes, int] = {}
        runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64))
        if runs:
            keep = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        return runs, b" ".join(words).decode()

    return each


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text and the text ``collapsed``, one row for each input row.

    Words are runs without ASCII white space, numbered from 0.  A run is a
    longest stretch with smallest period ``period``, of at least four periods
    and six words.  ``runs`` are in order of ``start``, then ``period``.  In
    ``collapsed``, only the first period of each run is left and one space
    stands between words.

    Null and empty texts have no runs and collapse to an empty text.  Texts of
    any length are read whole, repeated rows get equal results, a null
    ``doc_id`` stays null, other columns are ignored, and an empty table gives
    an empty result.
    """
    return from_texts(documents, ("doc_id",), collapser, SCHEMA)


def run_report(documents: DataFrame) -> DataFrame:
    """How each text repeats itself: number of runs, the strongest one, digests of all runs and of the collapsed text.

    The strongest run has most periods; among equals the first and then the
    shortest period counts.  Without a run its columns are null.
    """
    stronger = F.aggregate(
        "runs", F.element_at(F.slice("runs", 1, 1), 1),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return collapse_runs(documents).withColumn("best", F.when(F.size("runs") > 0, stronger)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
