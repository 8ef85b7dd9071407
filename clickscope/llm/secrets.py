"""Secret scan: known patterns, and a battery of randomness tests for the rest.

Keys and tokens are drawn at random from an alphabet; words, paths and numbers
are not.  Each long token gets its likely encoding, and three tests on its
symbols: chi-squared against a uniform alphabet, the number of runs above and
below the middle of the alphabet, and the correlation of each symbol with the
next.  The chi-squared value is set against what text of the same length
would give in that alphabet, which yields the chance that a token of plain
text looks this uniform.  The Benjamini-Hochberg rule over all tokens of one
encoding and length class then bounds the share of false finds, so short tokens, which are
easily uniform by chance, need to look better than their number explains.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import from_texts, read, stored

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_-]{20,}")

KINDS = ("assign", "access", "hex", "random")

# Encoding: its alphabet in order, and the summed squared symbol shares of plain text written in it
# (digits for hex, English letters for the others).
DIGITS, SMALL, LARGE = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": (DIGITS + b"abcdef", 0.1),
    "HEX": (DIGITS + b"ABCDEF", 0.1),
    "base32": (LARGE + b"234567", 0.066),
    "base64": (LARGE + SMALL + DIGITS + b"+/", 0.066),
    "base64url": (LARGE + SMALL + DIGITS + b"-_", 0.066),
}

# First length of each length class.
LENGTHS = (20, 32, 48, 80)
FALSE_SHARE = 0.05
# A token that fails a test at this level is not random, whatever its symbol counts.
ALPHA = 0.001
# Chances are kept in tenths of a power of ten down to 10**-10.
STEPS = 100

SCHEMA = (
    "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "base array<struct<start:bigint,kind:int,end:bigint>>, "
    "tokens array<struct<start:bigint,end:bigint,encoding:string,length_class:int,step:int,free:boolean>>"
)


def upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def encoding_of(token: bytes) -> str | None:
    """The smallest alphabet that holds every symbol of the token."""
    return next((name for name, (alphabet, _) in ENCODINGS.items() if not token.translate(None, alphabet)), None)


def battery(token: bytes, encoding: str) -> float:
    """Chance that plain text looks as uniform as ``token``; 1.0 when it fails a randomness test."""
    alphabet, squares = ENCODINGS[encoding]
    size, n = len(alphabet), len(token)
    values = np.array([alphabet.index(c) for c in token])
    chi = float((np.bincount(values, minlength=size) ** 2).sum()) * size / n - n
    if upper_tail((chi - (size - 1)) / math.sqrt(2 * (size - 1))) < ALPHA:
        return 1.0
    above = values >= size // 2
    high = int(above.sum())
    expected = 1 + 2 * high * (n - high) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((above[1:] != above[:-1]).sum())
    if spread <= 0 or 2 * upper_tail(abs(runs - expected) / math.sqrt(spread)) < ALPHA:
        return 1.0
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())
    if 2 * upper_tail(abs(serial + 1 / n) * math.sqrt(n)) < ALPHA:
        return 1.0
    distance = (n - 1) * (size * squares - 1)
    return upper_tail((size - 1 + distance - chi) / math.sqrt(2 * (size - 1 + 2 * distance)))


def scan():
    """The function that finds the patterns and the tokens to test in one text."""

    def each(text: bytes) -> tuple:
        found = []
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append((m.start(), 0, m.end()))
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found.sort()
        tokens = []
        for m in TOKEN.finditer(text):
            if encoding := encoding_of(m[0]):
                chance = battery(m[0], encoding)
                step = STEPS if chance <= 10.0 ** (-STEPS / 10) else int(-10 * math.log10(chance))
                free = not any(a < m.end() and m.start() < b for a, _, b in found)
                tokens.append((m.start(), m.end(), encoding, sum(len(m[0]) >= x for x in LENGTHS) - 1, step, free))
        if not text.isascii() and (found or tokens):  # from bytes to code points
            at = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
            point = lambda i: int(at[i - 1]) if i else 0
            found = [(point(a), kind, point(b)) for a, kind, b in found]
            tokens = [(point(a), point(b), *rest) for a, b, *rest in tokens]
        digest = ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in found)
        count = [sum(kind == k for _, kind, _ in found) for k in range(3)]
        named = [dict(zip(("start", "end", "encoding", "length_class", "step", "free"), t, strict=True)) for t in tokens]
        return (*count, hashlib.sha256(digest.encode()).hexdigest(),
                [{"start": a, "kind": kind, "end": b} for a, kind, b in found], named)

    return each


def thresholds(tokens: DataFrame, false_share: float = FALSE_SHARE) -> dict[str, int]:
    """The lowest step that still counts as a find, for each encoding and length class (``hex:1``).

    Benjamini-Hochberg on the counts of each step: of ``total`` tokens, about
    ``total * 10**(-step/10)`` of plain text reach a step by chance, which may
    be at most ``false_share`` of the tokens that reach it.
    """
    group = F.concat_ws(":", "encoding", "length_class").alias("group")
    counts = tokens.groupBy(group, "step").count().collect()  # at most 5 x 4 x 101 rows
    found = {}
    for name in {r["group"] for r in counts}:
        steps = {r["step"]: r["count"] for r in counts if r["group"] == name}
        total, reached = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            reached += steps[step]
            if step and total * 10 ** (-step / 10) <= false_share * reached:
                found[name] = step
    return found


def find_secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets in each document, one row for each input row.

    Columns: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``: finds of the
    fixed patterns (assignments to secret names, access keys, long hex runs);
    ``base_sha256``: digest of those finds; ``spans``: all finds as
    ``kind:start:end``, by start, in code points; ``n_random``: tokens that
    only the randomness tests found.

    A null text counts as empty; texts without finds get zeros and an empty
    ``spans``.  Repeated rows get equal results, other columns are ignored.
    """
    scanned = stored(from_texts(documents, ["doc_id"], scan, SCHEMA), "secret-scan")
    lowest = thresholds(scanned.select(F.explode("tokens").alias("t")).select("t.*"), false_share)
    groups = [f"{encoding}:{k}" for encoding in ENCODINGS for k in range(len(LENGTHS))]
    least = F.create_map(*[F.lit(x) for name in groups for x in (name, lowest.get(name, STEPS + 1))])
    random = F.expr("transform(found, t -> struct(t.start as start, 3 as kind, t.end as end))")
    names = F.array(*map(F.lit, KINDS))
    return (
        scanned.withColumn("found", F.filter("tokens", lambda t: t["free"] & (t["step"] >= F.element_at(least, F.concat_ws(":", t["encoding"], t["length_class"])))))
        .withColumn("all", F.array_sort(F.concat("base", random)))
        .select(
            "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
            F.array_join(F.transform("all", lambda s: F.concat_ws(
                ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",").alias("spans"),
            F.size("found").cast("bigint").alias("n_random"),
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table."""
    return find_secrets(read(spark, data_dir, "documents"))
