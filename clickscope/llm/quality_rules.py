"""Quality rules: word and line counts, and how well a text compresses.

Prose compresses within a narrow band that rises with its length.  Text above
the band repeats itself (menus, boilerplate, decorated words); text below it
has no structure (encoded data, noise).  The ratio is taken over the whole
text and over fixed chunks, so a long repetitive or random part can't hide
behind good prose.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from clickscope.llm.common import filter_texts, from_texts, read

LEVEL = 3

# (bytes from, lowest ratio, highest ratio) of a whole text, by its length.
BANDS = (
    (0, 0.0, 3.0),
    (256, 1.15, 2.2),
    (512, 1.3, 2.08),
    (1_024, 1.4, 2.2),
    (2_048, 1.5, 2.3),
    (4_096, 1.6, 2.4),
    (8_192, 1.65, 2.5),
    (16_384, 1.7, 2.65),
    (65_536, 1.7, 2.9),
)

CHUNK = 2_048
CHUNK_BAND = (1.45, 2.25)
# Share of a text's chunks that may lie outside the band.
CHUNK_SHARE = 1 / 3

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, ratio double, odd_chunks double, kept boolean"
)

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) > 2_000_000:  # three ids no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(seen) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(windows), dtype=bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for offset in range(3):
        covered[offset:offset + len(starts)] |= starts
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def chunks(text: bytes) -> list[bytes]:
    """The text in chunks of CHUNK bytes; a last piece under half a chunk joins the one before."""
    ends = list(range(CHUNK, len(text) - CHUNK // 2 + 1, CHUNK))
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True) if b > a]


def judge():
    """The function that measures and judges one text."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    starts = [band[0] for band in BANDS]

    def each(text: bytes) -> tuple:
        words = text.split()
        n_words = len(words)
        repeated = repeated_words(words)
        failed = n_words < 50 or 100 * repeated > 50 * n_words
        ratio = len(text) / len(compress(text))
        _, low, high = BANDS[bisect_right(starts, len(text)) - 1]
        odd = 0.0
        if len(text) >= CHUNK:
            parts = chunks(text)
            odd = sum(not CHUNK_BAND[0] <= len(p) / len(compress(p)) <= CHUNK_BAND[1] for p in parts) / len(parts)
        return (
            n_words,
            len(text.translate(None, WHITE + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text),
            repeated,
            failed,
            ratio,
            odd,
            not failed and low <= ratio <= high and odd <= CHUNK_SHARE,
        )

    return each


def quality_rules(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's counts and verdict, one row for each input row.

    Words are runs without ASCII white space; ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in three-word windows found twice or more.  ``base_failed`` marks texts of
    under 50 words or with over half of their words repeated.  ``ratio`` is
    the compression of the whole text, ``odd_chunks`` the share of its chunks
    outside the band, ``kept`` the verdict.

    A null text counts as empty and is rejected.  Repeated rows get equal
    results, null keys stay null, other columns are ignored, and an empty
    table gives an empty result.
    """
    return from_texts(documents, keep, judge, SCHEMA)


def good():
    """The function that tells whether a text is kept."""
    each = judge()
    return lambda text: each(text)[-1]


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    return filter_texts(docs, good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return quality_rules(read(spark, data_dir, "documents"))
