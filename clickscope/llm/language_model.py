"""Language model of a whole corpus in a log-frequency Bloom filter.

Every pair of neighbouring words in the training folds is counted, and how
often each word comes first in one.  A count c becomes a level,
1 + floor(log2 c), and the filter holds one entry for each level up to it.  A
count is read back by asking for level 1, 2, ... until an entry is missing; it
stands for the mean count of its level.  The entries of one level lie in one
64-bit word, so a probe touches memory once.

The filter grows with the corpus, so it is built in segments, each by the task
that holds its counts.  Segments are sent to the workers in passes of bounded
size.  The first pass runs over the texts themselves.  It writes the pairs of
later passes to files of their own, so each pair is read again once, however
many passes there are.

The chance of a word mixes its pair's count with the word's own share of all
tokens.  Words frequent enough that their number is bounded have exact counts,
known to all workers.  The others share what is left evenly, and lie in the
same segment as the pairs that they begin.

Beside the model, texts get an exact add-0.1 score by single words.  Workers
know the counts of as many words as may be frequent; those of others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickscope.llm.common import crc32_mod, read, stored
from clickscope.session import new_location

FOLDS = 10
END = "\n"  # no word holds white space
ADD = 0.1
# At most so many words have exact counts on all workers.
FREQUENT = 200_000
# Pairs that a task gathers before it counts them.
PENDING = 4_000_000
# Texts that are split together, so that each of their words is looked up once; their numbers fit in two bytes.
TEXTS = 60_000
# About so many bytes of texts are split together, to count words and for the model.
COUNTED_BYTES, SCORED_BYTES = 12 << 20, 4 << 20

SEGMENT_TOKENS = 2_000_000
# Filter bytes sent to the workers in one pass.
PASS_BYTES = 32 << 20
BITS_PER_ENTRY = 12
LEVELS = 48
# Weight of the single-word estimate, in words seen after the same word.
PRIOR = 8.0

GAMMA, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# The first 20 bits of a gram give its segment; the last 48 tell it from others there.
PLACE_BITS, KEPT_BYTES = 20, 6
KEPT = np.uint64((1 << 8 * KEPT_BYTES) - 1)
HOME = np.uint64((1 << 64) - (1 << 64 - PLACE_BITS))
CODE_STEPS = 1_400

ONE_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
TWO_BITS = (ONE_BIT[:, None] | ONE_BIT).ravel()

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SEGMENT = "segment int, bits binary, grams array<bigint>, counted array<double>"
DEALT = "segment int, first_row bigint, texts binary, grams binary, words binary, befores binary, firsts binary"


def u64(x: int) -> np.uint64:
    return np.uint64(x)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between white space, lower-cased in A-Z, then one end token for each text.

    Returns the number of tokens of each text, the place of each token in a
    list of distinct ones, and that list.
    """
    whole = pc.fill_null(texts.cast(pa.large_binary()), b"").view(pa.large_string())
    # White space leaves an empty word at either end of a text: the last one is the end token, the first is dropped.
    # Joining comes first, as it copies: pyarrow lower-cases the wrong bytes of a slice that was cast.
    ended = pc.binary_join_element_wise(whole, *pa.array([" ", ""], whole.type))
    split = pc.ascii_split_whitespace(pc.ascii_lower(ended))
    coded = split.flatten().dictionary_encode()
    places, words = coded.indices.to_numpy(), coded.dictionary
    ends = np.cumsum(np.diff(split.offsets.to_numpy())) - 1
    kept = places != words.index("").as_py()
    kept[ends] = True
    return (np.diff(np.cumsum(kept)[ends], prepend=0), places[kept],
            pc.if_else(pc.equal(words, ""), END, words).view(pa.large_binary()).cast(pa.binary()))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> u64(32))) * SPREAD
    return x ^ (x >> u64(29))


def look_up(words: pa.Array, listed: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and exact count of each word; 0 for words that are not ``listed``."""
    each = words.to_numpy(zero_copy_only=False)
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, each), np.uint64, len(each)),
            np.fromiter((listed.get(word, 0) for word in each), np.int64, len(each)))


def after_end(places: np.ndarray) -> np.ndarray:
    """``places`` with the end token, which is the last of them, before the first."""
    return np.concatenate([places[-1:], places])


def pair_grams(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A gram for each word after the first, with the word before it.

    Pairs of a frequent first word lie in all segments, others where their
    first word lies.
    """
    pairs = mix(hashes[:-1] * GAMMA + hashes[1:])
    return np.where(counts[:-1] > 0, pairs, (hashes[:-1] & HOME) | (pairs & ~HOME))


def segments_of(grams: np.ndarray, segments: int) -> np.ndarray:
    return (((grams >> u64(64 - PLACE_BITS)) * u64(segments)) >> u64(PLACE_BITS)).astype(np.int64)


def pack(grams: np.ndarray) -> bytes:
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // KEPT_BYTES, 8), np.uint8)
    out[:, :KEPT_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEPT_BYTES)
    return out.view("<u8").reshape(-1)


def code(x: np.ndarray) -> np.ndarray:
    """Numbers from 0.1 to 2**42 in two bytes, to 0.03 %; never 0."""
    return np.round((np.log2(x) + 4) * CODE_STEPS).astype("<u2")


def decode(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes / CODE_STEPS - 4)


def slices(batches: Iterator[pa.RecordBatch], rows: int, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of at most so many rows, and of about ``size`` bytes."""
    for batch in batches:
        step = rows if size is None else max(1, min(rows, batch.num_rows * size // max(1, batch.nbytes)))
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all ``texts``, summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS, COUNTED_BYTES):
            _, places, words = tokens(batch.column(0))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(places, minlength=len(words)))], names=["word", "n"])

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def entry(grams: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Word of its segment (of ``size`` words) and the four bits there of each gram's entry for ``level``."""
    x = mix((grams + u64(level * int(GAMMA) % (1 << 64))) * GAMMA)
    low = u64(len(TWO_BITS) - 1)
    bits = TWO_BITS[(x & low).view(np.int64)] | TWO_BITS[((x >> u64(12)) & low).view(np.int64)]
    return ((x >> u64(32)) * np.asarray(size, np.uint64)) >> u64(32), bits


def build_segment(grams: np.ndarray, n: np.ndarray, entry_bits: int = BITS_PER_ENTRY) -> tuple[bytes, list[int], list[float]]:
    """The filter of all counts of one segment, and the number of grams and sum of counts of each level."""
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    grams, n = grams[first], np.add.reduceat(n, first)
    level = np.frexp(n.astype(np.float64))[1]
    size = max(1, -(-int(level.sum()) * entry_bits // 64))
    table = np.zeros(size, np.uint64)
    for k in range(1, int(level.max()) + 1):
        at, bits = entry(grams[level >= k], k, size)
        np.bitwise_or.at(table, at.astype(np.int64), bits)
    return (table.astype("<u8").tobytes(), np.bincount(level, minlength=LEVELS).tolist(),
            np.bincount(level, weights=n, minlength=LEVELS).tolist())


def build_filter(texts: DataFrame, listed, least: int, segments: int, entry_bits: int) -> DataFrame:
    """A row for each segment of the filter over all ``texts``; words counted ``least`` times are frequent."""
    schema = to_arrow_schema(T._parse_datatype_string(SEGMENT))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(waiting), return_counts=True)
            own, starts = np.unique(segments_of(grams, segments), return_index=True)
            cuts = list(zip(starts, [*starts[1:], len(grams)], strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array([pack(grams[a:b]) for a, b in cuts], pa.binary()),
                 pa.array([n[a:b].astype("<u4").tobytes() for a, b in cuts], pa.binary())], names=["segment", "grams", "n"])

        for batch in slices(batches, TEXTS, SCORED_BYTES):
            _, places, words = tokens(batch.column(0))
            hashes, counts = look_up(words, listed.value)
            counts[counts < least] = 0
            places = after_end(places)
            hashes, counts = hashes[places], counts[places]
            waiting += [pair_grams(hashes, counts), hashes[:-1][counts[:-1] == 0]]
            size += len(places)
            if size >= PENDING:
                yield flush()
                waiting, size = [], 0
        if size:
            yield flush()

    def build(table: pa.Table) -> pa.Table:
        grams = np.concatenate([unpack(x) for x in table["grams"].to_pylist()])
        n = np.concatenate([np.frombuffer(x, "<u4") for x in table["n"].to_pylist()]).astype(np.int64)
        row = (table["segment"][0].as_py(), *build_segment(grams, n, entry_bits))
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    return texts.mapInArrow(count, "segment int, grams binary, n binary").groupBy("segment").applyInArrow(build, SEGMENT)


class Filter:
    """Some segments of the filter, to be read by all workers."""

    def __init__(self, rows: list[tuple[int, bytes]], segments: int, means: np.ndarray):
        self.segments, self.means = segments, means
        self.sizes, self.offsets = np.zeros(segments, np.int64), np.zeros(segments, np.int64)
        for segment, bits in rows:
            self.sizes[segment] = len(bits) // 8
        self.offsets[1:] = np.cumsum(self.sizes)[:-1]
        # A word without bits follows the last segment: grams of segments without counts find nothing there.
        self.table = np.frombuffer(b"".join(bits for _, bits in sorted(rows)) + bytes(8), "<u8")

    def read(self, grams: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The count of each gram, given its segment; 0 for unseen ones."""
        sizes, offsets, grams = self.sizes[own], self.offsets[own], grams & KEPT
        offsets = np.where(sizes > 0, offsets, len(self.table) - 1)
        level, left = np.zeros(len(grams), dtype=np.int64), np.arange(len(grams))
        for k in range(1, LEVELS):
            at, bits = entry(grams, k, sizes)
            found = np.flatnonzero(self.table[at.view(np.int64) + offsets] & bits == bits)
            if not len(found):
                break
            left, grams, sizes, offsets = left[found], grams[found], sizes[found], offsets[found]
            level[left] = k
        return self.means[level]

    def log_chances(self, grams: np.ndarray, own: np.ndarray, share: np.ndarray, before: np.ndarray,
                    firsts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their pairs.

        ``share`` is each word's own share of all tokens, ``before`` the exact
        count of the word before it.  Where that is 0, the word before is
        infrequent, and ``firsts`` has its gram.
        """
        before = before.astype(np.float64)
        rare = before == 0
        before[rare] = self.read(firsts, own[rare])
        return np.log10((np.minimum(self.read(grams, own), before) + PRIOR * share) / (before + PRIOR))


def split_passes(sizes: dict[int, int], segments: int, pass_bytes: int) -> np.ndarray:
    """The pass of each segment: runs of neighbours that fit in ``pass_bytes``, one segment at least."""
    number, room, out = 0, pass_bytes, np.zeros(segments, np.int64)
    for segment in range(segments):
        size = sizes.get(segment, 0)
        if size > room and room < pass_bytes:
            number, room = number + 1, pass_bytes
        room -= size
        out[segment] = number
    return out


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back; what it shuffled is deleted as soon as it is written."""
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return stored(df, name)
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)


def listed_from(counts: DataFrame, least: int, most: int) -> int:
    """The smallest count such that at most ``most`` words have it or a greater one; ``least`` at most."""
    room = most - counts.where(F.col("n") >= least).count()
    fewer = counts.where(F.col("n") < least).groupBy("n").agg(F.count("*").alias("words")).collect()  # a row for each count
    for n, words in sorted(fewer, reverse=True):
        room -= words
        if room < 0:
            break
        least = n
    return least


def cut(values: bytes | np.ndarray, at: np.ndarray, width: int) -> pa.Array:
    """One binary value for each stretch of ``values`` between the places ``at``; a value takes ``width`` bytes."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * width).astype("<i4")), pa.py_buffer(values)])


def deal(pass_of: np.ndarray, row: int, own: np.ndarray, text: np.ndarray, grams: np.ndarray, word: np.ndarray,
         before: np.ndarray, first: np.ndarray) -> list:
    """Tokens by segment: its pass and number, the text of each token, counted from ``row``, and what its chance needs."""
    order = np.argsort(own, kind="stable")
    own, text, before = own[order], text[order], before[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    at = np.append(starts, len(own))
    # Steps from text to text are small numbers, which compress well.
    steps = np.diff(text, prepend=0)
    steps[starts] = text[starts]
    known = before > 0
    befores = np.zeros(len(own), "<u2")
    befores[known] = code(before[known])
    unknown = np.concatenate([[0], np.cumsum(~known)])[at]
    return [pa.array(pass_of[own[starts]]), pa.array(own[starts]), pa.array(np.full(len(starts), row)), cut(steps.astype("<u2"), at, 2),
            cut(pack(grams[order]), at, KEPT_BYTES), cut(code(word[order]), at, 2), cut(befores, at, 2),
            cut(pack(first[order][~known]), unknown, KEPT_BYTES)]


def score_texts(documents: DataFrame, pass_bytes: int = PASS_BYTES, frequent_words: int = FREQUENT,
                entry_bits: int = BITS_PER_ENTRY) -> DataFrame:
    """Log10 probability of each text, one row for each input row.

    Columns: ``doc_id``; ``held_out`` (the text is not learned from);
    ``n_tokens``; ``n_known`` (tokens that training has); ``train_tokens``;
    ``base_score`` (add-0.1 unigram model with exact counts); ``score`` (the
    model: word pairs smoothed with single words).

    A null text counts as empty and has its end token alone.  Repeated rows
    are learned from and scored each time.  Very long texts are scored whole,
    in one task each.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    session = documents.sparkSession
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"), (crc32_mod("doc_id", FOLDS) == 0).alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = stored_alone(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = total + ADD * (distinct + 1)
    # At most frequent_words words have so large a share of all tokens.
    least = max(1, -(-total // frequent_words))
    exact = counts.where(F.col("n") >= listed_from(counts, least, frequent_words)).select("word", "n").toArrow()
    common = [n for n in exact["n"].to_pylist() if n >= least]
    # Infrequent words, and one that training lacks, share the other tokens evenly.
    rest = (total - sum(common)) / (distinct - len(common) + 1)
    listed = session.sparkContext.broadcast(dict(zip(exact["word"].to_pylist(), exact["n"].to_pylist(), strict=True)))
    del exact

    segments = min(1 << PLACE_BITS, max(16, -(-total // SEGMENT_TOKENS)))
    built = stored_alone(build_filter(training, listed, least, segments, entry_bits), "word-pairs")
    sizes = {r[0]: r[1] for r in built.select("segment", F.length("bits")).collect()}  # two numbers a segment
    levels = {r["level"]: r["mean"] for r in built.select(F.posexplode(F.arrays_zip("grams", "counted")).alias("level", "of")).groupBy(
        "level").agg(F.try_divide(F.sum("of.counted"), F.sum("of.grams")).alias("mean")).collect()}
    means = np.array([levels.get(k) or 0.0 for k in range(LEVELS)])
    pass_of = split_passes(sizes, segments, pass_bytes)

    def send(number: int):
        own = np.flatnonzero(pass_of == number)
        part = built.where(F.col("segment").between(int(own[0]), int(own[-1]))).select("segment", "bits").toArrow()
        return session.sparkContext.broadcast(
            Filter([*zip(part["segment"].to_pylist(), part["bits"].to_pylist(), strict=True)], segments, means))

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    out = T._parse_datatype_string(
        f"part int, row bigint, doc_id {doc_type}, held_out boolean, n_tokens bigint, n_common bigint, common double, score double, "
        f"rare array<struct<word:binary,times:bigint>>, {DEALT}")
    facts = 9
    model = send(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, schema = model.value, to_arrow_schema(out)
        row = TaskContext.get().partitionId() << 33

        def table(columns: list, n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, f.type) if c is None else (pa.array(c) if isinstance(c, np.ndarray) else c).cast(f.type)
                 for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in slices(batches, TEXTS, SCORED_BYTES):
            size = batch.num_rows
            lengths, places, words = tokens(batch.column(1))
            starts, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(size), lengths)
            hashes, counts = look_up(words, listed.value)
            seen = np.where(counts >= least, counts, 0)
            share = ((np.where(seen > 0, seen, rest) + ADD) / spread)[places]
            exact = np.where(counts > 0, np.log10((counts + ADD) / spread), 0.0)[places]
            counted = counts[places] > 0

            unlisted = np.flatnonzero(~counted)
            found, times = np.unique(text[unlisted] * len(words) + places[unlisted], return_counts=True)
            rare = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(found, np.arange(size + 1) * len(words)), pa.int32()),
                pa.StructArray.from_arrays([words.take(pa.array(found % len(words))), pa.array(times)], names=["word", "times"]))

            places = after_end(places)
            hashes, seen = hashes[places], seen[places]
            grams, firsts, before = pair_grams(hashes, seen), hashes[:-1], seen[:-1]
            own = segments_of(grams, segments)
            parts = pass_of[own]
            now, wait = np.flatnonzero(parts == 0), np.flatnonzero(parts)
            chances = np.zeros(len(grams))
            chances[now] = filled.log_chances(grams[now], own[now], share[now], before[now], firsts[now][before[now] == 0])
            sums = [np.add.reduceat(x, starts, dtype=kind) for x, kind in ((counted, np.int64), (exact, float), (chances, float))]
            yield table([np.zeros(size, np.int32), np.arange(row, row + size), batch.column(0), batch.column(2), lengths, *sums, rare,
                         *[None] * (len(schema) - facts)], size)
            if len(wait):
                part, *columns = deal(pass_of, row, *[x[wait] for x in (own, text, grams, share * spread, before, firsts)])
                yield table([part, *[None] * (facts - 1), *columns], len(part))
            row += size

    path = new_location(session, "text-scores")
    rows.select("doc_id", "text", "held_out").mapInArrow(run, out).write.partitionBy("part").parquet(path, compression="zstd")
    model.destroy()
    listed.destroy()
    written = session.read.schema(out).parquet(path)
    scored = written.where("part = 0")
    found = (
        scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
        .join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
        .select("row", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_rare"),
                (F.col("times") * F.log10((F.col("n") + ADD) / spread)).alias("rare_score"), F.lit(0.0).alias("added")))

    def further(sent):
        """What one more pass adds to the score of each text."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = sent.value
            for batch in slices(batches, 100):
                joined = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
                lengths = [len(x) // 2 for x in batch.column("texts").to_pylist()]
                own, start = (np.repeat(batch.column(c).to_numpy(), lengths) for c in ("segment", "first_row"))
                befores = joined("befores", "<u2")
                chances = filled.log_chances(
                    unpack(b"".join(batch.column("grams").to_pylist())), own, decode(joined("words", "<u2")) / spread,
                    np.where(befores > 0, decode(befores), 0.0), unpack(b"".join(batch.column("firsts").to_pylist())))
                within = np.concatenate([np.cumsum(np.frombuffer(x, "<u2"), dtype=np.int64) for x in batch.column("texts").to_pylist()])
                texts, at = np.unique(start + within, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts), pa.array(np.bincount(at, weights=chances))], names=["row", "added"])
        return add

    passes = int(pass_of.max()) + 1
    if passes > 1:
        more = new_location(session, "pass-scores")
        for number in range(1, passes):
            sent = send(number)
            session.read.schema(DEALT).parquet(f"{path}/part={number}").mapInArrow(
                further(sent), "row bigint, added double").write.parquet(f"{more}/pass={number}")
            sent.destroy()
        found = found.unionByName(session.read.schema("row bigint, added double").parquet(f"{more}/*"), allowMissingColumns=True)
    sums = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_rare", "rare_score", "added")])
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.select("row", "doc_id", "held_out", "n_tokens", "n_common", "common", "score").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_common", "n_rare").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("common", "rare_score").alias("base_score"), plus("score", "added").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of the ``documents`` table."""
    return score_texts(read(spark, data_dir, "documents"))
