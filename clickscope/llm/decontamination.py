"""Benchmark decontamination: documents that hold passages of benchmark items.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds the window's rarest word, so that one word is joined, and
frequent words never are.  Its place in the window says where the window would
have to start, which rules out places too near either end of the document;
what remains is compared word by word.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import LOWER, UPPER, read, stored

WINDOW = 10
# Windows sent to all workers at once: about 20 MB at ten words each.  More of them take further passes.
SENT = 100_000

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and everything beyond ASCII, lower-cased in A-Z."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``window`` (array of words); an item shorter than ``size`` is one window."""
    items = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def rarest_words(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word over all ``texts`` and the word's place in it."""
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "word"))
    wanted = placed.select("word").distinct()
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").count().join(wanted, "word")
    return (placed.join(counts, "word", "left")
            .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place")).alias("r"))
            .select("window", "r.word", "r.place"))


def occurrences(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, ``start`` and ``window`` for each window in each text.

    Each text also has one row with a null ``window``: the empty string after
    its last word meets an anchor of its own.
    """
    n = anchors.count()
    passes = max(1, ceil(n / SENT))
    found = []
    for k in range(passes):
        part = anchors.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        if k == 0:
            part = part.unionByName(anchors.sparkSession.range(1).select(
                F.lit(None).cast("array<string>").alias("window"), F.lit("").alias("word"), F.lit(0).alias("place")))
        start, size = F.col("at") - F.col("place"), F.size("window")
        exact = ((start >= 0) & (start + size <= F.size("words"))
                 & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(size, F.lit(0))) == F.col("window")))
        found.append(
            texts.select("row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
            .join(F.broadcast(part), "word").where(F.col("window").isNull() | exact)
            .select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), start.alias("start"), "window"))
    return reduce(DataFrame.unionByName, found)


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document, one row for each input row.

    Columns: ``doc_id``; ``n_words``; ``n_hit``: words inside any window of any
    item; ``n_items``: items with such windows; ``items_sha256``: digest of
    their ids, sorted as text; ``contaminated``.

    Null and empty texts have no words.  Items without an id or without words
    are ignored, repeated items count once.  Repeated documents get equal
    results, other columns are ignored.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    windows = stored(item_windows(benchmark, size), "item-windows")
    anchors = stored(rarest_words(windows, texts), "rare-words")
    found = stored(occurrences(texts, anchors), "passages")
    hit = F.when(F.col("window").isNull(), F.array(F.lit(None).cast("int"))).otherwise(
        F.sequence("start", F.col("start") + F.size("window") - 1))
    counts = (found.select("row", "doc_id", "n_words", F.explode(hit).alias("at")).distinct()
              .groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), F.count("at").alias("n_hit")))
    items = (found.where("window is not null").select("row", "window").distinct().join(windows, "window")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(items, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.size(listed).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows of one ``doc_id`` go together."""
    bad = find_contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in every document of the ``documents`` table."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
