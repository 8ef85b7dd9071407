"""What a cache of the last searches would have answered, and what each new search pushes out.

A cache that drops its least recently used text is a running state, but it
never needs the whole history: after any request it holds the last ``size``
distinct texts.  So the history is cut into chunks of neighbouring requests,
and each chunk is replayed on its own from the texts last used before it.

These starting texts come from the chunks' own last texts.  Within a group of
chunks they are merged from the chunks before; what was used before the group
is found in the same way on the groups, and so on up to a single group.  All
merges work on lists of ``size`` texts at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import new_location

CHUNK = 50_000
# Chunks, or groups of them, that are merged together.
GROUP = 64


def latest(texts: Column, size: int) -> Column:
    """The first ``size`` distinct texts of a list that begins with the most recently used one."""
    return F.slice(F.array_distinct(texts), 1, size)


def texts_before(last: DataFrame, size: int) -> DataFrame:
    """For each ``chunk``, the texts last used before it (``before``), most recent first.

    ``last`` has the ``texts`` last used within each chunk, in the same order.
    """
    groups = last.withColumn("group", F.floor(F.col("chunk") / GROUP))
    order = Window.partitionBy("group").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.flatten(F.reverse(F.collect_list("texts").over(order)))
    inner = groups.select("group", "chunk", "texts", latest(earlier, size).alias("before"))
    low, high = last.agg(F.min("chunk"), F.max("chunk")).first()
    if low is None or low // GROUP == high // GROUP:
        return inner.select("chunk", "before")
    newest_first = F.transform(F.sort_array(F.collect_list(F.struct("chunk", "texts")), asc=False), lambda c: c["texts"])
    upper = groups.groupBy("group").agg(latest(F.flatten(newest_first), size).alias("texts"))
    outer = texts_before(upper.withColumnRenamed("group", "chunk"), size).select(
        F.col("chunk").alias("group"), F.col("before").alias("long_before"))
    return inner.join(outer, "group").select("chunk", latest(F.concat("before", "long_before"), size).alias("before"))


def replay_search_cache(history: DataFrame, size: int = 20, chunk: int = CHUNK) -> DataFrame:
    """Each request of ``history`` with ``hit`` and the text that it makes the cache drop.

    The cache starts empty and holds ``size`` request texts.  A request whose
    exact text it holds is a hit and becomes the most recently used; any other
    enters, and the least recently used text is ``dropped`` if there is one
    too many.  ``seq`` gives the order and must be unique.  About ``chunk``
    requests are replayed together; the dealt history is written to the shared
    folder, as every later step has to see the same chunks.
    """

    def replay(rows: pa.Table, start: pa.Table) -> pa.Table:
        rows = rows.sort_by("seq")
        before = start.column("before").to_pylist()
        cache = dict.fromkeys(reversed(before[0] if before else []))  # least recently used first
        hits, dropped = [], []
        for request in rows.column("request").to_pylist():
            hits.append(request in cache)
            cache.pop(request, None)
            cache[request] = None
            oldest = next(iter(cache)) if len(cache) > size else None
            dropped.append(oldest)
            if len(cache) > size:
                del cache[oldest]
        return pa.table({"seq": rows.column("seq"), "request": rows.column("request"), "hit": pa.array(hits, pa.bool_()),
                         "dropped": pa.array(dropped, pa.string())})

    spark, path = history.sparkSession, new_location(history.sparkSession, "search_history")
    dealt = history.select("seq", "request").repartitionByRange(history.count() // chunk + 1, "seq")
    dealt.withColumn("chunk", F.spark_partition_id()).write.parquet(path)
    requests = spark.read.parquet(path)
    used = requests.groupBy("chunk", "request").agg(F.max("seq").alias("seq"))
    newest_first = F.transform(F.sort_array(F.collect_list(F.struct("seq", "request")), asc=False), lambda u: u["request"])
    last = used.groupBy("chunk").agg(latest(newest_first, size).alias("texts"))
    starts = texts_before(last, size).select(F.col("chunk").alias("own_chunk"), "before")
    return requests.groupBy("chunk").cogroup(starts.groupBy("own_chunk")).applyInArrow(
        replay, "seq bigint, request string, hit boolean, dropped string")
