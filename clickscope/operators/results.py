"""Cutting results for display and rendering them as text or JSON.

A cut always has a total order, so the same input gives the same first rows,
and it always reports the size before the cut.  Sizes are scalar subqueries:
the count is computed once, next to the limited rows, without joining the data
to itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_matches(matches: DataFrame, n: int = 100, order=("visit_time", "record_id")) -> DataFrame:
    """The first ``n`` rows in ``order``, with ``total_matches`` and ``truncated``."""
    total = matches.select(F.count(F.lit(1))).scalar()
    return (
        matches.orderBy(*order).limit(n)
        .select("*", total.alias("total_matches"))
        .withColumn("truncated", F.col("total_matches") > F.lit(n))
    )


def first_groups(counts: DataFrame, key, n: int | None = 100) -> DataFrame:
    """A count table in ascending binary order of ``key``, cut to ``n``, with ``total_groups``.

    This is an ordered listing, not a top-k by count.  ``n=None`` is the full sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    total = counts.select(F.count(F.lit(1))).scalar()
    ordered = counts.orderBy(*keys)
    if n is not None:
        ordered = ordered.limit(n)
    out = ordered.select("*", total.alias("total_groups"))
    limit = F.lit(n) if n is not None else F.lit(None).cast("bigint")
    return out.withColumn("truncated", F.coalesce(F.col("total_groups") > limit, F.lit(False)))


def record_text():
    """``[time, user, query, rank, order, url]`` as the console prints it; null numbers are empty."""
    def s(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.concat(
        F.lit("["), s("visit_time"), F.lit(", "), s("user_id"), F.lit(", "), s("query"), F.lit(", "),
        s("result_rank"), F.lit(", "), s("click_order"), F.lit(", "), s("url"), F.lit("]"),
    )


def format_records(log: DataFrame) -> DataFrame:
    """Add ``record``, the one-line bracketed text of each click."""
    return log.withColumn("record", record_text())


def report_json(report: DataFrame, n: int = 100) -> DataFrame:
    """A traffic report (``section, item, clicks``) as one JSON object.

    Keys: ``search`` (the total), ``searchCount`` (query → clicks) and
    ``visitCount`` (site → clicks), each map holding its first ``n`` keys in
    binary order.  Only those ``n`` keys per section are gathered, so the one
    output row stays small however many groups exist.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("section").orderBy("item")
    capped = (
        report.where(F.col("section") != "total")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .unionByName(report.where(F.col("section") == "total").withColumn("_rn", F.lit(1)))
    )

    def entries(section):
        return F.map_from_entries(F.sort_array(F.collect_list(
            F.when(F.col("section") == section, F.struct(F.col("item"), F.col("clicks"))))))

    one = capped.agg(
        F.coalesce(F.max(F.when(F.col("section") == "total", F.col("clicks"))), F.lit(0)).alias("search"),
        entries("query").alias("searchCount"),
        entries("site").alias("visitCount"),
    )
    return one.select(F.to_json(F.struct("search", "searchCount", "visitCount")).alias("report"))


def counts_json(counts: dict[str, DataFrame], n: int = 100) -> DataFrame:
    """Each count table (``key``, ``clicks``) as one JSON object from key to clicks, by report name.

    An object holds the first ``n`` keys in binary order.  ``groups`` is the
    number of keys before this cut, and every report has its row.
    """
    from pyspark.sql import Window

    rows = reduce(DataFrame.unionByName, [c.select(F.lit(name).alias("report"), "key", "clicks") for name, c in counts.items()])
    w = Window.partitionBy("report").orderBy("key")
    firsts = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).groupBy("report").agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "clicks"))))).alias("body"))
    groups = rows.groupBy("report").agg(F.count(F.lit(1)).alias("groups"))
    names = rows.sparkSession.createDataFrame([(name,) for name in counts], "report string")
    return names.join(firsts, "report", "left").join(groups, "report", "left").select(
        "report", F.coalesce("body", F.lit("{}")).alias("body"), F.coalesce("groups", F.lit(0)).alias("groups"),
        (F.coalesce("groups", F.lit(0)) > n).alias("truncated"))
