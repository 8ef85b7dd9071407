"""Click counts by query, site, user and result rank.

The only measure is the row count: every stored row (or every accepted line,
repeated ones included) is one click.  All groupings are hash aggregates with
a partial aggregate before the shuffle, so a hot key (a crawler user, a busy
site) is combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.sites import first_match_site, host_of
from clickscope.operators.search import filter_time


def with_host(log: DataFrame) -> DataFrame:
    """Add ``host``: the URL text before its first slash."""
    return log.withColumn("host", host_of(F.col("url")))


def with_site(log: DataFrame, suffixes: list[str] | None = None, rule: str = "first_match") -> DataFrame:
    """Add ``host`` and ``site`` (see :mod:`clickscope.functions.sites` for the rules)."""
    from clickscope.functions.sites import suffix_host, suffix_site

    if rule == "first_match":
        host = host_of(F.col("url"))
        return log.withColumn("host", host).withColumn("site", first_match_site(F.col("host"), suffixes))
    if rule == "suffix":
        return log.withColumn("host", suffix_host(F.col("url"))).withColumn(
            "site", suffix_site(F.col("url"), suffixes or []))
    raise ValueError(f"unknown site rule {rule!r}")


def site_column(suffixes: list[str] | None = None, rule: str = "first_match"):
    """The site of a row's URL as one expression, by the ``first_match`` or the ``suffix`` rule."""
    from clickscope.functions.sites import DEFAULT_SUFFIXES, suffix_site

    if rule == "first_match":
        return first_match_site(host_of(F.col("url")), suffixes)
    if rule == "suffix":
        return suffix_site(F.col("url"), suffixes or DEFAULT_SUFFIXES)
    raise ValueError(f"unknown site rule {rule!r}")


def traffic_summary(log: DataFrame, start=None, end=None, suffixes=None, rule: str = "first_match") -> DataFrame:
    """One row: clicks in the range and the numbers of distinct queries and sites among them."""
    rows = filter_time(log, start, end).select("query", site_column(suffixes, rule).alias("site"))
    return rows.agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("query").alias("queries"),
        F.count_distinct("site").alias("sites"),
    )


def clicks_by_query(log: DataFrame, start=None, end=None) -> DataFrame:
    """Clicks per exact query text within the time range."""
    return filter_time(log, start, end).groupBy("query").agg(F.count(F.lit(1)).alias("clicks"))


def clicks_by_site(log: DataFrame, start=None, end=None, suffixes=None, rule: str = "first_match") -> DataFrame:
    """Clicks per site within the time range; sites compare as exact text."""
    rows = filter_time(log, start, end).select(site_column(suffixes, rule).alias("site"))
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("clicks"))


def traffic_report(log: DataFrame, start=None, end=None, suffixes=None, rule: str = "first_match") -> DataFrame:
    """Total, clicks per query and clicks per site in one scan, as ``section, item, clicks``.

    The three sections are one grouping-sets aggregate: one scan, one
    exchange.  One weightless row joins the input so that the total row exists
    even for an empty range (reported as 0); the empty per-query and per-site
    groups it creates are dropped, since a real group always has a click.
    """
    spark = log.sparkSession
    rows = filter_time(log, start, end).select("query", site_column(suffixes, rule).alias("site"),
                                               F.lit(1).alias("_w"))
    zero = spark.range(1).select(F.lit(None).cast("string").alias("query"),
                                 F.lit(None).cast("string").alias("site"), F.lit(0).alias("_w"))
    agg = rows.unionByName(zero).groupingSets([[], ["query"], ["site"]], "query", "site").agg(
        F.sum("_w").cast("bigint").alias("clicks"), F.grouping_id().alias("_gid"))
    section = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "query").otherwise("site")
    item = F.when(F.col("_gid") == 1, F.col("query")).when(F.col("_gid") == 2, F.col("site"))
    return agg.where((F.col("_gid") == 3) | (F.col("clicks") > 0)).select(
        section.alias("section"), item.alias("item"), "clicks")


def clicks_by_user(log: DataFrame, per_day: bool = False) -> DataFrame:
    """Clicks per exact user ID (``per_day``: per day and user)."""
    keys = ["log_date", "user_id"] if per_day else ["user_id"]
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))


def rank_label(query, rank):
    """``query=>rank``; a null rank leaves the part after the arrow empty."""
    return F.concat(query, F.lit("=>"), F.coalesce(rank.cast("string"), F.lit("")))


def clicks_by_query_rank(log: DataFrame) -> DataFrame:
    """Clicks per (query, result rank), labelled ``query=>rank``; a null rank is its own group."""
    return (
        log.groupBy("query", "result_rank").agg(F.count(F.lit(1)).alias("clicks"))
        .select("query", "result_rank", rank_label(F.col("query"), F.col("result_rank")).alias("label"),
                "clicks")
    )


def clicks_by_rank(log: DataFrame) -> DataFrame:
    """Clicks per result rank over all queries; null ranks are one group."""
    return log.groupBy("result_rank").agg(F.count(F.lit(1)).alias("clicks"))
