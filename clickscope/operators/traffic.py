"""Traffic analytics: per hour, day, site, query and user, and the top lists.

Top-k lists rank an aggregated count table with ``row_number`` over a window
and a ``<= k`` filter, which Spark turns into a per-partition group limit
before the shuffle, so even a day with millions of queries moves only its
candidates.  Shares divide by a total computed once as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.reports import site_column

CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def well_formed_times(log: DataFrame) -> DataFrame:
    """Rows whose ``visit_time`` is two digits, colon, two digits, colon, two digits."""
    return log.where(F.col("visit_time").rlike(CLOCK))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Clicks, distinct users and distinct queries per day and hour of day."""
    rows = well_formed_times(log).select(
        "log_date", F.substring("visit_time", 1, 2).cast("int").alias("hour"), "user_id", "query")
    return rows.groupBy("log_date", "hour").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("query").alias("queries"))


def site_traffic_by_day(log: DataFrame, suffixes=None) -> DataFrame:
    """Clicks and distinct users per day and first-match site."""
    rows = log.select("log_date", site_column(suffixes).alias("site"), "user_id")
    return rows.groupBy("log_date", "site").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def top_k(counts: DataFrame, group, order, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def top_queries_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked queries of each day; ties by query text."""
    counts = log.groupBy("log_date", "query").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k(counts, ["log_date"], [F.col("clicks").desc(), F.col("query")], k).select(
        "log_date", "position", "query", "clicks")


def top_sites_per_query(log: DataFrame, suffixes=None, k: int = 3) -> DataFrame:
    """For every query, the ``k`` sites its clicks went to most, with their share of the query's clicks."""
    counts = log.select("query", site_column(suffixes).alias("site")).groupBy("query", "site").agg(
        F.count(F.lit(1)).alias("clicks"))
    totals = counts.groupBy("query").agg(F.sum("clicks").alias("_total"))
    top = top_k(counts, ["query"], [F.col("clicks").desc(), F.col("site")], k)
    return top.join(totals, "query").select(
        "query", "position", "site", "clicks", (F.col("clicks") / F.col("_total")).cast("double").alias("share"))


def distinct_users_per_query(log: DataFrame) -> DataFrame:
    """Clicks, distinct users and distinct days per query."""
    return log.groupBy("query").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("log_date").alias("days"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per day: clicks, distinct users and queries, and the busiest user's share of the clicks."""
    per_user = log.groupBy("log_date", "user_id").agg(F.count(F.lit(1)).alias("c"))
    users = per_user.groupBy("log_date").agg(
        F.sum("c").alias("clicks"), F.count(F.lit(1)).alias("users"), F.max("c").alias("_top"))
    queries = log.groupBy("log_date").agg(F.count_distinct("query").alias("queries"))
    return users.join(queries, "log_date").select(
        "log_date", F.col("clicks").cast("bigint").alias("clicks"), "users", "queries",
        (F.col("_top") / F.col("clicks")).cast("double").alias("top_user_share"))


def mean_click_rank_per_query(log: DataFrame) -> DataFrame:
    """Per query: clicks, clicks with a rank, mean clicked rank and share of clicks on ranks 1-3."""
    r = F.col("result_rank")
    return log.groupBy("query").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(r).alias("ranked"),
        F.avg(r).cast("double").alias("mean_rank"),
        (F.count(F.when(r.between(1, 3), 1)) / F.nullif(F.count(r), F.lit(0))).cast("double").alias("top3_share"),
    )


def rank_click_share(log: DataFrame) -> DataFrame:
    """Clicks per result rank and their share of all rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    return log.groupBy("result_rank").agg(F.count(F.lit(1)).alias("clicks")).select(
        "result_rank", "clicks", (F.col("clicks") / total).cast("double").alias("share"))


def top_users(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most clicks (ties by user ID) and their share of all rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    counts = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = counts.orderBy(F.col("clicks").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("clicks").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "user_id", "clicks",
                      (F.col("clicks") / total).cast("double").alias("share"))


def abandoned_searches(impressions: DataFrame) -> DataFrame:
    """Per query: its searches, how many had no click, and the mean of 1 / rank of each search's highest click.

    A search without a click on a rank of 1 or more counts as 0.
    """
    clicked = F.col("clicked")
    searches = impressions.groupBy("query", "search_id").agg(
        F.bool_or(clicked).alias("clicked"),
        F.min(F.when(clicked & (F.col("result_rank") >= 1), F.col("result_rank"))).alias("best"))
    abandoned = F.count(F.when(~F.coalesce(clicked, F.lit(False)), 1))
    return searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), abandoned.alias("abandoned"),
        (abandoned / F.count(F.lit(1))).alias("abandoned_share"),
        F.avg(F.coalesce(1 / F.col("best"), F.lit(0.0))).alias("mean_reciprocal_rank"))


def preferred_results(impressions: DataFrame) -> DataFrame:
    """Per query, pairs of URLs of which users clicked the first after passing over the second, ranked above it.

    ``searches`` counts the searches that say so, ``opposed`` those that say
    the opposite.  Both directions of a pair are counted in one row first.
    """
    urls = impressions.groupBy("query", "search_id", "url").agg(
        F.min("result_rank").alias("top"), F.max(F.when(F.col("clicked"), F.col("result_rank"))).alias("clicked_at"),
        F.bool_or("clicked").alias("clicked"))
    shown = urls.groupBy("query", "search_id").agg(F.collect_list(F.struct("url", "top", "clicked_at", "clicked")).alias("shown"))
    pairs = (shown.select("query", "shown", F.explode(F.filter("shown", lambda u: u["clicked"])).alias("c"))
             .select("query", "c", F.explode(F.filter("shown", lambda u: ~u["clicked"] & (u["top"] < F.col("c.clicked_at")))).alias("s"))
             .select("query", F.least("c.url", "s.url").alias("a"), F.greatest("c.url", "s.url").alias("b"),
                     (F.col("c.url") < F.col("s.url")).alias("a_wins")))
    both = pairs.groupBy("query", "a", "b").agg(F.count_if("a_wins").alias("n_a"), F.count_if(~F.col("a_wins")).alias("n_b"))
    ways = [F.struct(F.col(x).alias("preferred_url"), F.col(y).alias("skipped_url"), F.col(f"n_{x}").alias("searches"),
                     F.col(f"n_{y}").alias("opposed")) for x, y in ("ab", "ba")]
    return both.select("query", F.explode(F.array(*ways)).alias("w")).select("query", "w.*").where("searches > 0")


def returning_users(log: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many were there on that day and on each later one."""
    seen = log.select("user_id", "log_date").distinct()
    firsts = seen.groupBy("user_id").agg(F.min("log_date").alias("first_day"))
    counts = seen.join(firsts, "user_id").groupBy("first_day", "log_date").agg(F.count(F.lit(1)).alias("returned"))
    days = counts.select("log_date").distinct()  # a row for each day, as is "new"
    new = counts.where("first_day = log_date").select("first_day", F.col("returned").alias("new_users"))
    return new.join(days, F.col("log_date") >= F.col("first_day")).join(counts, ["first_day", "log_date"], "left").select(
        "first_day", "log_date", "new_users", F.coalesce("returned", F.lit(0)).alias("returned"),
        (F.coalesce("returned", F.lit(0)) / F.col("new_users")).alias("share"))


def redated_clicks(log: DataFrame, late_from: str = "23:50:00") -> DataFrame:
    """Clicks at their true date and time (``clicked_at``); those without a valid time of day are left out.

    A file may start with clicks of the evening before.  These are its clicks
    before the first one that is earlier than ``late_from``.
    """
    rows = log.where(F.col("visit_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"))
    own_day = rows.where(F.col("visit_time") < late_from).groupBy(F.col("source_file").alias("file")).agg(
        F.min("line_no").alias("first_line"))
    late = F.coalesce(F.col("line_no") < F.col("first_line"), F.lit(False))
    day = F.date_sub("log_date", F.col("late").cast("int"))
    at = F.concat_ws(" ", "day", "visit_time").try_cast("timestamp_ntz")
    return (rows.join(own_day, F.col("source_file") == F.col("file"), "left").withColumn("late", late)
            .withColumn("day", day).select(
                "source_file", "line_no", F.col("day").alias("log_date"), at.alias("clicked_at"), "late", "user_id", "query",
                "result_rank", "click_order", "url"))
