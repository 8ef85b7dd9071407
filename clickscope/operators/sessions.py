"""Click sessions: a user's clicks split where more than a gap passes without a click.

Times have one-second resolution, so a user has at most 86,400 distinct
``HH:MM:SS`` values a day.  Sessions are found on those distinct times, not on
the rows: the rows are first counted per (day, user, time, query), the session
boundaries come from a window over each user-day's distinct times, which is
bounded however many clicks a crawler makes, and the counts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.traffic import well_formed_times


def clock_seconds(t) -> F.Column:
    """Seconds since midnight of a well-formed ``HH:MM:SS`` text."""
    return (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))


def number_sessions(times: DataFrame, gap: int) -> DataFrame:
    """``session_no`` of each distinct time of a user and day (``log_date``, ``user_id``, ``visit_time``)."""
    w = Window.partitionBy("log_date", "user_id").orderBy("visit_time")
    secs = clock_seconds(F.col("visit_time"))
    starts = times.select("log_date", "user_id", "visit_time", (secs - F.lag(secs).over(w)).alias("_d"))
    return starts.select(
        "log_date", "user_id", "visit_time",
        F.sum(F.when(F.col("_d").isNull() | (F.col("_d") > gap), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("session_no"))


def with_sessions(log: DataFrame, gap: int = 1800) -> DataFrame:
    """The clicks with ``session_no``, ``start_time`` and ``end_time`` of the session that each lies in.

    Clicks without a well-formed time lie in no session and are left out.
    """
    rows = well_formed_times(log)
    times = rows.select("log_date", "user_id", "visit_time").distinct()
    whole = Window.partitionBy("log_date", "user_id", "session_no")
    bounds = number_sessions(times, gap).select(
        F.col("log_date").alias("_day"), F.col("user_id").alias("_user"), F.col("visit_time").alias("_time"), "session_no",
        F.min("visit_time").over(whole).alias("start_time"), F.max("visit_time").over(whole).alias("end_time"))
    same = F.expr("log_date <=> _day AND user_id <=> _user AND visit_time = _time")
    return rows.join(bounds, same).drop("_day", "_user", "_time")


def user_sessions(log: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions per day and user: number, first and last time, clicks and distinct queries."""
    cells = well_formed_times(log).groupBy("log_date", "user_id", "visit_time", "query").agg(
        F.count(F.lit(1)).alias("n"))
    times = cells.groupBy("log_date", "user_id", "visit_time").agg(F.sum("n").alias("n"))
    numbered = number_sessions(times, gap)
    joined = cells.join(numbered, ["log_date", "user_id", "visit_time"])
    return joined.groupBy("log_date", "user_id", "session_no").agg(
        F.min("visit_time").alias("start_time"), F.max("visit_time").alias("end_time"),
        F.sum("n").cast("bigint").alias("clicks"), F.count_distinct("query").alias("queries"))


def query_reformulations(log: DataFrame, gap: int = 1800, k: int = 5) -> DataFrame:
    """For each query, the queries its users typed next in the same session, most frequent first.

    Per day and user, clicks are ordered by time (then file and line); a
    reformulation is a click whose next click has a different query within
    ``gap`` seconds.  Consecutive clicks are found with the chunked
    neighbours, so a crawler's clicks are spread over partitions.  Output: the
    ``k`` most frequent next queries of each query, with their count and their
    share of all its reformulations.
    """
    from clickscope.operators.ordered import with_neighbours

    rows = well_formed_times(log).select(
        "log_date", "user_id", "query",
        F.struct("visit_time", "source_file", "line_no").alias("_at"),
        clock_seconds(F.col("visit_time")).alias("_s"))
    pairs = with_neighbours(rows, ["log_date", "user_id"], "_at", ["query", "_s"], chunk=F.floor(F.col("_s") / 60))
    moves = pairs.where((F.col("next_query") != F.col("query")) & (F.col("next__s") - F.col("_s") <= gap))
    counts = moves.groupBy("query", F.col("next_query")).agg(F.count(F.lit(1)).alias("times"))
    totals = counts.groupBy("query").agg(F.sum("times").alias("_all"))
    w = Window.partitionBy("query").orderBy(F.col("times").desc(), F.col("next_query"))
    top = counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return top.join(totals, "query").select(
        "query", "position", "next_query", "times", (F.col("times") / F.col("_all")).cast("double").alias("share"))
