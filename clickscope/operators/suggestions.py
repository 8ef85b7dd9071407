"""What the search box can suggest: completions, corrections and rising searches.

All work on the queries that were typed in full, in brackets, and count the
different users of each, so one busy user changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.traffic import top_k


def typed_queries(log: DataFrame, *keys: str) -> DataFrame:
    """``query`` without its brackets and its number of ``users``, per ``keys`` if given; empty queries are left out."""
    inner = F.expr("substring(query, 2, char_length(query) - 2)")
    rows = log.where(F.col("query").rlike(r"(?s)^\[.+\]\z")).select(*keys, inner.alias("query"), "user_id").distinct()
    return rows.groupBy(*keys, "query").agg(F.count(F.lit(1)).alias("users"))


def query_completions(log: DataFrame, k: int = 10) -> DataFrame:
    """For each beginning of a query, the ``k`` queries with most users that begin with it.

    Every distinct query comes once for each of its beginnings.  The lists are
    cut to ``k`` before the shuffle, so a first letter that a third of all
    queries share moves ``k`` rows from each partition.
    """
    typed = typed_queries(log).select(F.explode(F.sequence(F.lit(1), F.char_length("query"))).alias("_n"), "query", "users").select(
        F.substring("query", F.lit(1), F.col("_n")).alias("typed"), "query", "users")
    return top_k(typed, ["typed"], [F.col("users").desc(), F.col("query")], k).select("typed", "position", "query", "users")


def query_corrections(log: DataFrame, min_length: int = 4, ratio: int = 5) -> DataFrame:
    """For each query, the most used query one edit away that has at least ``ratio`` times its users.

    An edit inserts, deletes or replaces a character, or swaps two neighbours.
    Queries one edit apart become equal when one character at most is taken
    from each, so they meet in a join on these shortened texts.  Where the
    characters were taken then tells whether it was one edit.  A correction has
    ``ratio`` users at least, which keeps that side of the join small.
    """
    cuts = F.transform(F.sequence(F.lit(0), F.char_length("query")), lambda i: F.struct(
        i.alias("at"), F.substring("query", i, F.lit(1)).alias("char"),
        F.when(i == 0, F.col("query")).otherwise(F.concat(
            F.substring("query", F.lit(1), i - 1), F.substring("query", i + 1, F.char_length("query")))).alias("rest")))
    queries = typed_queries(log)
    short = lambda df: df.select("query", "users", F.explode(cuts).alias("c")).select("query", "users", "c.*")
    wrong = short(queries.where(F.char_length("query") >= min_length))
    right = short(queries.where((F.char_length("query") >= min_length - 1) & (F.col("users") >= ratio))).select(
        "rest", F.col("query").alias("correction"), F.col("users").alias("correction_users"), F.col("at").alias("at2"),
        F.col("char").alias("char2"))
    # 0 means that nothing was taken.
    one_edit = F.expr("(at = 0) <> (at2 = 0) OR at > 0 AND at2 > 0 AND (at = at2 OR abs(at - at2) = 1 AND char = char2)")
    found = wrong.join(right, "rest").where(
        one_edit & (F.col("query") != F.col("correction")) & (F.col("correction_users") >= ratio * F.col("users")))
    best = found.groupBy("query", "users").agg(F.min(F.struct((-F.col("correction_users")).alias("fewer"), "correction")).alias("b"))
    return best.select("query", "users", "b.correction", (-F.col("b.fewer")).alias("correction_users"))


def surging_queries(log: DataFrame, factor: int = 3, min_users: int = 5) -> DataFrame:
    """Per day, the queries with ``factor`` times the users that they had on average on all days before.

    A day without the query counts as 0, and the first day has no rows.
    """
    users = typed_queries(log.where("log_date IS NOT NULL"), "log_date")
    days = users.select(F.col("log_date").alias("day")).distinct().withColumn(
        "earlier", F.row_number().over(Window.orderBy("day")) - 1)  # a row for each day
    before = Window.partitionBy("query").orderBy("log_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = users.withColumn("before", F.sum("users").over(before)).join(days, F.col("log_date") == F.col("day"))
    so_far = F.coalesce("before", F.lit(0))
    return sums.where((F.col("earlier") > 0) & (F.col("users") >= min_users)
                      & (F.col("users") * F.col("earlier") >= factor * so_far)).select(
        "log_date", "query", "users", (so_far / F.col("earlier")).alias("usual_users"), F.col("before").isNull().alias("first_seen"))
