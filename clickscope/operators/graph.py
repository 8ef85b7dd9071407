"""Query relations: queries sharing users, and clusters of queries linked through sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.reports import site_column


def related_queries(log: DataFrame, max_user_queries: int = 1000, k: int = 5, min_shared: int = 2) -> DataFrame:
    """For each query, the ``k`` other queries sharing the most users (at least ``min_shared``).

    Users with more than ``max_user_queries`` distinct queries (crawler-like)
    are left out entirely.  Because of that rule each remaining user adds at
    most ``max_user_queries``²/2 query pairs, so the self-join on the user is
    bounded per user; pair counts are combined per task before the shuffle.
    Queries of fewer than ``min_shared`` users can't share that many, so they
    are left out before the pairs are made.
    """
    uq = log.select("user_id", "query").distinct()
    heavy = uq.groupBy("user_id").agg(F.count(F.lit(1)).alias("nq")).where(F.col("nq") > max_user_queries)
    uq = uq.join(heavy.select("user_id"), "user_id", "left_anti")
    common = uq.groupBy("query").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_shared)
    # Pairs hold numbers, which are much smaller than texts; written once, so that each text keeps its number.
    texts = _checkpointed(common.select(F.col("query").alias("text"), F.monotonically_increasing_id().alias("number")))
    uq = uq.join(texts, F.col("query") == F.col("text")).select("user_id", "number")
    a = uq.select("user_id", F.col("number").alias("query"))
    b = uq.select("user_id", F.col("number").alias("related"))
    # Each unordered pair is counted once (query < related), then mirrored: the
    # relation is symmetric, so this halves the pairs a user contributes.
    pairs = a.join(b, "user_id").where(F.col("query") < F.col("related"))
    half = pairs.groupBy("query", "related").agg(F.count(F.lit(1)).alias("shared_users")).where(
        F.col("shared_users") >= min_shared)
    both = F.array(F.struct("query", "related"), F.struct(F.col("related").alias("query"), F.col("query").alias("related")))
    shared = half.select(F.explode(both).alias("pair"), "shared_users").select("pair.*", "shared_users")
    for side in ("query", "related"):
        text = texts.select(F.col("number").alias(side), F.col("text").alias("_text"))
        shared = shared.join(text, side).drop(side).withColumnRenamed("_text", side)
    w = Window.partitionBy("query").orderBy(F.col("shared_users").desc(), F.col("related"))
    return shared.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= k).select("query", "position", "related", "shared_users")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration by writing it under the shared folder."""
    from clickscope.session import new_location

    path = new_location(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def query_site_clusters(log: DataFrame, suffixes=None, max_rounds: int = 100) -> DataFrame:
    """Connected components of the query–site click graph, labelled by their smallest query.

    Min-label propagation: a site takes the smallest label among its
    queries, a query the smallest label among its sites, until no label
    changes.  Each round's labels are written out to cut the lineage.
    """
    edges = log.select("query", site_column(suffixes).alias("site")).where(
        F.col("query").isNotNull() & F.col("site").isNotNull()).distinct()
    edges = _checkpointed(edges)
    labels = _checkpointed(edges.select("query").distinct().withColumn("label", F.col("query")))
    for _ in range(max_rounds):
        site_label = edges.join(labels, "query").groupBy("site").agg(F.min("label").alias("label"))
        new = edges.join(site_label, "site").groupBy("query").agg(F.min("label").alias("label"))
        # Pointer jumping: a query also takes its label's label, which shortens long chains.
        hop = new.select(F.col("query").alias("label"), F.col("label").alias("_hop"))
        new = new.join(hop, "label", "left").select(
            "query", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
        new = _checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "query").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError("query-site clusters did not settle")
    sites = edges.join(labels, "query").select("label", "site").distinct()
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_queries"))
    nsites = sites.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_sites"))
    return labels.join(size, "label").join(nsites, "label").select(
        "query", F.col("label").alias("cluster"), "cluster_queries", "cluster_sites")
