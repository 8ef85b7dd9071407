"""Click models: position bias, site quality, query vectors and crawler scores.

All are fitted with DataFrame aggregations and joins; nothing leaves
the executors except single totals.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.reports import site_column
from clickscope.operators.traffic import well_formed_times


def _persisted(df: DataFrame, name: str) -> DataFrame:
    from clickscope.session import new_location

    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def position_bias_model(log: DataFrame, suffixes=None, iterations: int = 10, tol: float = 1e-6) -> DataFrame:
    """Fit a position-based click model: clicks(q, s, r) ≈ attractiveness(q, s) × propensity(r).

    The log has clicks but no impressions, so the model is fitted on the cells
    where a (query, site) was clicked at a rank, as a Poisson log-linear model
    with two multiplicative factors, by alternating closed-form updates
    (iterative proportional fitting):

    * attractiveness(q, s) = clicks of the pair / sum of propensities of its cells
    * propensity(r) = clicks at rank r / sum of attractiveness of the pairs clicked there

    Every rank from 1 counts.  The factors per rank are a table that is joined
    to the cells, and each round is one pass over the (query, site, rank)
    cells.  ``propensity`` is scaled so that the lowest rank clicked is 1.

    Returns one row per cell: observed clicks, the fitted attractiveness and
    propensity and the expected clicks.
    """
    cells = _persisted(
        log.where(F.col("result_rank") >= 1)
        .select("query", site_column(suffixes).alias("site"), "result_rank")
        .groupBy("query", "site", "result_rank").agg(F.count(F.lit(1)).alias("clicks")), "pbm_cells")
    pair = Window.partitionBy("query", "site")

    def with_attractiveness(ranks: DataFrame) -> DataFrame:
        return cells.join(ranks, "result_rank").select(
            "query", "site", "result_rank", "clicks", "propensity",
            (F.sum("clicks").over(pair) / F.sum("propensity").over(pair)).alias("attractiveness"))

    ranks = cells.select("result_rank").distinct().withColumn("propensity", F.lit(1.0))
    for _ in range(iterations):
        fitted = _persisted(with_attractiveness(ranks).groupBy("result_rank").agg(
            (F.sum("clicks") / F.sum("attractiveness")).alias("fitted"), F.first("propensity").alias("old")), "pbm_ranks")
        first = fitted.agg(F.min_by("fitted", "result_rank")).first()[0]
        if first is None:
            break
        ranks = fitted.select("result_rank", (F.col("fitted") / first).alias("propensity"))
        if fitted.agg(F.max(F.abs(F.col("fitted") / first - F.col("old")))).first()[0] < tol:
            break
    return with_attractiveness(ranks).select(
        "query", "site", "result_rank", "clicks", "attractiveness", "propensity",
        (F.col("attractiveness") * F.col("propensity")).alias("expected_clicks"))


def site_rank_quality(impressions: DataFrame, suffixes=None, min_attractiveness: float = 2.0,
                      tol: float = 1e-9) -> DataFrame:
    """Clicks per site and rank against what the rank alone explains.

    A result is clicked with the pull of its rank times the attractiveness of
    its site.  Both are fitted to the results shown:

    * attractiveness = (clicks of the site + 1) / (1 + pull of all its results)
    * pull = clicks at the rank / attractiveness of all results shown there

    The two are solved in turn until no pull moves by more than ``tol`` of
    itself.  Each round also scales attractiveness to a mean of 1, which the
    solution has, as the common scale alone would settle slowly.  A round
    reads one row per site and rank, however many results were shown.

    ``expected_clicks`` is what an average site would get at the rank;
    ``flagged`` sites have at least ``min_attractiveness``.
    """
    cells = _persisted(
        impressions.select(site_column(suffixes).alias("site"), "result_rank", "clicked")
        .groupBy("site", "result_rank").agg(
            F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks")), "site_ranks")
    site = Window.partitionBy("site")
    expected = F.col("impressions") * F.col("pull")

    def with_attractiveness(pulls: DataFrame) -> DataFrame:
        return cells.join(pulls, "result_rank").select(
            *cells.columns, "pull", expected.alias("expected_clicks"), (1 / F.count(F.lit(1)).over(site)).alias("part"),
            ((F.sum("clicks").over(site) + 1) / (F.sum(expected).over(site) + 1)).alias("attractiveness"))

    pulls = cells.select("result_rank").distinct().withColumn("pull", F.lit(1.0))
    moved = 1.0
    while moved > tol:
        fitted = _persisted(with_attractiveness(pulls).groupBy("result_rank").agg(
            (F.sum("clicks") / F.sum(F.col("attractiveness") * F.col("impressions"))).alias("pull"),
            F.first("pull").alias("old"), F.sum("part").alias("sites"),
            F.sum(F.col("part") * F.col("attractiveness")).alias("total")), "rank_pulls")
        change = F.when(F.col("pull") > 0, F.col("old") / F.col("pull"))
        mean, least, most = fitted.agg(F.sum("total") / F.sum("sites"), F.min(change), F.max(change)).first()
        if least is None:  # no result, or no click
            mean = least = most = mean or 1.0
        pulls = fitted.select("result_rank", (F.col("pull") * mean).alias("pull"))
        moved = max(abs(1 - least / mean), abs(1 - most / mean))
    return with_attractiveness(pulls).select(
        "site", "result_rank", "impressions", "clicks", "expected_clicks", "attractiveness",
        (F.col("attractiveness") >= min_attractiveness).alias("flagged"))


def query_embeddings(log: DataFrame, suffixes=None, dims: int = 32, seed: int = 7) -> DataFrame:
    """A unit vector per query from the sites and users its clicks share with other queries.

    Random indexing: every site and user gets a fixed pseudo-random ±1 vector
    (from a seeded hash, so no table of vectors is stored or shipped); a query's
    vector is the TF-IDF-weighted sum of the vectors of the sites and users it
    was clicked with, normalised.  Queries with similar sites and users get
    vectors with a large dot product.  The sum is ``dims`` aggregates of one
    grouping, computed per task and merged, so no query is gathered whole.
    """
    feats = (
        log.select("query", F.concat(F.lit("s:"), site_column(suffixes)).alias("feature"))
        .unionByName(log.select("query", F.concat(F.lit("u:"), F.col("user_id")).alias("feature")))
        .where(F.col("feature").isNotNull())
        .groupBy("query", "feature").agg(F.count(F.lit(1)).alias("n"))
    )
    n_queries = feats.select(F.count_distinct("query")).scalar()
    df = feats.groupBy("feature").agg(F.count(F.lit(1)).alias("df"))
    weighted = feats.join(df, "feature").select(
        "query", "feature",
        (F.log1p(F.col("n")) * F.log(n_queries / F.col("df"))).alias("w"))
    sums = [
        F.sum(F.when(F.pmod(F.xxhash64(F.lit(seed), F.lit(j), F.col("feature")), F.lit(2)) == 0, F.col("w"))
              .otherwise(-F.col("w"))).alias(f"d{j}")
        for j in range(dims)
    ]
    raw = weighted.groupBy("query").agg(*sums, F.count(F.lit(1)).alias("features"))
    vec = F.array(*[F.col(f"d{j}") for j in range(dims)])
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return raw.select(
        "query", "features", norm.alias("norm"),
        F.when(norm > 0, F.transform(vec, lambda x: x / norm)).otherwise(vec).alias("vector"))


def crawler_user_scores(log: DataFrame) -> DataFrame:
    """Score in [0, 1] of how machine-like each user's clicking is.

    Per user: clicks, distinct queries, active hours, the busiest minute's
    clicks, the share of clicks in the same second as the previous click and
    the share of night clicks (00-06).  Each signal is log-scaled and
    standardised over all users; the score is the logistic of their mean.
    Per-user statistics come from per-(user, day, second) counts, which are
    bounded per user-day, so a crawler's many clicks never pile into one task.
    """
    rows = well_formed_times(log)
    per_sec = rows.groupBy("user_id", "log_date", "visit_time").agg(F.count(F.lit(1)).alias("n"))
    minute = per_sec.groupBy("user_id", "log_date", F.substring("visit_time", 1, 5).alias("m")).agg(
        F.sum("n").alias("per_minute"))
    busiest = minute.groupBy("user_id").agg(F.max("per_minute").alias("max_per_minute"))
    per_user = per_sec.groupBy("user_id").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.col("n") - 1).alias("same_second"),
        F.sum(F.when(F.substring("visit_time", 1, 2) < "06", F.col("n"))).alias("night"),
        F.count_distinct("log_date", F.substring("visit_time", 1, 2)).alias("active_hours"),
    )
    queries = log.groupBy("user_id").agg(F.count_distinct("query").alias("queries"))
    f = per_user.join(busiest, "user_id").join(queries, "user_id", "left").select(
        "user_id", F.col("clicks").cast("bigint").alias("clicks"), F.coalesce("queries", F.lit(0)).alias("queries"),
        "active_hours", F.col("max_per_minute").cast("bigint").alias("max_per_minute"),
        (F.col("same_second") / F.col("clicks")).cast("double").alias("same_second_share"),
        (F.coalesce(F.col("night"), F.lit(0)) / F.col("clicks")).cast("double").alias("night_share"),
    )
    signals = {
        "clicks": F.log1p("clicks"),
        "queries": F.log1p("queries"),
        "per_hour": F.log1p(F.col("clicks") / F.col("active_hours")),
        "max_per_minute": F.log1p("max_per_minute"),
        "same_second": F.col("same_second_share"),
        "night": F.col("night_share"),
    }
    # Per-user signals are written once: both the statistics and the scores read them.
    f = _persisted(f.select("*", *[v.alias("_s_" + k) for k, v in signals.items()]), "crawler_signals")
    # The population statistics are one row of numbers, computed in one job.
    stats = f.agg(*[F.avg("_s_" + k).alias("m_" + k) for k in signals],
                  *[F.stddev_pop("_s_" + k).alias("sd_" + k) for k in signals]).first()

    def z_score(k):
        mean, sd = stats["m_" + k], stats["sd_" + k]
        if mean is None or not sd:
            return F.lit(0.0)
        return (F.col("_s_" + k) - F.lit(mean)) / F.lit(sd)

    z = [z_score(k) for k in signals]
    mean_z = sum((F.coalesce(x, F.lit(0.0)) for x in z), F.lit(0.0)) / F.lit(len(z))
    return f.select(
        "user_id", "clicks", "queries", "active_hours", "max_per_minute", "same_second_share", "night_share",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(2.0) * mean_z))).alias("score"))


