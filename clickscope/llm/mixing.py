"""Mixing documents to target weights of domains, with soft membership.

A document rarely belongs to one domain alone.  A naive Bayes classifier from
the labelled table gives each document a probability for each domain, and its
tokens count for the domains in these shares.  Rates (how often to use each
document) then come from least squares with projected gradients: each round
sums the expected tokens of each domain over all documents, and moves every
document's rate, never below zero, against the gaps to the targets.

A round is one aggregate of as many sums as there are domains.  The rates are
never stored: a document's rate follows from its own probabilities and the
gaps of the rounds so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import read, stored

DOMAINS = ("good", "poor", "toxic")
WEIGHTS = {"good": 0.9, "poor": 0.07, "toxic": 0.03}
SAMPLE = 10_000
VOCABULARY = 5_000
# Least chi-squared value (two degrees of freedom) of a telling word.
SURPRISE = 20.0
ADD = 0.5
ROUNDS = 40
CLOSE = 0.002
# Tokens of the first domain after mixing, against before: over 1, so that its documents all stay.
GROWTH = 1.1


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def domain_of() -> Column:
    """Domain of a row of ``labels``."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def word_weights(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[DataFrame, dict[str, float]]:
    """Telling words with their weight for each domain, and each domain's score of a text without any of them.

    Learned from at most ``sample`` labelled documents, the same on every run.
    A word is telling if its share of documents differs between the domains by
    more than chance.
    """
    chosen = (labels.select("doc_id", domain_of().alias("domain")).where("doc_id is not null and domain is not null")
              .groupBy("doc_id").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    examples = stored(documents.select("doc_id", words(F.col("text")).alias("words")).join(F.broadcast(chosen), "doc_id"), "examples")
    counted = {r["domain"]: r["count"] for r in examples.groupBy("domain").count().collect()}
    n = {d: counted.get(d, 0) + 1.0 for d in DOMAINS}
    total = sum(n.values())
    seen = examples.select("domain", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *[F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in DOMAINS])
    expected = {d: F.col("n") * n[d] / total for d in DOMAINS}
    surprise = sum((F.pow(F.col(d) - expected[d], 2) / expected[d] for d in DOMAINS), F.lit(0.0))
    told = seen.withColumn("surprise", surprise).where(F.col("surprise") >= SURPRISE).orderBy(F.desc("surprise"), "word").limit(VOCABULARY)
    share = {d: (F.col(d) + ADD) / (n[d] + 2 * ADD) for d in DOMAINS}
    table = stored(told.select("word", *[F.log(share[d] / (1 - share[d])).alias(d) for d in DOMAINS],
                               *[F.log(1 - share[d]).alias(f"without_{d}") for d in DOMAINS]), "word-weights")
    absent = table.agg(*[F.coalesce(F.sum(f"without_{d}"), F.lit(0.0)).alias(d) for d in DOMAINS]).first()
    return table.select("word", *DOMAINS), {d: math.log(n[d] / total) + absent[d] for d in DOMAINS}


def memberships(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_tokens`` and ``share``, the probability of each domain, for each input row."""
    weights, start = word_weights(documents, labels)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    # The empty string after the last word brings each domain's start, also to texts without a telling word.
    first = weights.sparkSession.range(1).select(F.lit("").alias("word"), *[F.lit(start[d]).alias(d) for d in DOMAINS])
    summed = (
        rows.select("row", "doc_id", F.size("words").cast("bigint").alias("n_tokens"),
                    F.explode(F.concat(F.array_distinct("words"), F.array(F.lit("")))).alias("word"))
        .join(F.broadcast(weights.unionByName(first)), "word")
        .groupBy("row", "doc_id", "n_tokens").agg(*[F.sum(d).alias(d) for d in DOMAINS]))
    highest = F.greatest(*DOMAINS)
    return summed.select("row", "doc_id", "n_tokens", F.array(*[F.exp(F.col(d) - highest) for d in DOMAINS]).alias("part")).select(
        "row", "doc_id", "n_tokens",
        F.transform("part", lambda p: p / F.aggregate("part", F.lit(0.0), lambda a, b: a + b)).alias("share"))


def rate_after(steps: list[list[float]]) -> Column:
    """A document's rate after projected steps from 1, given its ``share``."""
    if not steps:
        return F.lit(1.0)
    gaps = F.array(*[F.struct(*[F.lit(float(g)).alias(d) for d, g in zip(DOMAINS, step, strict=True)]) for step in steps])
    move = lambda s: sum((F.col("share")[k] * s[d] for k, d in enumerate(DOMAINS)), F.lit(0.0))
    return F.aggregate(gaps, F.lit(1.0), lambda rate, s: F.greatest(F.lit(0.0), rate + move(s)))


def fit_rates(members: DataFrame, weights: dict[str, float] = WEIGHTS, growth: float = GROWTH) -> DataFrame:
    """``members`` with ``rate``, so that expected tokens meet the weights.

    The total follows from the first domain, whose tokens grow by ``growth``.
    A domain without any tokens can't be met and is left out.
    """
    expected = lambda rate: members.agg(*[
        F.coalesce(F.sum(F.col("n_tokens") * F.col("share")[k] * rate), F.lit(0.0)) for k in range(len(DOMAINS))]).first()
    have = [float(x) for x in expected(F.lit(1.0))]
    total = growth * have[0] / weights[DOMAINS[0]]
    target = [total * weights[d] for d in DOMAINS]
    steps: list[list[float]] = []
    now = have
    for _ in range(ROUNDS):
        gap = [(t - x) / h if h else 0.0 for t, x, h in zip(target, now, have, strict=True)]
        if max(abs(g * h) for g, h in zip(gap, have, strict=True)) <= CLOSE * total:
            break
        steps.append(gap)
        now = [float(x) for x in expected(rate_after(steps))]
    return members.withColumn("rate", rate_after(steps))


def copies(rate: Column, key: Column) -> Column:
    """Whole number of uses whose mean over documents is ``rate``; the same on every run."""
    draw = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + draw).cast("int")


def mix(documents: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """Domain shares, rate and number of uses of each document, one row for each input row.

    Columns: ``doc_id``, ``n_tokens`` (words), one share for each domain,
    ``rate`` and ``copies``.  Null and empty texts have no tokens and the
    shares that no telling word gives.  Labels without an id or a class are
    ignored; other columns are ignored.
    """
    fitted = fit_rates(stored(memberships(documents, labels), "memberships"), weights)
    return fitted.select("doc_id", "n_tokens", *[F.col("share")[k].alias(d) for k, d in enumerate(DOMAINS)],
                         "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def apply_mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``docs`` with each one repeated or left out as the weights ask.

    Rows that share a ``doc_id`` follow the largest of their numbers; rows
    without one are used once.
    """
    # Longer than any column of docs, so the names are free.
    prefix = "_" * (1 + max(map(len, docs.columns)))
    key, number, use = f"{prefix}key", f"{prefix}number", f"{prefix}use"
    uses = mix(docs, labels, weights).where("doc_id is not null").groupBy(F.col("doc_id").alias(key)).agg(
        F.max("copies").alias(number))
    joined = docs.join(uses.where(F.col(number) != 1), F.col("doc_id") == F.col(key), "left")
    return joined.withColumn(use, F.explode(F.array_repeat(F.lit(0), F.coalesce(number, F.lit(1))))).drop(key, number, use)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares and rates of every document of the ``documents`` table, by the ``labels`` table."""
    return mix(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
