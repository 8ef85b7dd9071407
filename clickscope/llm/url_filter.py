"""URL filter: fixed rules first, then trust and distrust spread over the links between hosts.

Rules name a host, its subdomains and a path prefix.  Pages that no rule fits
are judged by their host.  Trust starts at hosts with allowed pages and follows
their links, as in personalised PageRank.  Distrust starts at hosts with
blocked pages and runs against the links: who links to bad hosts is suspect, by
the share of its links that lead there and however many others do the same.
A host is also tied to its parent domain in both directions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import LOWER, UPPER, read, stored

# (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

DAMPING = 0.85
# Each round shrinks what is still missing from a host's distrust by the damping; these bring it under 0.01.
STEPS = math.ceil(math.log(0.01) / math.log(DAMPING))
# A host is blocked from this share of distrust on, unless its trust is larger.
LEAST_DISTRUST = 0.5

# Everything up to the first "://", then the host, then the path.
PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower(column: Column) -> Column:
    return F.translate(column, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty where there is no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return lower(F.regexp_extract(url, PARTS, 1)), F.regexp_extract(url, PARTS, 2)


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``; null where none does."""
    fits = []
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r)):
        fit = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        fits.append((fit, host + path, verdict))
    nothing = F.lit(None).cast("string")
    return (
        F.coalesce(*[F.when(fit, F.lit(text)) for fit, text, _ in fits], nothing),
        F.coalesce(*[F.when(fit, F.lit(verdict)) for fit, _, verdict in fits], nothing),
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source``, ``target`` between hosts, ties to parent domains included."""
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))).alias("target"),
    ).select("source", lower(F.col("target")).alias("target"))
    parent = F.regexp_extract("host", r"\A[^.]+\.(.+\..+)\z", 1)
    ties = pages.select("host").distinct().select(F.col("host").alias("a"), parent.alias("b")).where("b <> ''")
    return (
        linked.unionByName(ties.selectExpr("a as source", "b as target"))
        .unionByName(ties.selectExpr("b as source", "a as target"))
        .where("source <> '' and target <> '' and source <> target").distinct()
    )


def spread_trust(seeds: DataFrame, links: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after ``steps`` rounds from ``seeds`` (same columns, 0 to 1).

    Both are shares, 0 to 1.  Trust: of all random walks that end at the host,
    the part that began at a trusted one.  Distrust: a host with seeds keeps
    its own; any other has the mean of the hosts it links to, damped.  Each round is written to the shared folder, so a lost
    executor repeats part of one round.
    """
    shared = links.join(links.groupBy("source").agg((damping / F.count("*")).alias("share")), "source")
    known = seeds.where("trust + distrust > 0").select(F.col("host").alias("source"))
    edges = stored(
        shared.selectExpr("source as host", "target as to", "'trust' as kind", "share").unionByName(
            shared.join(known, "source", "left_anti").selectExpr("target as host", "source as to", "'distrust' as kind", "share")),
        "host-edges")
    own = stored(seeds.selectExpr("host", "stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)").select(
        "host", "kind", "seed", F.when(F.col("kind") == "trust", 1 - damping).otherwise(1.0).alias("whole")).select(
        "host", "kind", (F.col("seed") * F.col("whole")).alias("part"), "whole"), "host-seeds")
    ranks = own
    for _ in range(steps):
        received = ranks.join(edges, ["host", "kind"]).select(
            F.col("to").alias("host"), "kind", (F.col("part") * F.col("share")).alias("part"),
            F.when(F.col("kind") == "trust", F.col("whole") * F.col("share")).otherwise(0.0).alias("whole"))
        ranks = stored(own.unionByName(received).groupBy("host", "kind").agg(
            F.sum("part").alias("part"), F.sum("whole").alias("whole")), "host-ranks")
    share = F.try_divide("part", "whole")
    return ranks.groupBy("host").agg(
        *[F.max(F.when(F.col("kind") == kind, share)).alias(kind) for kind in ("trust", "distrust")])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on each page, one row for each input row.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (the longest one that
    fits, or null), ``verdict`` (``allow`` or ``block``), ``trust`` and
    ``distrust`` of the host.  Without a rule, a page is blocked if its host's
    distrust exceeds its trust and a fixed least amount.

    A null URL or one without ``://`` has an empty host and path, fits no
    rule and is allowed.  A null ``html`` has no links.  Repeated rows get
    equal results, other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(rules)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = parsed.drop("html").withColumns({"rule": rule, "given": verdict})
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("given", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("given", F.lit("")) == "block").cast("double")).alias("distrust"))
    ranks = spread_trust(seeds, host_links(parsed))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST)
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page of the ``pages`` table."""
    return filter_urls(read(spark, data_dir, "pages"))
