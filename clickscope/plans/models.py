"""Model jobs: position bias, query vectors and crawler scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import models as M
from clickscope.plans.common import click_log, default_suffixes, parsed_lines, table


def position_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank propensity and (query, site) attractiveness fitted on the stored clicks."""
    return M.position_bias_model(click_log(spark, data_dir), default_suffixes(spark, data_dir))


def site_rank_quality(spark: SparkSession, data_dir: str, min_attractiveness: float = 2.0) -> DataFrame:
    """Sites clicked far above what the position of their results explains."""
    return M.site_rank_quality(table(spark, data_dir, "impressions"), default_suffixes(spark, data_dir), min_attractiveness)


def query_embeddings(spark: SparkSession, data_dir: str, dims: int = 32) -> DataFrame:
    """A vector per stored query from its co-clicked sites and users."""
    return M.query_embeddings(click_log(spark, data_dir), default_suffixes(spark, data_dir), dims)


def crawler_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A crawler-likeness score per user of the raw log."""
    return M.crawler_user_scores(parsed_lines(spark, data_dir))
