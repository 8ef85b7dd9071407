"""Shared inputs of the jobs: the standard tables, parsed lines and site suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.functions.sites import load_suffixes
from clickscope.sources.raw import parse_log
from clickscope.sources.tables import read_table, spread

# The large tables; their scans are spread over the cluster when they arrive as few unsplittable units.
LARGE_TABLES = ("log_lines", "click_log", "log_cells", "log_documents", "impressions")

# Default time-of-day range of the range reports.
DEFAULT_START = "09:00:00"
DEFAULT_END = "17:00:00"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    return spread(df) if name in LARGE_TABLES else df


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``log_lines`` through the default parser."""
    return parse_log(table(spark, data_dir, "log_lines"))


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "click_log")


def default_suffixes(spark: SparkSession, data_dir: str) -> list[str]:
    """Suffixes of the first-match site rule (the default list, in position order)."""
    return load_suffixes(read_table(spark, data_dir, "site_suffixes"), default_only=True)


def all_suffixes(spark: SparkSession, data_dir: str) -> list[str]:
    """Every suffix of ``site_suffixes``, for the suffix rule."""
    return load_suffixes(read_table(spark, data_dir, "site_suffixes"), default_only=False)
