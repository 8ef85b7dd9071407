"""Export and import jobs: wide-column cells and JSON documents."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import quality as QL
from clickscope.operators.publishing import publishable_clicks
from clickscope.plans.common import click_log, table
from clickscope.plans.oracle_sql import PARSED_LINES
from clickscope.plans.quality import DEDUPE_CLICK_LOG_SQL
from clickscope.schema import CLICK_FIELDS
from clickscope.session import new_location
from clickscope.sources import cells as C
from clickscope.sources import documents as D
from clickscope.sources import sinks
from clickscope.sources.raw import parse_log


def export_cells(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored clicks as wide-column cells, written as tab-separated files and read back."""
    target = target or new_location(spark, "cells")
    C.write_cells(C.to_cells(click_log(spark, data_dir)), target)
    return C.read_cells(spark, target)


EXPORT_CELLS_SQL = """
SELECT * FROM (
  SELECT record_id AS row_key, 'infos' AS family, 'visit_time' AS qualifier, visit_time AS value FROM click_log
  UNION ALL SELECT record_id, 'infos', 'u_id', user_id FROM click_log
  UNION ALL SELECT record_id, 'infos', 'query_word', query FROM click_log
  UNION ALL SELECT record_id, 'infos', 'rank', CAST(result_rank AS VARCHAR) FROM click_log
  UNION ALL SELECT record_id, 'infos', 'ordinal', CAST(click_order AS VARCHAR) FROM click_log
  UNION ALL SELECT record_id, 'infos', 'url', url FROM click_log
) WHERE value IS NOT NULL"""


def import_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click records rebuilt from the cell dump, latest version of each cell."""
    return C.from_cells(table(spark, data_dir, "log_cells"))


IMPORT_CELLS_SQL = """
WITH k AS (
  SELECT row_key, qualifier, max({'t': cell_ts, 'v': value}).v AS v
  FROM log_cells
  WHERE family = 'infos' AND qualifier IN ('visit_time', 'u_id', 'query_word', 'rank', 'ordinal', 'url')
  GROUP BY row_key, qualifier)
SELECT row_key AS record_id,
       max(v) FILTER (WHERE qualifier = 'visit_time') AS visit_time,
       max(v) FILTER (WHERE qualifier = 'u_id') AS user_id,
       max(v) FILTER (WHERE qualifier = 'query_word') AS query,
       CASE WHEN regexp_full_match(max(v) FILTER (WHERE qualifier = 'rank'), '[0-9]+')
            THEN TRY_CAST(max(v) FILTER (WHERE qualifier = 'rank') AS INTEGER) END AS result_rank,
       CASE WHEN regexp_full_match(max(v) FILTER (WHERE qualifier = 'ordinal'), '[0-9]+')
            THEN TRY_CAST(max(v) FILTER (WHERE qualifier = 'ordinal') AS INTEGER) END AS click_order,
       max(v) FILTER (WHERE qualifier = 'url') AS url
FROM k GROUP BY row_key"""


def export_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored clicks as flat JSON documents, written as JSON-lines files and returned with their ids."""
    docs = D.to_documents(click_log(spark, data_dir))
    target = target or new_location(spark, "documents")
    docs.write.mode("overwrite").parquet(target + "/by_id")
    saved = spark.read.parquet(target + "/by_id")
    saved.select("body").write.mode("overwrite").text(target + "/jsonl")
    return saved


EXPORT_DOCUMENTS_SQL = """
SELECT record_id AS doc_id,
       '{' || concat_ws(',',
         CASE WHEN visit_time IS NOT NULL THEN '"visit_time":' || to_json(visit_time) END,
         CASE WHEN user_id IS NOT NULL THEN '"u_id":' || to_json(user_id) END,
         CASE WHEN query IS NOT NULL THEN '"query_word":' || to_json(query) END,
         CASE WHEN result_rank IS NOT NULL THEN '"rank":' || to_json(CAST(result_rank AS VARCHAR)) END,
         CASE WHEN click_order IS NOT NULL THEN '"ordinal":' || to_json(CAST(click_order AS VARCHAR)) END,
         CASE WHEN url IS NOT NULL THEN '"url":' || to_json(url) END) || '}' AS body
FROM click_log"""


def import_documents(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed click records from JSON documents; unreadable or incomplete ones are quarantined."""
    records, bad = D.from_documents(table(spark, data_dir, "log_documents"))
    bad.write.mode("append").parquet(quarantine or new_location(spark, "quarantine/documents"))
    return records


IMPORT_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, body FROM log_documents
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.visit_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(body, '$.u_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(body, '$.query_word') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(body, '$.rank') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(body, '$.ordinal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(body, '$.url') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false))
SELECT doc_id, json_extract_string(body, '$.visit_time') AS visit_time,
       json_extract_string(body, '$.u_id') AS user_id, json_extract_string(body, '$.query_word') AS query,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.rank'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(body, '$.rank') AS INTEGER) END AS result_rank,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.ordinal'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(body, '$.ordinal') AS INTEGER) END AS click_order,
       json_extract_string(body, '$.url') AS url
FROM d"""


def publish_click_log(spark: SparkSession, data_dir: str, secret: str | None = None, min_users: int = 5,
                      target: str | None = None) -> DataFrame:
    """A copy of the stored clicks for sharing, written as a table of its own.

    Users get keys derived from ``secret``, and queries of fewer than
    ``min_users`` users are withheld.  Pass a secret to get the same keys again;
    without one, a random secret is used once and forgotten.  What is derived
    from it appears in Spark's plans, so keep event logs as private as the log.
    """
    log = QL.dedupe_click_log(click_log(spark, data_dir))
    clicks = publishable_clicks(log, secret or secrets.token_hex(32), min_users)
    target = target or new_location(spark, "published_clicks")
    clicks.write.partitionBy("log_date").parquet(target)
    return spark.read.schema(clicks.schema).parquet(target).select(*clicks.columns)


HISTORY_COLUMNS = ["origin", "origin_id", "log_date", *CLICK_FIELDS]


def build_click_history(spark: SparkSession, data_dir: str, documents_day: str = "2026-10-28",
                        cells_day: str = "2026-10-29", target: str | None = None) -> DataFrame:
    """One history of all clicks: both exports, the stored table, and the raw lines that were never stored.

    ``origin`` and ``origin_id`` say where each click comes from.  The exports
    carry no date, so their days are given.  A source line has one row, however
    often it was stored.  The history is written partitioned by day; unreadable
    documents and rejected lines go to quarantine.
    """
    lines, stored = table(spark, data_dir, "log_lines"), click_log(spark, data_dir)
    sinks.quarantine(lines, new_location(spark, "quarantine/history"))
    unstored = parse_log(lines).dropDuplicates(["source_file", "line_no"]).join(
        stored.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    place = F.concat("source_file", F.lit("#"), F.col("line_no").cast("string"))
    parts = [
        ("documents", "doc_id", F.lit(documents_day).cast("date"), import_documents(spark, data_dir)),
        ("cells", "record_id", F.lit(cells_day).cast("date"), import_cells(spark, data_dir)),
        ("stored", "record_id", F.col("log_date"), QL.dedupe_click_log(stored)),
        ("raw", place, F.col("log_date"), unstored),
    ]
    clicks = [rows.select(F.lit(origin).alias("origin"), (F.col(key) if isinstance(key, str) else key).alias("origin_id"),
                          day.alias("log_date"), *CLICK_FIELDS) for origin, key, day, rows in parts]
    history = reduce(DataFrame.unionByName, clicks)
    target = target or new_location(spark, "click_history")
    history.write.partitionBy("log_date").parquet(target)
    return spark.read.schema(history.schema).parquet(target).select(*HISTORY_COLUMNS)


_FIELDS = ", ".join(CLICK_FIELDS)
BUILD_CLICK_HISTORY_SQL = f"""WITH {PARSED_LINES}
SELECT 'documents' AS origin, doc_id AS origin_id, DATE '2026-10-28' AS log_date, {_FIELDS} FROM ({IMPORT_DOCUMENTS_SQL})
UNION ALL SELECT 'cells', record_id, DATE '2026-10-29', {_FIELDS} FROM ({IMPORT_CELLS_SQL})
UNION ALL SELECT 'stored', record_id, log_date, {_FIELDS} FROM ({DEDUPE_CLICK_LOG_SQL})
UNION ALL SELECT DISTINCT 'raw', source_file || '#' || line_no, log_date, {_FIELDS} FROM parsed_lines p
WHERE NOT EXISTS (SELECT 1 FROM click_log c WHERE c.source_file = p.source_file AND c.line_no = p.line_no)"""
