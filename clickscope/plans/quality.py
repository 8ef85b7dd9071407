"""Load-quality jobs over the raw lines and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import quality as QL
from clickscope.plans import oracle_sql as Q
from clickscope.plans.common import click_log, table
from clickscope.session import new_location
from clickscope.sources.tables import read_log_table


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, accepted, rejected, blank and repeated lines."""
    return QL.load_audit(table(spark, data_dir, "log_lines"))


LOAD_AUDIT_SQL = f"""WITH {Q.LINE_TOKENS}
SELECT t.source_file,
       TRY_CAST(regexp_extract(t.source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS log_date,
       count(*) AS lines, count(*) FILTER (WHERE n_tokens >= 6) AS accepted,
       count(*) FILTER (WHERE n_tokens < 6) AS rejected,
       count(*) FILTER (WHERE regexp_full_match(t.value, '[\\x00-\\x20]*')) AS blank,
       count(*) FILTER (WHERE p.value IS NOT NULL AND p.value = t.value) AS repeated,
       min(t.line_no) AS first_line, max(t.line_no) AS last_line
FROM line_tokens t LEFT JOIN log_lines p ON p.source_file = t.source_file AND p.line_no = t.line_no - 1
GROUP BY t.source_file"""


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the two parsers read differently."""
    return QL.parser_disagreements(table(spark, data_dir, "log_lines"))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank raw lines that repeat the line just before them."""
    return QL.redelivered_lines(table(spark, data_dir, "log_lines"))


REDELIVERED_LINES_SQL = r"""
SELECT t.source_file, t.line_no, t.value
FROM log_lines t JOIN log_lines p ON p.source_file = t.source_file AND p.line_no = t.line_no - 1
WHERE p.value = t.value AND NOT regexp_full_match(t.value, '[\x00-\x20]*')"""


def double_loaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines stored more than once."""
    return QL.double_loaded_records(click_log(spark, data_dir))


DOUBLE_LOADED_RECORDS_SQL = """
SELECT source_file, line_no, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT (visit_time, user_id, query, result_rank, click_order, url)) = 1 AS same_fields
FROM click_log WHERE source_file IS NOT NULL AND line_no IS NOT NULL
GROUP BY source_file, line_no HAVING count(*) >= 2"""


def dedupe_click_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The stored table with one row per source line, written to a new location."""
    target = target or new_location(spark, "click_log_deduped")
    QL.dedupe_click_log(click_log(spark, data_dir)).write.partitionBy("log_date").parquet(target)
    return read_log_table(spark, target)


DEDUPE_CLICK_LOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at, record_id) AS rn
  FROM click_log WHERE source_file IS NOT NULL AND line_no IS NOT NULL)
WHERE rn = 1
UNION ALL SELECT * FROM click_log WHERE source_file IS NULL OR line_no IS NULL"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: raw lines missing from storage, stored twice, or stored without a raw line."""
    return QL.load_reconciliation(table(spark, data_dir, "log_lines"), click_log(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""WITH {Q.LINE_TOKENS},
s AS (SELECT source_file, line_no, count(*) AS n FROM click_log WHERE source_file IS NOT NULL
      GROUP BY source_file, line_no),
j AS (SELECT coalesce(t.source_file, s.source_file) AS source_file, coalesce(t.line_no, s.line_no) AS line_no,
             t.n_tokens >= 6 AS accepted, t.source_file IS NOT NULL AS in_raw, coalesce(s.n, 0) AS n
      FROM line_tokens t FULL JOIN s ON t.source_file = s.source_file AND t.line_no = s.line_no)
SELECT source_file, count(*) FILTER (WHERE accepted) AS raw_accepted, CAST(sum(n) AS BIGINT) AS stored_rows,
       count(*) FILTER (WHERE line_no IS NOT NULL AND n > 0) AS stored_lines,
       count(*) FILTER (WHERE accepted AND n = 0) AS missing,
       count(*) FILTER (WHERE line_no IS NOT NULL AND n >= 2) AS doubled,
       count(*) FILTER (WHERE line_no IS NOT NULL AND n > 0 AND NOT in_raw) AS orphans
FROM j GROUP BY source_file"""


PARSER_DISAGREEMENTS_SQL = r"""
WITH t AS (
  SELECT source_file, line_no, value,
         CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                         '[ \t\n\x0B\f\r]+') END AS a,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS b
  FROM log_lines),
f AS (
  SELECT source_file, line_no, value, len(a) >= 6 AS a_accepted, len(b) >= 6 AS b_accepted,
         a[1] AS a1, a[2] AS a2, a[3] AS a3,
         CASE WHEN regexp_full_match(a[4], '[0-9]+') THEN TRY_CAST(a[4] AS INTEGER) END AS a4,
         CASE WHEN regexp_full_match(a[5], '[0-9]+') THEN TRY_CAST(a[5] AS INTEGER) END AS a5, a[6] AS a6,
         b[1] AS b1, b[2] AS b2, b[3] AS b3,
         CASE WHEN regexp_full_match(b[4], '[0-9]+') THEN TRY_CAST(b[4] AS INTEGER) END AS b4,
         CASE WHEN regexp_full_match(b[5], '[0-9]+') THEN TRY_CAST(b[5] AS INTEGER) END AS b5, b[6] AS b6
  FROM t),
d AS (
  SELECT source_file, line_no, value, a_accepted, b_accepted,
         CASE WHEN a_accepted AND b_accepted THEN list_filter([
           CASE WHEN a1 IS DISTINCT FROM b1 THEN 'visit_time' END,
           CASE WHEN a2 IS DISTINCT FROM b2 THEN 'user_id' END,
           CASE WHEN a3 IS DISTINCT FROM b3 THEN 'query' END,
           CASE WHEN a4 IS DISTINCT FROM b4 THEN 'result_rank' END,
           CASE WHEN a5 IS DISTINCT FROM b5 THEN 'click_order' END,
           CASE WHEN a6 IS DISTINCT FROM b6 THEN 'url' END], lambda x: x IS NOT NULL)
         ELSE []::VARCHAR[] END AS differing
  FROM f)
SELECT * FROM d WHERE a_accepted <> b_accepted OR (a_accepted AND len(differing) > 0)"""
