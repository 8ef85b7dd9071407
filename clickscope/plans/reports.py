"""Count reports over the stored table and the console reports over the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import reports as R
from clickscope.operators.results import counts_json, first_groups, report_json
from clickscope.plans import oracle_sql as Q
from clickscope.plans.common import DEFAULT_END, DEFAULT_START, click_log, default_suffixes, parsed_lines

RANGE = "visit_time >= '09:00:00' AND visit_time <= '17:00:00'"


def traffic_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored clicks in the range with the numbers of distinct queries and sites."""
    return R.traffic_summary(click_log(spark, data_dir), start, end, default_suffixes(spark, data_dir))


TRAFFIC_SUMMARY_SQL = f"""
SELECT count(*) AS clicks, count(DISTINCT query) AS queries, count(DISTINCT {Q.site_sql('url')}) AS sites
FROM click_log WHERE {RANGE}"""


def clicks_by_query(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored clicks per exact query text in the range."""
    return R.clicks_by_query(click_log(spark, data_dir), start, end)


CLICKS_BY_QUERY_SQL = f"SELECT query, count(*) AS clicks FROM click_log WHERE {RANGE} GROUP BY query"


def clicks_by_site(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stored clicks per first-match site in the range."""
    return R.clicks_by_site(click_log(spark, data_dir), start, end, default_suffixes(spark, data_dir))


CLICKS_BY_SITE_SQL = f"""
SELECT {Q.site_sql('url')} AS site, count(*) AS clicks FROM click_log WHERE {RANGE} GROUP BY 1"""


def clicks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks per exact user ID, all days."""
    return R.clicks_by_user(click_log(spark, data_dir))


CLICKS_BY_USER_SQL = "SELECT user_id, count(*) AS clicks FROM click_log GROUP BY user_id"


def clicks_by_user_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks per day and user."""
    return R.clicks_by_user(click_log(spark, data_dir), per_day=True)


CLICKS_BY_USER_PER_DAY_SQL = "SELECT log_date, user_id, count(*) AS clicks FROM click_log GROUP BY 1, 2"


def clicks_by_query_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks per query and rank, labelled ``query=>rank``."""
    return R.clicks_by_query_rank(click_log(spark, data_dir))


CLICKS_BY_QUERY_RANK_SQL = """
SELECT query, result_rank, query || '=>' || coalesce(CAST(result_rank AS VARCHAR), '') AS label,
       count(*) AS clicks
FROM click_log GROUP BY query, result_rank"""


def clicks_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks per result rank."""
    return R.clicks_by_rank(click_log(spark, data_dir))


CLICKS_BY_RANK_SQL = "SELECT result_rank, count(*) AS clicks FROM click_log GROUP BY result_rank"


def traffic_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Total, per-query and per-site clicks in the range, from one read of the raw log."""
    return R.traffic_report(parsed_lines(spark, data_dir), start, end, default_suffixes(spark, data_dir))


TRAFFIC_REPORT_SQL = f"""WITH {Q.PARSED_LINES},
r AS (SELECT query, {Q.site_sql('url')} AS site FROM parsed_lines WHERE {RANGE})
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS item, (SELECT count(*) FROM r) AS clicks
UNION ALL SELECT 'query', query, count(*) FROM r GROUP BY query
UNION ALL SELECT 'site', site, count(*) FROM r GROUP BY site"""


def traffic_report_json(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                        n: int = 100) -> DataFrame:
    """The traffic report as one JSON object, each map cut to its first ``n`` keys."""
    return report_json(traffic_report(spark, data_dir, start, end), n)


TRAFFIC_REPORT_JSON_SQL = f"""WITH {Q.PARSED_LINES},
r AS (SELECT query, {Q.site_sql('url')} AS site FROM parsed_lines WHERE {RANGE}),
q AS (SELECT query, count(*) AS c FROM r GROUP BY query ORDER BY query LIMIT 100),
s AS (SELECT site, count(*) AS c FROM r GROUP BY site ORDER BY site LIMIT 100)
SELECT CAST(json_object('search', (SELECT count(*) FROM r),
                        'searchCount', (SELECT coalesce(CAST(to_json(map(list(query ORDER BY query), list(c ORDER BY query))) AS JSON), '{{}}') FROM q),
                        'visitCount', (SELECT coalesce(CAST(to_json(map(list(site ORDER BY site), list(c ORDER BY site))) AS JSON), '{{}}') FROM s))
            AS VARCHAR) AS report"""


def user_frequency_report(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Clicks per user over the raw log, first ``n`` users in ID order, with the number of users."""
    counts = R.clicks_by_user(parsed_lines(spark, data_dir))
    return first_groups(counts, "user_id", n).select("user_id", "clicks", "total_groups", "truncated")


USER_FREQUENCY_REPORT_SQL = f"""WITH {Q.PARSED_LINES},
g AS (SELECT user_id, count(*) AS clicks FROM parsed_lines GROUP BY user_id)
SELECT user_id, clicks, (SELECT count(*) FROM g) AS total_groups, (SELECT count(*) FROM g) > 100 AS truncated
FROM g ORDER BY user_id LIMIT 100"""


def rank_behavior_report(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Clicks per query and rank over the raw log, first ``n`` labels in binary order."""
    counts = R.clicks_by_query_rank(parsed_lines(spark, data_dir))
    return first_groups(counts, ["label", "query", "result_rank"], n).select(
        "query", "result_rank", "label", "clicks", "total_groups", "truncated")


RANK_BEHAVIOR_REPORT_SQL = f"""WITH {Q.PARSED_LINES},
g AS (SELECT query, result_rank, query || '=>' || coalesce(CAST(result_rank AS VARCHAR), '') AS label,
             count(*) AS clicks
      FROM parsed_lines GROUP BY query, result_rank)
SELECT query, result_rank, label, clicks, (SELECT count(*) FROM g) AS total_groups,
       (SELECT count(*) FROM g) > 100 AS truncated
FROM g ORDER BY label, query, result_rank NULLS FIRST LIMIT 100"""


def usage_reports_json(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Clicks per user, and per query and rank, over the raw log: each report as one JSON object."""
    log = parsed_lines(spark, data_dir)
    return counts_json({
        "users": R.clicks_by_user(log).withColumnRenamed("user_id", "key"),
        "ranks": R.clicks_by_query_rank(log).withColumnRenamed("label", "key"),
    }, n)


USAGE_REPORTS_JSON_SQL = f"""WITH {Q.PARSED_LINES},
g AS (SELECT 'users' AS report, user_id AS key, count(*) AS clicks FROM parsed_lines GROUP BY user_id
      UNION ALL
      SELECT 'ranks', query || '=>' || coalesce(CAST(result_rank AS VARCHAR), ''), count(*) FROM parsed_lines
      GROUP BY query, result_rank),
r AS (SELECT *, row_number() OVER (PARTITION BY report ORDER BY key) AS rn FROM g)
SELECT n.report, coalesce(CAST((SELECT to_json(map(list(key ORDER BY key), list(clicks ORDER BY key))) FROM r
                                WHERE r.report = n.report AND rn <= 100 HAVING count(*) > 0) AS VARCHAR), '{{}}') AS body,
       (SELECT count(*) FROM g WHERE g.report = n.report) AS groups,
       (SELECT count(*) FROM g WHERE g.report = n.report) > 100 AS truncated
FROM (VALUES ('users'), ('ranks')) n(report)"""
