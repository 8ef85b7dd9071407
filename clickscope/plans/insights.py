"""Analytics jobs over the raw log and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import graph as G
from clickscope.operators import sessions as SS
from clickscope.operators import suggestions as SG
from clickscope.operators import traffic as T
from clickscope.plans import oracle_sql as Q
from clickscope.plans.common import click_log, default_suffixes, parsed_lines, table
from clickscope.sources.raw import parse_log_whole_queries

CLOCK_SQL = "regexp_full_match(visit_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')"


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users and queries per day and hour, from the raw log."""
    return T.hourly_traffic(parsed_lines(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""WITH {Q.PARSED_LINES}
SELECT log_date, CAST(substr(visit_time, 1, 2) AS INTEGER) AS hour, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(DISTINCT query) AS queries
FROM parsed_lines WHERE {CLOCK_SQL} GROUP BY 1, 2"""


def site_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per day and site, from the raw log."""
    return T.site_traffic_by_day(parsed_lines(spark, data_dir), default_suffixes(spark, data_dir))


SITE_TRAFFIC_BY_DAY_SQL = f"""WITH {Q.PARSED_LINES}
SELECT log_date, {Q.site_sql('url')} AS site, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM parsed_lines GROUP BY 1, 2"""


def top_queries_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most clicked queries of each day in the raw log."""
    return T.top_queries_per_day(parsed_lines(spark, data_dir), k)


TOP_QUERIES_PER_DAY_SQL = f"""WITH {Q.PARSED_LINES},
c AS (SELECT log_date, query, count(*) AS clicks FROM parsed_lines GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY clicks DESC, query) AS INTEGER) AS position
      FROM c)
SELECT log_date, position, query, clicks FROM r WHERE position <= 10"""


def top_sites_per_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every stored query, its three most clicked sites and their shares."""
    return T.top_sites_per_query(click_log(spark, data_dir), default_suffixes(spark, data_dir), k)


TOP_SITES_PER_QUERY_SQL = f"""
WITH c AS (SELECT query, {Q.site_sql('url')} AS site, count(*) AS clicks FROM click_log GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY clicks DESC, site) AS INTEGER) AS position,
             sum(clicks) OVER (PARTITION BY query) AS total
      FROM c)
SELECT query, position, site, clicks, clicks / total AS share FROM r WHERE position <= 3"""


def distinct_users_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users and days per stored query."""
    return T.distinct_users_per_query(click_log(spark, data_dir))


DISTINCT_USERS_PER_QUERY_SQL = """
SELECT query, count(*) AS clicks, count(DISTINCT user_id) AS users, count(DISTINCT log_date) AS days
FROM click_log GROUP BY query"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the raw log: clicks, users, queries and the busiest user's share."""
    return T.daily_active_users(parsed_lines(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = f"""WITH {Q.PARSED_LINES},
u AS (SELECT log_date, user_id, count(*) AS c FROM parsed_lines GROUP BY 1, 2)
SELECT d.log_date, d.clicks, d.users, d.queries, m.top / d.clicks AS top_user_share
FROM (SELECT log_date, count(*) AS clicks, count(DISTINCT user_id) AS users, count(DISTINCT query) AS queries
      FROM parsed_lines GROUP BY 1) d
JOIN (SELECT log_date, max(c) AS top FROM u GROUP BY 1) m USING (log_date)"""


def mean_click_rank_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored query: mean clicked rank and share of clicks on the top three results."""
    return T.mean_click_rank_per_query(click_log(spark, data_dir))


MEAN_CLICK_RANK_PER_QUERY_SQL = """
SELECT query, count(*) AS clicks, count(result_rank) AS ranked, avg(result_rank) AS mean_rank,
       CASE WHEN count(result_rank) > 0
            THEN count(*) FILTER (WHERE result_rank BETWEEN 1 AND 3) / count(result_rank) END AS top3_share
FROM click_log GROUP BY query"""


def rank_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored clicks per result rank."""
    return T.rank_click_share(click_log(spark, data_dir))


RANK_CLICK_SHARE_SQL = """
SELECT result_rank, count(*) AS clicks, count(*) / (SELECT count(*) FROM click_log) AS share
FROM click_log GROUP BY result_rank"""


def top_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 users with the most clicks in the raw log."""
    return T.top_users(parsed_lines(spark, data_dir), k)


TOP_USERS_SQL = f"""WITH {Q.PARSED_LINES},
c AS (SELECT user_id, count(*) AS clicks FROM parsed_lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id) AS INTEGER) AS position, user_id, clicks,
       clicks / (SELECT count(*) FROM parsed_lines) AS share
FROM c ORDER BY clicks DESC, user_id LIMIT 100"""


def user_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Per day and user, sessions split by more than 30 minutes without a click."""
    return SS.user_sessions(parsed_lines(spark, data_dir), gap).select(
        "log_date", "user_id", "session_no", "start_time", "end_time", "clicks", "queries")


USER_SESSIONS_SQL = f"""WITH {Q.PARSED_LINES},
t AS (SELECT log_date, user_id, visit_time, query FROM parsed_lines WHERE {CLOCK_SQL}),
d AS (SELECT DISTINCT log_date, user_id, visit_time,
             CAST(substr(visit_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(visit_time, 4, 2) AS INTEGER) * 60
             + CAST(substr(visit_time, 7, 2) AS INTEGER) AS s
      FROM t),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY log_date, user_id ORDER BY visit_time) AS gap FROM d),
n AS (SELECT log_date, user_id, visit_time,
             CAST(sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY log_date, user_id ORDER BY visit_time) AS INTEGER) AS session_no
      FROM g)
SELECT log_date, user_id, session_no, min(visit_time) AS start_time, max(visit_time) AS end_time,
       count(*) AS clicks, count(DISTINCT query) AS queries
FROM t JOIN n USING (log_date, user_id, visit_time) GROUP BY 1, 2, 3"""


def related_queries(spark: SparkSession, data_dir: str, max_user_queries: int = 1000) -> DataFrame:
    """For each stored query, the five queries sharing the most users, crawler-like users left out."""
    return G.related_queries(click_log(spark, data_dir), max_user_queries)


RELATED_QUERIES_SQL = """
WITH uq AS (SELECT DISTINCT user_id, query FROM click_log),
ok AS (SELECT user_id FROM uq GROUP BY user_id HAVING count(*) <= 1000),
u AS (SELECT uq.* FROM uq JOIN ok USING (user_id)),
p AS (SELECT a.query, b.query AS related, count(*) AS shared_users
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.query <> b.query GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY shared_users DESC, related) AS INTEGER)
                  AS position FROM p)
SELECT query, position, related, shared_users FROM r WHERE position <= 5"""


def query_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stored queries connected through the sites their clicks went to."""
    return G.query_site_clusters(click_log(spark, data_dir), default_suffixes(spark, data_dir))


def query_reformulations(spark: SparkSession, data_dir: str, gap: int = 1800, k: int = 5) -> DataFrame:
    """For each query of the raw log, the five queries its users typed next within a session."""
    return SS.query_reformulations(parsed_lines(spark, data_dir), gap, k)


QUERY_REFORMULATIONS_SQL = f"""WITH {Q.PARSED_LINES},
t AS (SELECT log_date, user_id, query, visit_time, source_file, line_no,
             CAST(substr(visit_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(visit_time, 4, 2) AS INTEGER) * 60
             + CAST(substr(visit_time, 7, 2) AS INTEGER) AS s
      FROM parsed_lines WHERE {CLOCK_SQL}),
n AS (SELECT query, s,
             lead(query) OVER w AS next_query, lead(s) OVER w AS next_s
      FROM t WINDOW w AS (PARTITION BY log_date, user_id ORDER BY visit_time, source_file, line_no)),
c AS (SELECT query, next_query, count(*) AS times FROM n
      WHERE next_query <> query AND next_s - s <= 1800 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY times DESC, next_query) AS INTEGER)
                  AS position,
             times / sum(times) OVER (PARTITION BY query) AS share
      FROM c)
SELECT query, position, next_query, times, share FROM r WHERE position <= 5"""


def query_completions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For everything a user may have typed so far, the ten queries of the raw log that most users went on to."""
    return SG.query_completions(parse_log_whole_queries(table(spark, data_dir, "log_lines")), k)


TYPED_SQL = f"""WITH {Q.PARSED_LINES}, {Q.SPACED_QUERIES},
c AS (SELECT log_date, substr(query, 2, length(query) - 2) AS query, user_id FROM (
        SELECT log_date, query, user_id FROM spaced_queries
        UNION ALL
        SELECT log_date, query, user_id FROM parsed_lines p
        WHERE NOT EXISTS (SELECT 1 FROM spaced_queries s WHERE s.source_file = p.source_file AND s.line_no = p.line_no))
      WHERE starts_with(query, '[') AND ends_with(query, ']') AND length(query) > 2),
u AS (SELECT query, count(DISTINCT user_id) AS users FROM c GROUP BY query)"""

QUERY_COMPLETIONS_SQL = f"""{TYPED_SQL},
t AS (SELECT substr(query, 1, CAST(n AS INTEGER)) AS typed, query, users
      FROM (SELECT query, users, unnest(range(1, length(query) + 1)) AS n FROM u)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY typed ORDER BY users DESC, query) AS INTEGER) AS position FROM t)
SELECT typed, position, query, users FROM r WHERE position <= 10"""


def abandoned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, how often its searches got no click and how high the best click was."""
    return T.abandoned_searches(table(spark, data_dir, "impressions"))


ABANDONED_SEARCHES_SQL = """
WITH s AS (SELECT query, search_id, bool_or(clicked) AS clicked,
                  min(result_rank) FILTER (WHERE clicked AND result_rank >= 1) AS best
           FROM impressions GROUP BY query, search_id)
SELECT query, count(*) AS searches, count(*) FILTER (WHERE clicked IS DISTINCT FROM true) AS abandoned,
       count(*) FILTER (WHERE clicked IS DISTINCT FROM true) / count(*) AS abandoned_share,
       avg(coalesce(1 / best, 0)) AS mean_reciprocal_rank
FROM s GROUP BY query"""


def query_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query that looks like a typing error, the much more common query one edit away."""
    return SG.query_corrections(parse_log_whole_queries(table(spark, data_dir, "log_lines")))


QUERY_CORRECTIONS_SQL = f"""{TYPED_SQL},
p AS (SELECT w.query, w.users, r.query AS correction, r.users AS correction_users,
             row_number() OVER (PARTITION BY w.query ORDER BY r.users DESC, r.query) AS rn
      FROM u w JOIN u r ON r.users >= 5 * w.users AND length(w.query) >= 4 AND w.query <> r.query
        AND len(list_filter(range(1, length(w.query) + 2), lambda i:  -- an edit at character i turns one into the other
              substr(w.query, 1, i - 1) = substr(r.query, 1, i - 1) AND (
                substr(w.query, i + 1) = substr(r.query, i + 1) OR substr(w.query, i + 1) = substr(r.query, i)
                OR substr(w.query, i) = substr(r.query, i + 1)
                OR substr(w.query, i + 2) = substr(r.query, i + 2) AND substr(w.query, i, 1) = substr(r.query, i + 1, 1)
                   AND substr(w.query, i + 1, 1) = substr(r.query, i, 1)))) > 0)
SELECT query, users, correction, correction_users FROM p WHERE rn = 1"""


def surging_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the raw log, the queries that far more users typed than on the days before."""
    return SG.surging_queries(parse_log_whole_queries(table(spark, data_dir, "log_lines")))


SURGING_QUERIES_SQL = f"""{TYPED_SQL},
d AS (SELECT log_date, row_number() OVER (ORDER BY log_date) - 1 AS earlier
      FROM (SELECT DISTINCT log_date FROM c WHERE log_date IS NOT NULL)),
q AS (SELECT log_date, query, count(DISTINCT user_id) AS users FROM c WHERE log_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT q.*, earlier, coalesce((SELECT sum(users) FROM q o WHERE o.query = q.query AND o.log_date < q.log_date), 0) AS before
      FROM q JOIN d USING (log_date))
SELECT log_date, query, users, CAST(before / earlier AS DOUBLE) AS usual_users, before = 0 AS first_seen
FROM s WHERE earlier > 0 AND users >= 5 AND users * earlier >= 3 * before"""


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each day of the raw log, how many come back on each later day."""
    return T.returning_users(parsed_lines(spark, data_dir))


RETURNING_USERS_SQL = f"""WITH {Q.PARSED_LINES},
f AS (SELECT user_id, min(log_date) AS first_day FROM parsed_lines GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_users FROM f WHERE first_day IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT log_date FROM parsed_lines),
r AS (SELECT first_day, log_date, count(DISTINCT user_id) AS returned FROM parsed_lines JOIN f USING (user_id) GROUP BY 1, 2)
SELECT n.first_day, d.log_date, new_users, coalesce(returned, 0) AS returned, coalesce(returned, 0) / new_users AS share
FROM n JOIN d ON d.log_date >= n.first_day LEFT JOIN r ON r.first_day = n.first_day AND r.log_date = d.log_date"""


def preferred_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, which results users clicked after passing over others ranked above them."""
    return T.preferred_results(table(spark, data_dir, "impressions"))


PREFERRED_RESULTS_SQL = """
WITH u AS (SELECT query, search_id, url, min(result_rank) AS top, max(result_rank) FILTER (WHERE clicked) AS clicked_at,
                  bool_or(clicked) AS clicked
           FROM impressions GROUP BY ALL),
p AS (SELECT a.query, a.url AS preferred_url, b.url AS skipped_url, count(*) AS searches
      FROM u a JOIN u b ON a.query = b.query AND a.search_id = b.search_id
      WHERE a.clicked AND NOT b.clicked AND b.top < a.clicked_at GROUP BY ALL)
SELECT p.*, coalesce(o.searches, 0) AS opposed
FROM p LEFT JOIN p o ON o.query = p.query AND o.preferred_url = p.skipped_url AND o.skipped_url = p.preferred_url"""
