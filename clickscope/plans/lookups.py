"""Row-level jobs: parsing raw lines, keys, hosts and sites, and the stored-table filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.sites import suffix_host, suffix_site
from clickscope.operators import search as S
from clickscope.operators.reports import with_site
from clickscope.operators.results import record_text
from clickscope.plans import oracle_sql as Q
from clickscope.plans.common import (
    DEFAULT_END, DEFAULT_START, all_suffixes, click_log, default_suffixes, parsed_lines, table,
)
from clickscope.schema import HIT_COLUMNS
from clickscope.sources import raw


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into six typed fields; lines with under six tokens dropped."""
    return parsed_lines(spark, data_dir).select(*raw.PARSED_COLUMNS)


PARSE_CLICK_LINES_SQL = f"WITH {Q.PARSED_LINES} SELECT * FROM parsed_lines"


def parse_click_lines_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split at every whitespace character, empty fields kept in place."""
    return raw.parse_log_positional(table(spark, data_dir, "log_lines")).select(*raw.PARSED_COLUMNS)


PARSE_CLICK_LINES_POSITIONAL_SQL = r"""
SELECT source_file, line_no,
       TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date,
       tk[1] AS visit_time, tk[2] AS user_id, tk[3] AS query,
       CASE WHEN regexp_full_match(tk[4], '[0-9]+') THEN TRY_CAST(tk[4] AS INTEGER) END AS result_rank,
       CASE WHEN regexp_full_match(tk[5], '[0-9]+') THEN TRY_CAST(tk[5] AS INTEGER) END AS click_order,
       tk[6] AS url
FROM (SELECT source_file, line_no,
             regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS tk
      FROM log_lines) x
WHERE len(tk) >= 6
"""


def recover_spaced_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clicks whose query contains white space, with their full query, rank, order and URL."""
    return raw.recover_spaced_queries(table(spark, data_dir, "log_lines")).select(*raw.PARSED_COLUMNS)


RECOVER_SPACED_QUERIES_SQL = f"WITH {Q.SPACED_QUERIES} SELECT * FROM spaced_queries"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the default parser drops, with their token count."""
    return raw.rejected_lines(table(spark, data_dir, "log_lines"))


REJECTED_LINES_SQL = f"""WITH {Q.LINE_TOKENS}
SELECT source_file, line_no, value, CAST(n_tokens AS INTEGER) AS field_count
FROM line_tokens WHERE n_tokens < 6"""


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks with a stable 32-hex-digit key derived from the source position."""
    return raw.with_record_id(parsed_lines(spark, data_dir)).select(
        "source_file", "line_no", "record_id", "visit_time", "user_id", "query", "result_rank",
        "click_order", "url")


def _hits(df: DataFrame) -> DataFrame:
    return df.select(*HIT_COLUMNS)


HITS_SQL = "SELECT record_id, visit_time, user_id, query, result_rank, click_order, url FROM click_log"


def time_range_clicks(spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START,
                      end: str | None = DEFAULT_END) -> DataFrame:
    """Stored clicks in an inclusive ``HH:MM:SS`` text range."""
    return _hits(S.filter_time(click_log(spark, data_dir), start, end))


TIME_RANGE_CLICKS_SQL = HITS_SQL + " WHERE visit_time >= '09:00:00' AND visit_time <= '17:00:00'"

# Example terms of the stored-table searches: a short user term that other IDs
# contain, the hot site's label and a common query character.
EXAMPLE_USERS = ["42", "77"]
EXAMPLE_EXACT_USERS = ["420", "0042", "9130030287211834"]
EXAMPLE_KEYWORDS = ["ru", "餞"]
EXAMPLE_URLS = ["qiaosoulanmu9", ".cn/"]


def user_clicks(spark: SparkSession, data_dir: str, users=None) -> DataFrame:
    """Stored clicks whose user ID contains any term."""
    return _hits(S.filter_users(click_log(spark, data_dir), EXAMPLE_USERS if users is None else users))


USER_CLICKS_SQL = HITS_SQL + " WHERE contains(user_id, '42') OR contains(user_id, '77')"


def user_clicks_exact(spark: SparkSession, data_dir: str, users=None) -> DataFrame:
    """Stored clicks of exactly the given user IDs."""
    return _hits(S.filter_users(click_log(spark, data_dir), EXAMPLE_EXACT_USERS if users is None else users,
                                exact=True))


USER_CLICKS_EXACT_SQL = HITS_SQL + " WHERE user_id IN ('420', '0042', '9130030287211834')"


def keyword_clicks(spark: SparkSession, data_dir: str, keywords=None) -> DataFrame:
    """Stored clicks whose query contains any keyword."""
    return _hits(S.filter_keywords(click_log(spark, data_dir),
                                   EXAMPLE_KEYWORDS if keywords is None else keywords))


KEYWORD_CLICKS_SQL = HITS_SQL + " WHERE contains(query, 'ru') OR contains(query, '餞')"


def url_clicks(spark: SparkSession, data_dir: str, urls=None) -> DataFrame:
    """Stored clicks whose whole URL contains any term."""
    return _hits(S.filter_urls(click_log(spark, data_dir), EXAMPLE_URLS if urls is None else urls))


URL_CLICKS_SQL = HITS_SQL + " WHERE contains(url, 'qiaosoulanmu9') OR contains(url, '.cn/')"

# Example of a combined search: an afternoon window, two user terms, keywords and URL terms.
COMBINED = dict(start="12:00:00", end="18:00:00", users=["1", "77"], keywords=["ru", "a", "["],
                urls=["com", "QIAOSOULANMU9"])


def combined_search(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    """Stored clicks meeting every given criterion at once, uncapped.

    ``criteria`` are those of :func:`clickscope.operators.search.search`:
    ``start``, ``end``, ``users``, ``keywords``, ``urls``, and ``rank`` and
    ``click_order`` as inclusive ranges.
    """
    return _hits(S.search(click_log(spark, data_dir), **(criteria or COMBINED)))


COMBINED_SEARCH_SQL = HITS_SQL + """ WHERE visit_time >= '12:00:00' AND visit_time <= '18:00:00'
  AND (contains(user_id, '1') OR contains(user_id, '77'))
  AND (contains(query, 'ru') OR contains(query, 'a') OR contains(query, '['))
  AND (contains(url, 'com') OR contains(url, 'QIAOSOULANMU9'))"""


def combined_search_ignore_case(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    """The combined search with user, keyword and URL terms matched regardless of case."""
    return _hits(S.search(click_log(spark, data_dir), **(criteria or COMBINED), ignore_case=True))


COMBINED_SEARCH_IGNORE_CASE_SQL = HITS_SQL + """ WHERE visit_time >= '12:00:00' AND visit_time <= '18:00:00'
  AND (contains(lower(user_id), '1') OR contains(lower(user_id), '77'))
  AND (contains(lower(query), 'ru') OR contains(lower(query), 'a') OR contains(lower(query), '['))
  AND (contains(lower(url), 'com') OR contains(lower(url), 'qiaosoulanmu9'))"""


def position_range_clicks(spark: SparkSession, data_dir: str, rank_lo: int | None = 1, rank_hi: int | None = 3,
                          order_lo: int | None = None, order_hi: int | None = None) -> DataFrame:
    """Stored clicks whose rank and click order lie in inclusive ranges."""
    return _hits(S.filter_positions(click_log(spark, data_dir), (rank_lo, rank_hi), (order_lo, order_hi)))


POSITION_RANGE_CLICKS_SQL = HITS_SQL + " WHERE result_rank BETWEEN 1 AND 3"


def click_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored click with the host part of its URL."""
    from clickscope.operators.reports import with_host

    return with_host(click_log(spark, data_dir)).select("record_id", "url", "host")


CLICK_HOSTS_SQL = f"SELECT record_id, url, {Q.host_sql('url')} AS host FROM click_log"


def click_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored click with host and first-match site."""
    sfx = default_suffixes(spark, data_dir)
    return with_site(click_log(spark, data_dir), sfx).select("record_id", "url", "host", "site")


CLICK_SITES_SQL = f"SELECT record_id, url, {Q.host_sql('url')} AS host, {Q.site_sql('url')} AS site FROM click_log"


def click_sites_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored click with its lower-cased host and registered-suffix site."""
    sfx = all_suffixes(spark, data_dir)
    log = click_log(spark, data_dir)
    return log.select("record_id", "url", suffix_host(F.col("url")).alias("host"),
                      suffix_site(F.col("url"), sfx).alias("site"))


CLICK_SITES_BY_SUFFIX_SQL = r"""
WITH h AS (
  SELECT record_id, url,
         regexp_extract(regexp_replace(lower(url), '^[a-z]+://', ''), '^[^/:?#]*', 0) AS host
  FROM click_log),
m AS (
  SELECT h.record_id, max_by(s.suffix, length(s.suffix)) AS suffix
  FROM h JOIN site_suffixes s ON ends_with(h.host, '.' || lower(s.suffix))
  GROUP BY h.record_id)
SELECT h.record_id, h.url, h.host,
       CASE WHEN m.suffix IS NULL THEN h.host
            WHEN split_part(left(h.host, length(h.host) - length(m.suffix) - 1), '.', -1) = '' THEN h.host
            ELSE split_part(left(h.host, length(h.host) - length(m.suffix) - 1), '.', -1) || '.' || m.suffix
       END AS site
FROM h LEFT JOIN m USING (record_id)
"""


def formatted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored click as the one-line bracketed text of the search console."""
    return click_log(spark, data_dir).select("record_id", record_text().alias("record"))


FORMATTED_RECORDS_SQL = """
SELECT record_id, '[' || coalesce(visit_time, '') || ', ' || coalesce(user_id, '') || ', ' || coalesce(query, '')
       || ', ' || coalesce(CAST(result_rank AS VARCHAR), '') || ', ' || coalesce(CAST(click_order AS VARCHAR), '')
       || ', ' || coalesce(url, '') || ']' AS record
FROM click_log"""
