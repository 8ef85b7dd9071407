"""Shared SQL fragments of the expected-result queries (DuckDB dialect).

Each job that can state its result in plain SQL carries that SQL as a
constant beside its code; the tests run it in DuckDB over the same parquet
tables, registered as views under their table names, and compare rows.  The
fragments below are the parts several of those queries share: the default
line parser and the first-match site rule.
"""

# Default parser: strip U+0000-U+0020 at both ends, split at ASCII whitespace runs.
PARSED_LINES = r"""
parsed_lines AS (
  SELECT source_file, line_no, log_date,
         tk[1] AS visit_time, tk[2] AS user_id, tk[3] AS query,
         CASE WHEN regexp_full_match(tk[4], '[0-9]+') THEN TRY_CAST(tk[4] AS INTEGER) END AS result_rank,
         CASE WHEN regexp_full_match(tk[5], '[0-9]+') THEN TRY_CAST(tk[5] AS INTEGER) END AS click_order,
         tk[6] AS url
  FROM (
    SELECT source_file, line_no,
           TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date,
           CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END AS tk
    FROM (SELECT source_file, line_no,
                 regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
          FROM log_lines) s
  ) x
  WHERE len(tk) >= 6
)"""

# Lines whose query holds white space: it ends at the first "]" after which two 32-bit numbers and a URL follow.
_INT = ("0*(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}|2147[0-3][0-9]{5}|21474[0-7][0-9]{4}"
        "|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-7])")
_SP, _W = r"[ \t\n\x0B\f\r]+", r"[^ \t\n\x0B\f\r]+"
SPACED_QUERIES = rf"""
spaced_queries AS (
  SELECT source_file, line_no, log_date, f.visit_time, f.user_id, f.query, CAST(f.result_rank AS INTEGER) AS result_rank,
         CAST(f.click_order AS INTEGER) AS click_order, f.url
  FROM (
    SELECT source_file, line_no,
           TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS log_date,
           regexp_extract(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '(?s)^({_W}){_SP}({_W}){_SP}(\[.*?\]){_SP}({_INT}){_SP}({_INT}){_SP}({_W})(?:{_SP}.*)?$',
                          ['visit_time', 'user_id', 'query', 'result_rank', 'click_order', 'url']) AS f
    FROM log_lines) x
  WHERE regexp_matches(f.query, '[ \t\n\x0B\f\r]')
)"""

# Token count of the default parser, per line.
LINE_TOKENS = r"""
line_tokens AS (
  SELECT source_file, line_no, value,
         CASE WHEN t = '' THEN 0 ELSE len(regexp_split_to_array(t, '[ \t\n\x0B\f\r]+')) END AS n_tokens
  FROM (SELECT source_file, line_no, value,
               regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
        FROM log_lines) s
)"""

# First-match site of a host, with the default suffix list in position order.
FIRST_MATCH_PATTERN = (
    r"(?i)[^.]*?\.(?:com.cn|net.cn|org.cn|gov.cn|edu.cn|com|cn|cc|tv|biz|edu|gov|info|int|mil|name|net|org|pro|xyz)"
)


def host_sql(url: str) -> str:
    return f"CASE WHEN regexp_full_match({url}, '/+') THEN {url} ELSE split_part({url}, '/', 1) END"


def site_sql(url: str) -> str:
    host = host_sql(url)
    return (f"CASE WHEN regexp_extract({host}, '{FIRST_MATCH_PATTERN}', 0) = '' THEN {host} "
            f"ELSE regexp_extract({host}, '{FIRST_MATCH_PATTERN}', 0) END")
