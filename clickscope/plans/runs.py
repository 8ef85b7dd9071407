"""Run-log jobs: typed events, task runs and the tasks to redo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import runlog as RL
from clickscope.plans.common import table


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log lines as typed events."""
    return RL.parse_run_log(table(spark, data_dir, "run_log_lines")).select(
        "host", "line_no", "ts", "kind", "task", "message")


def _runs(spark, data_dir):
    return RL.task_runs(RL.parse_run_log(table(spark, data_dir, "run_log_lines")))


def task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task start paired with its end or failure, with duration and status."""
    return _runs(spark, data_dir).select(*RL.RUN_COLUMNS)


def unfinished_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task runs that started and never ended or failed."""
    return RL.unfinished_tasks(_runs(spark, data_dir))


def tasks_to_redo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and task pairs whose latest run did not finish."""
    return RL.tasks_to_redo(_runs(spark, data_dir))


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task name: runs by status and how long finished runs took."""
    return RL.task_duration_stats(_runs(spark, data_dir))


# Expected-result SQL of the run-log jobs (DuckDB).
EVENTS_SQL = r"""
events AS (
  SELECT host, line_no, ts, kind, task, message FROM (
    SELECT host, line_no, body,
           CAST(try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN starts_with(body, 'Task Started: ') THEN 'started'
                WHEN starts_with(body, 'Task Ended: ') THEN 'ended'
                WHEN starts_with(body, 'ERROR: Task Failed: ') THEN 'failed'
                WHEN starts_with(body, 'INFO: ') THEN 'info' ELSE 'other' END AS kind,
           CASE WHEN starts_with(body, 'Task Started: ') THEN substr(body, 15)
                WHEN starts_with(body, 'Task Ended: ') THEN substr(body, 13)
                WHEN starts_with(body, 'ERROR: Task Failed: ') THEN
                  CASE WHEN position(' - ' IN substr(body, 21)) > 0
                       THEN substr(substr(body, 21), 1, position(' - ' IN substr(body, 21)) - 1)
                       ELSE substr(body, 21) END END AS task,
           CASE WHEN starts_with(body, 'Task Started: ') OR starts_with(body, 'Task Ended: ') THEN NULL
                WHEN starts_with(body, 'ERROR: Task Failed: ') THEN
                  CASE WHEN position(' - ' IN substr(body, 21)) > 0
                       THEN substr(substr(body, 21), position(' - ' IN substr(body, 21)) + 3) END
                WHEN starts_with(body, 'INFO: ') THEN substr(body, 7)
                ELSE body END AS message
    FROM (SELECT host, line_no,
                 regexp_extract(v, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] ', 1) AS stamp,
                 regexp_extract(v, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] ((?s).*)$', 1) AS body,
                 v
          FROM (SELECT host, line_no, regexp_replace(value, '\r$', '') AS v FROM run_log_lines) a) b
    WHERE regexp_matches(v, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] ')
  ) c WHERE ts IS NOT NULL
)"""

PARSE_RUN_LOG_SQL = f"WITH {EVENTS_SQL} SELECT * FROM events"

RUNS_SQL = EVENTS_SQL + r""",
ev AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts, lead(message) OVER w AS next_message,
         lag(kind) OVER w AS prev_kind
  FROM events WHERE kind IN ('started', 'ended', 'failed')
  WINDOW w AS (PARTITION BY host, task ORDER BY line_no)),
runs AS (
  SELECT host, task, line_no, ts AS started_at,
         CASE WHEN next_kind IN ('ended', 'failed') THEN next_ts END AS ended_at,
         CASE WHEN next_kind = 'ended' THEN 'finished' WHEN next_kind = 'failed' THEN 'failed'
              ELSE 'unfinished' END AS status,
         CASE WHEN next_kind = 'failed' THEN next_message END AS message,
         coalesce(next_kind = 'started', false) AS restarted
  FROM ev WHERE kind = 'started'
  UNION ALL
  SELECT host, task, line_no, NULL, ts, 'failed', message, false
  FROM ev WHERE kind = 'failed' AND coalesce(prev_kind, '') <> 'started'),
runs2 AS (
  SELECT host, task, line_no, started_at, ended_at,
         CAST(epoch(ended_at) - epoch(started_at) AS BIGINT) AS seconds, status, message, restarted
  FROM runs)"""

TASK_RUNS_SQL = f"WITH {RUNS_SQL} SELECT host, task, line_no, started_at, ended_at, seconds, status, message FROM runs2"

UNFINISHED_TASKS_SQL = f"""WITH {RUNS_SQL}
SELECT host, task, line_no, started_at, restarted FROM runs2 WHERE status = 'unfinished'"""

TASKS_TO_REDO_SQL = f"""WITH {RUNS_SQL}
SELECT host, task, max(line_no) AS line_no, arg_max(status, line_no) AS status, count(*) AS attempts
FROM runs2 GROUP BY host, task HAVING arg_max(status, line_no) <> 'finished'"""

TASK_DURATION_STATS_SQL = f"""WITH {RUNS_SQL}
SELECT task, count(*) AS runs, count(*) FILTER (WHERE status = 'finished') AS finished,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'unfinished') AS unfinished,
       avg(seconds) FILTER (WHERE status = 'finished') AS mean_seconds,
       max(seconds) FILTER (WHERE status = 'finished') AS max_seconds
FROM runs2 GROUP BY task"""
