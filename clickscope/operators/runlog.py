"""Run logs as data: typed events, task runs, and the runs that never finished.

A run-log line is ``[YYYY-MM-DD HH:MM:SS] `` and a body: ``Task Started: T``,
``Task Ended: T``, ``ERROR: Task Failed: T - message`` or ``INFO: text``.
Runs are formed per host and exact task text in line order: each start is
closed by the next event of its task, if that event is an end or a failure.
The pairing takes each event's next event of the same host and task
(:func:`clickscope.operators.ordered.with_neighbours`), which splits a busy
task's events over several partitions instead of one window per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.ordered import with_neighbours

STAMPED = r"(?s)^\[([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\] (.*)\z"

# Lines of a log that are looked at together when a task's next event is sought.
CHUNK_LINES = 10_000

RUN_COLUMNS = ["host", "task", "line_no", "started_at", "ended_at", "seconds", "status", "message"]


def parse_run_log(lines: DataFrame) -> DataFrame:
    """Typed events ``host, line_no, ts, kind, task, message`` of stamped lines.

    A trailing CR is dropped; lines without a valid ``[date time]`` stamp
    (stack traces, blanks, other stamp forms) give no row.  Kinds are
    ``started``, ``ended``, ``failed``, ``info`` and ``other``.
    """
    keep = [c for c in lines.columns if c != "value"]
    v = F.regexp_replace(F.col("value"), r"\r\z", "")

    def part(i):
        return F.regexp_extract(v, STAMPED, i)

    df = lines.select(
        *keep,
        F.when(v.rlike(STAMPED), F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"),
            part(5).cast("int"), part(6).cast("int"))).alias("ts"),
        part(6).alias("_sec"),
        part(7).alias("_body"),
    ).where(F.col("ts").isNotNull() & (F.col("_sec").cast("int") < 60))
    body = F.col("_body")
    failed_rest = F.substring(body, len("ERROR: Task Failed: ") + 1, 1 << 30)
    has_sep = F.instr(failed_rest, " - ") > 0
    kind = (
        F.when(body.startswith("Task Started: "), "started")
        .when(body.startswith("Task Ended: "), "ended")
        .when(body.startswith("ERROR: Task Failed: "), "failed")
        .when(body.startswith("INFO: "), "info")
        .otherwise("other")
    )
    task = (
        F.when(body.startswith("Task Started: "), F.substring(body, len("Task Started: ") + 1, 1 << 30))
        .when(body.startswith("Task Ended: "), F.substring(body, len("Task Ended: ") + 1, 1 << 30))
        .when(body.startswith("ERROR: Task Failed: "),
              F.when(has_sep, F.substring_index(failed_rest, " - ", 1)).otherwise(failed_rest))
    )
    message = (
        F.when(body.startswith("Task Started: ") | body.startswith("Task Ended: "), F.lit(None))
        .when(body.startswith("ERROR: Task Failed: "),
              F.when(has_sep, F.expr("substring(_rest, instr(_rest, ' - ') + 3)")))
        .when(body.startswith("INFO: "), F.substring(body, len("INFO: ") + 1, 1 << 30))
        .otherwise(body)
    )
    return (
        df.withColumn("_rest", failed_rest)
        .select(*keep, "ts", kind.alias("kind"), task.alias("task"), message.cast("string").alias("message"))
    )


def clock_reading(ts):
    """Seconds that a zone-free time shows since 1970; no session zone and no clock change alters them."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts))


def task_runs(events: DataFrame, keys=("host",)) -> DataFrame:
    """One row per start (and per failure without a start) with its end, duration and status.

    ``keys`` are the columns that separate independent logs (one file per
    worker host).  Status is ``finished`` or ``failed`` when the task's next
    event is an end or a failure, else ``unfinished``; ``seconds`` may be
    negative when the clock went back.
    """
    keys = [k for k in keys if k in events.columns]
    ev = events.where(F.col("kind").isin("started", "ended", "failed")).select(
        *keys, "task", "line_no", "ts", "kind", "message")
    ev = with_neighbours(ev, [*keys, "task"], "line_no", ["kind", "ts", "message"],
                         chunk=F.floor(F.col("line_no") / CHUNK_LINES))
    starts = ev.where(F.col("kind") == "started").select(
        *keys, "task", "line_no",
        F.col("ts").alias("started_at"),
        F.when(F.col("next_kind").isin("ended", "failed"), F.col("next_ts")).alias("ended_at"),
        F.when(F.col("next_kind") == "ended", "finished").when(F.col("next_kind") == "failed", "failed")
        .otherwise("unfinished").alias("status"),
        F.when(F.col("next_kind") == "failed", F.col("next_message")).alias("message"),
        F.coalesce(F.col("next_kind") == "started", F.lit(False)).alias("restarted"),
    )
    orphans = ev.where((F.col("kind") == "failed") & ~F.coalesce(F.col("prev_kind") == "started", F.lit(False)))
    orphans = orphans.select(
        *keys, "task", "line_no",
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.col("ts").alias("ended_at"),
        F.lit("failed").alias("status"),
        "message",
        F.lit(False).alias("restarted"),
    )
    seconds = F.when(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull(),
        clock_reading(F.col("ended_at")) - clock_reading(F.col("started_at")),
    )
    return starts.unionByName(orphans).select(
        *keys, "task", "line_no", "started_at", "ended_at", seconds.cast("bigint").alias("seconds"), "status",
        "message", "restarted")


def unfinished_tasks(runs: DataFrame) -> DataFrame:
    """Runs that started and never ended or failed; ``restarted`` when a later start exists."""
    return runs.where(F.col("status") == "unfinished").select(
        "host", "task", "line_no", "started_at", "restarted")


def tasks_to_redo(runs: DataFrame) -> DataFrame:
    """Per host and task, the latest run when it did not finish, with the number of runs."""
    latest = runs.groupBy("host", "task").agg(
        F.max_by(F.struct("line_no", "status"), "line_no").alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.where(F.col("last.status") != "finished").select(
        "host", "task", F.col("last.line_no").alias("line_no"), F.col("last.status").alias("status"),
        "attempts")


def task_duration_stats(runs: DataFrame) -> DataFrame:
    """Per task over all hosts: runs by status and the mean and max duration of finished runs."""
    fin = F.col("status") == "finished"
    return runs.groupBy("task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(fin, 1)).alias("finished"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "unfinished", 1)).alias("unfinished"),
        F.avg(F.when(fin, F.col("seconds"))).cast("double").alias("mean_seconds"),
        F.max(F.when(fin, F.col("seconds"))).alias("max_seconds"),
    )
