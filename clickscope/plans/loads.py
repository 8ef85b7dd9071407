"""Load jobs: raw click-log lines into the stored click table.

Every load parses with the default parser, quarantines the lines it cannot
read and writes start and end lines to the run log, so an interrupted load can
be found later (see :mod:`clickscope.plans.runs`).  Written tables live under
the session's shared folder or at a path the caller gives.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.text import date_from_path
from clickscope.operators.runlog import parse_run_log, task_runs, tasks_to_redo
from clickscope.operators.traffic import redated_clicks
from clickscope.plans.common import table
from clickscope.plans.oracle_sql import PARSED_LINES
from clickscope.schema import RUN_LOG_LINES, STORED_COLUMNS
from clickscope.session import new_location, shared_root
from clickscope.sources import sinks
from clickscope.sources.raw import parse_log
from clickscope.sources.tables import read_log_table

LOADED_COLUMNS = [c for c in STORED_COLUMNS if c != "loaded_at"]


def run_log_path(spark: SparkSession) -> str:
    """The run log of load jobs: a table under the shared folder, appended by every job."""
    return f"{shared_root(spark)}/clickscope/run_log"


def quarantine_path(spark: SparkSession, job: str) -> str:
    return new_location(spark, f"quarantine/{job}")


def load_click_files(spark: SparkSession, data_dir: str, target: str | None = None, overwrite: bool = True) -> DataFrame:
    """Load every raw line into a stored table that replaces earlier content; damaged lines are quarantined.

    With ``overwrite=False``, a table that exists at ``target`` is left as it is.
    """
    target = target or new_location(spark, "click_log")
    lines = table(spark, data_dir, "log_lines")
    sinks.load_lines(spark, lines, target, "overwrite" if overwrite else "ignore", quarantine_path(spark, "load"), run_log_path(spark),
                     task=f"load {data_dir}/log_lines")
    return read_log_table(spark, target).select(*LOADED_COLUMNS)


def append_click_files(spark: SparkSession, lines: DataFrame, stored: str) -> DataFrame:
    """Append every accepted line to the stored table at ``stored``; loading twice doubles the rows."""
    sinks.load_lines(spark, lines, stored, "append", quarantine_path(spark, "append"), run_log_path(spark),
                     task=f"append {stored}")
    return read_log_table(spark, stored)


def load_missing_days(spark: SparkSession, lines: DataFrame, stored: str) -> DataFrame:
    """Load the raw lines of the days that the stored table has no row of; all its files stay as they are.

    A day whose load once stopped halfway counts as stored
    (:func:`resume_stopped_load` completes it).  A second run adds nothing.
    """
    have = read_log_table(spark, stored).select(F.col("log_date").alias("day")).distinct()
    missing = lines.join(have, date_from_path(F.col("source_file")).eqNullSafe(F.col("day")), "left_anti")
    sinks.load_lines(spark, missing, stored, "append", quarantine_path(spark, "missing_days"), run_log_path(spark),
                     task=f"load missing days of {stored}")
    return read_log_table(spark, stored)


def stopped_loads(run_log_lines: DataFrame) -> DataFrame:
    """``host`` and ``task`` of the loads whose latest run in the run log started and never ended."""
    runs = task_runs(parse_run_log(run_log_lines))
    loads = runs.where(F.col("task").startswith("load "))
    latest = loads.groupBy("host", "task").agg(F.max_by("status", "line_no").alias("status"))
    return latest.where(F.col("status") == "unfinished").select("host", "task")


def resume_stopped_load(spark: SparkSession, lines: DataFrame, stored: str,
                        run_log_lines: DataFrame | None = None) -> DataFrame:
    """Add every accepted line whose (source_file, line_no) is not yet stored; rerunning adds nothing.

    Loads that the run log shows as started and never ended are logged as run
    again, under their own host and name, so they no longer count as open.  Only the key columns of the stored table are read for the
    anti-join, and stored rows are never rewritten: the missing rows are
    appended as new files.
    """
    run_log = run_log_path(spark)
    stored_keys = read_log_table(spark, stored).select("source_file", "line_no").where(
        F.col("source_file").isNotNull() & F.col("line_no").isNotNull())
    missing = lines.join(stored_keys, ["source_file", "line_no"], "left_anti")
    # The stored files are listed when the plan is made, so the appended files are not read back.
    tasks = sinks.one_task(spark, f"resume {stored}")
    if run_log_lines is not None:
        # Written first: the lines logged from here on must not change which loads were stopped.
        found = new_location(spark, "stopped_loads")
        stopped_loads(run_log_lines).write.parquet(found)
        tasks = tasks.unionByName(spark.read.parquet(found))
    with sinks.logged(tasks, run_log):
        sinks.load_lines(spark, missing, stored, "append", quarantine_path(spark, "resume"))
    return read_log_table(spark, stored)


def redo_unfinished_loads(spark: SparkSession, lines: DataFrame, stored: str, run_log: str) -> DataFrame:
    """Redo each load whose latest run in the run log stopped or failed, and log it as run again.

    The loads are the tasks ``load <file>`` of the run-log table at
    ``run_log``.  The file's accepted lines that the stored table lacks are
    appended, each once however many tasks name its file; rejected ones go to
    quarantine.  A file without any line in ``lines`` fails again.

    Start and end lines are logged under the task's own host, after its last
    line.  The starts are logged first and the ends when the lines are stored,
    so a redo that is cut off is itself found and redone, and a second redo
    adds nothing.

    Columns: ``host``, ``task``, ``source_file``, ``stored_lines`` (distinct
    lines that were stored before), ``added_lines`` and ``status``.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        # Written at once: what follows changes the tables that it was read from.
        path = new_location(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    log = spark.read.schema(RUN_LOG_LINES).parquet(run_log)
    last = log.groupBy("host").agg(F.max("line_no").alias("last_line"))
    redo = kept(tasks_to_redo(task_runs(parse_run_log(log))).where(F.col("task").startswith("load ")).select(
        "host", "task", F.substring("task", len("load ") + 1, 1 << 30).alias("source_file"),
        F.row_number().over(Window.partitionBy("host").orderBy("task")).alias("number")).join(last, "host"), "loads_to_redo")
    files = redo.select("source_file").distinct()

    def distinct_lines(name: str) -> DataFrame:
        return read_log_table(spark, stored).join(files, "source_file", "left_semi").groupBy("source_file").agg(
            F.count_distinct("line_no").alias(name))

    before = kept(distinct_lines("stored_lines"), "stored_lines")
    sinks.log_events(redo, run_log, "Task Started", F.col("last_line") + 2 * F.col("number") - 1)

    wanted = lines.join(files, "source_file", "left_semi")
    keys = read_log_table(spark, stored).join(files, "source_file", "left_semi").select("source_file", "line_no")
    missing = wanted.dropDuplicates(["source_file", "line_no"]).join(keys, ["source_file", "line_no"], "left_anti")
    sinks.load_lines(spark, missing, stored, "append", quarantine_path(spark, "redo"))

    report = kept(
        redo.join(before, "source_file", "left").join(distinct_lines("all_lines"), "source_file", "left")
        .join(wanted.select("source_file", F.lit("finished").alias("found")).distinct(), "source_file", "left").select(
            "host", "task", "source_file", F.coalesce("stored_lines", F.lit(0)).alias("stored_lines"),
            (F.coalesce("all_lines", F.lit(0)) - F.coalesce("stored_lines", F.lit(0))).alias("added_lines"),
            F.coalesce("found", F.lit("failed")).alias("status"), "number", "last_line"), "redone_loads")
    end = F.col("last_line") + 2 * F.col("number")
    sinks.log_events(report.where("status = 'finished'"), run_log, "Task Ended", end)
    # A failure line cuts the task at " - ", so such a task stays open instead, which also lists it for a redo.
    sinks.log_events(report.where("status = 'failed' AND NOT contains(task, ' - ')"), run_log, "ERROR: Task Failed", end,
                     " - the raw log has no line of this file")
    return report.drop("number", "last_line")


def upsert_click_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge ``log_lines`` into ``click_log`` by source position; the merged table is written anew."""
    return merge_lines(spark, table(spark, data_dir, "log_lines"), table(spark, data_dir, "click_log"),
                       target)


def merge_lines(spark: SparkSession, lines: DataFrame, stored: DataFrame,
                target: str | None = None) -> DataFrame:
    """Merge raw lines into the stored rows by (source_file, line_no), written to a new table.

    Stored rows of re-sent lines are replaced by the newly parsed row; stored
    rows whose key has no accepted line (null keys, rejected lines) stay as
    they are.  The merged table is written to a fresh location and only then
    returned, so readers never see half a merge.
    """
    target = target or new_location(spark, "click_log_merged")
    sinks.quarantine(lines, quarantine_path(spark, "upsert"))
    fresh = sinks.to_stored_rows(parse_log(lines))
    kept = stored.join(fresh.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    sinks.write_stored(kept.select(*STORED_COLUMNS).unionByName(fresh), target, "overwrite")
    return read_log_table(spark, target)


def replace_log_days(spark: SparkSession, lines: DataFrame, stored: str,
                     days: list | None = None) -> DataFrame:
    """Reload chosen days: overwrite only their partitions with freshly parsed lines.

    Lines of other days are ignored and other days' partitions are not
    touched; a chosen day without any accepted line ends up empty.  The day
    of a line comes from its file path, so the filter prunes before parsing.
    """
    days = [datetime.date(2026, 11, 2)] if days is None else days
    days = [datetime.date.fromisoformat(d) if isinstance(d, str) else d for d in days]
    chosen = lines.where(date_from_path(F.col("source_file")).isin(days))
    task = sinks.one_task(spark, f"reload {stored} {','.join(map(str, days))}")
    with sinks.logged(task, run_log_path(spark)):
        sinks.quarantine(chosen, quarantine_path(spark, "reload"))
        sinks.replace_days(sinks.to_stored_rows(parse_log(chosen)), stored, days)
    return read_log_table(spark, stored)


def redate_late_clicks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw clicks at their true date and time, written as a table partitioned by that date.

    Rejected lines and clicks without a valid time of day go to quarantine.
    """
    lines, late = table(spark, data_dir, "log_lines"), quarantine_path(spark, "redate")
    log = parse_log(lines)
    clicks = redated_clicks(log)
    sinks.quarantine(lines, late)
    log.join(clicks.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti").write.parquet(f"{late}-times")
    target = target or new_location(spark, "redated_clicks")
    clicks.hint("rebalance", "source_file", "line_no").write.partitionBy("log_date").parquet(target)
    return spark.read.schema(clicks.schema).parquet(target).select(*clicks.columns)


REDATE_LATE_CLICKS_SQL = f"""WITH {PARSED_LINES},
t AS (SELECT * FROM parsed_lines WHERE regexp_full_match(visit_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
f AS (SELECT source_file, min(line_no) AS first_line FROM t WHERE visit_time < '23:50:00' GROUP BY source_file),
l AS (SELECT t.*, coalesce(line_no < first_line, false) AS late FROM t LEFT JOIN f USING (source_file))
SELECT source_file, line_no, log_date - CAST(late AS INTEGER) AS log_date,
       CAST(log_date - CAST(late AS INTEGER) AS TIMESTAMP) + CAST(visit_time AS INTERVAL) AS clicked_at, late,
       user_id, query, result_rank, click_order, url
FROM l"""
