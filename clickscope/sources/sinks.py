"""Writing stored click tables, quarantines and run-log lines.

The stored click table is parquet partitioned by ``log_date``, so a day can be
reloaded on its own and a day filter prunes whole folders.  Each load salts
its record keys with a token of its own: loading the same line twice gives two
rows with different keys, as a document-store load does.
"""

from __future__ import annotations

import contextlib
import datetime
import socket
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.schema import STORED_COLUMNS
from clickscope.sources.raw import parse_log, rejected_lines, with_record_id


def to_stored_rows(parsed: DataFrame, salt: str | None = None) -> DataFrame:
    """Parsed lines as stored rows: a fresh record key per load and the load time."""
    salt = salt or uuid.uuid4().hex
    return with_record_id(parsed, salt=salt).withColumn("loaded_at", F.localtimestamp()).select(
        *STORED_COLUMNS)


def write_stored(rows: DataFrame, target: str, mode: str) -> None:
    """Write stored rows partitioned by day; ``mode`` is overwrite, append or ignore.

    A task sorts its rows by day before it writes them, so the rows are first
    dealt into tasks of a size that doesn't grow with the input's files.
    """
    rows.hint("rebalance", "record_id").write.mode(mode).partitionBy("log_date").parquet(target)


def replace_days(rows: DataFrame, target: str, days: list | None = None) -> None:
    """Overwrite the day partitions of ``rows``; other days stay as they are.

    With ``days``, a chosen day that has no new row is emptied too: its
    partition is overwritten with nothing through a static-partition insert
    into a temporary table over ``target``.
    """
    (rows.hint("rebalance", "record_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(target))
    if not days:
        return
    present = {r[0] for r in rows.select("log_date").distinct().limit(len(days) + 1).collect()}
    absent = [d for d in days if d not in present]
    if not absent:
        return
    spark = rows.sparkSession
    name = f"clickscope_stored_{uuid.uuid4().hex}"
    spark.catalog.createTable(name, path=target, source="parquet")
    try:
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in spark.table(name).schema.fields if f.name != "log_date")
        for d in absent:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (log_date = DATE'{d.isoformat()}') "
                      f"SELECT {cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def quarantine(lines: DataFrame, target: str) -> None:
    """Append the lines the default parser rejects, with their field count."""
    rejected_lines(lines).write.mode("append").parquet(target)


def one_task(spark: SparkSession, task: str) -> DataFrame:
    """``task`` of this machine, in the form :func:`logged` takes."""
    return spark.range(1).select(F.lit(socket.gethostname()).alias("host"), F.lit(task).alias("task"))


def log_events(tasks: DataFrame, run_log: str, event: str, number: Column, message: str = "") -> None:
    """Append one line of ``event`` for each of ``tasks`` (``host``, ``task``) to the run log, numbered by ``number``."""
    now = datetime.datetime.now()
    body = F.concat(F.lit(f"[{now:%Y-%m-%d %H:%M:%S}] {event}: "), F.col("task"), F.lit(message))
    tasks.coalesce(1).select("host", number.cast("bigint").alias("line_no"), body.alias("value")).write.mode("append").parquet(run_log)


def _log(tasks: DataFrame, run_log: str, event: str, message: str = "") -> None:
    # Microseconds since 1970 number the lines, so all writers of a log continue one order.
    log_events(tasks, run_log, event, F.lit(time.time_ns() // 1000) + F.monotonically_increasing_id(), message)


@contextlib.contextmanager
def logged(tasks: DataFrame, run_log: str | None) -> Iterator[None]:
    """Log the start of ``tasks`` (``host``, ``task``), then their end, or their failure if the work raises.

    The run log is a table of ``host``, ``line_no`` and ``value``, which
    :func:`clickscope.operators.runlog.parse_run_log` reads.
    """
    if not run_log:
        yield
        return
    _log(tasks, run_log, "Task Started")
    try:
        yield
    except Exception as error:
        reason = (str(error).splitlines() or [""])[0]
        _log(tasks, run_log, "ERROR: Task Failed", f" - {type(error).__name__}: {reason}")
        raise
    _log(tasks, run_log, "Task Ended")


def load_lines(spark: SparkSession, lines: DataFrame, target: str, mode: str,
               quarantine_path: str | None = None, run_log: str | None = None,
               task: str = "load") -> None:
    """Parse raw lines and write the accepted ones to the stored table, the rest to quarantine.

    ``mode`` is that of :func:`write_stored`: an existing table is replaced,
    added to, or with ``ignore`` left as it is.
    The lines are parsed once per write; accepted plus quarantined lines equal
    the input.
    """
    with logged(one_task(spark, task), run_log):
        if quarantine_path:
            quarantine(lines, quarantine_path)
        write_stored(to_stored_rows(parse_log(lines)), target, mode)
