"""Loads that meet an existing stored table, on made-up logs and lines."""

from pyspark.sql import functions as F

from clickscope.operators.runlog import parse_run_log, task_runs, tasks_to_redo
from clickscope.plans import loads
from clickscope.schema import CLICK_LOG, LOG_LINES, RUN_LOG_LINES

A, B, C = (f"/landing/dt=2026-11-0{i}/part {i}.log" for i in (1, 2, 3))
LINE = "09:00:00\t1\t[q]\t1 1\ta.com"
RUN_LOG = [
    ("one", 1, f"load {A}", "Task Started"), ("one", 7, f"load {B}", "Task Started"), ("one", 8, f"load {B}", "Task Ended"),
    ("one", 9, "count", "Task Started"), ("two", 1, f"load {A}", "Task Started"), ("two", 2, f"load {A}", "ERROR: Task Failed"),
    ("two", 5, f"load {C}", "Task Started"), ("two", 6, "load a - b", "Task Started"),
]


def test_redo_is_complete_and_repeatable(spark, tmp_path):
    stored, run_log = str(tmp_path / "stored"), str(tmp_path / "run_log")
    spark.createDataFrame([(h, n, f"[2026-11-05 10:00:0{n}] {e}: {t}") for h, n, t, e in RUN_LOG], RUN_LOG_LINES).write.parquet(run_log)
    lines = spark.createDataFrame(
        [(A, i, LINE) for i in range(1, 6)] + [(A, 5, LINE), (A, 6, "cut off"), (B, 1, LINE)], LOG_LINES)
    old = spark.createDataFrame(
        [(str(i), None, "x", "x", "x", None, None, "x", A, n, None) for i, n in enumerate((1, 2, 2))], CLICK_LOG)
    old.withColumn("log_date", F.lit("2026-11-01").cast("date")).write.partitionBy("log_date").parquet(stored)

    got = loads.redo_unfinished_loads(spark, lines, stored, run_log)
    assert sorted(map(tuple, got.collect())) == [
        ("one", f"load {A}", A, 2, 3, "finished"), ("two", f"load {A}", A, 2, 3, "finished"),
        ("two", f"load {C}", C, 0, 0, "failed"), ("two", "load a - b", "a - b", 0, 0, "failed")]
    rows = loads.read_log_table(spark, stored)
    assert sorted(r.line_no for r in rows.collect()) == [1, 2, 2, 3, 4, 5]

    log = spark.read.parquet(run_log)
    assert log.groupBy("host", "line_no").count().where("count > 1").isEmpty()
    assert log.where("host = 'one'").agg(F.max("line_no")).first()[0] == 11
    left = tasks_to_redo(task_runs(parse_run_log(log))).where("task LIKE 'load %'")
    assert sorted((r.host, r.task) for r in left.collect()) == [("two", f"load {C}"), ("two", "load a - b")]

    again = loads.redo_unfinished_loads(spark, lines, stored, run_log)
    assert {r.status for r in again.collect()} == {"failed"}
    assert loads.read_log_table(spark, stored).count() == 6


def test_only_missing_days_are_loaded(spark, tmp_path):
    stored = str(tmp_path / "stored")
    first = spark.createDataFrame([(A, 1, LINE), (A, 2, LINE)], LOG_LINES)
    loads.sinks.load_lines(spark, first.where("line_no = 1"), stored, "append")  # a load that stopped halfway
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "stored").rglob("*.parquet")}
    lines = first.unionByName(spark.createDataFrame([(B, 1, LINE), (B, 2, "cut off"), (B, 3, LINE), ("no date", 1, LINE)], LOG_LINES))
    for _ in range(2):
        rows = loads.load_missing_days(spark, lines, stored).collect()
        assert sorted((r.source_file, r.line_no) for r in rows) == [(A, 1), (B, 1), (B, 3), ("no date", 1)]
        assert len({r.record_id for r in rows}) == 4
    assert all(f.stat().st_mtime_ns == at for f, at in files.items())


def test_an_existing_table_can_be_kept(spark, sf0001, tmp_path):
    stored = str(tmp_path / "stored")
    loads.sinks.load_lines(spark, spark.createDataFrame([(A, 1, LINE)], LOG_LINES), stored, "ignore")
    assert loads.load_click_files(spark, sf0001, stored, overwrite=False).count() == 1
    assert loads.load_click_files(spark, sf0001, stored).count() > 1
