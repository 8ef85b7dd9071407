"""Run-log parsing and task runs on hand-written logs with damaged lines."""

import pytest

from clickscope.operators import runlog as RL

# A made-up run log for the test, with deliberately damaged lines.
LOG = [
    "[2024-01-01 08:00:00] Task Started: load",
    "[2024-01-01 08:00:03] Task Ended: load",
    "[2024-01-01 08:01:00] Task Started: scan",
    "[2024-01-01 08:05:00] INFO: restarted",
    "[2024-01-01 08:06:00] Task Started: scan",
    "[2024-01-01 08:06:00] Task Ended: scan\r",
    "[2024-01-01 08:07:00] ERROR: Task Failed: report - bad line - 7",
    "    at some.Trace(line)",
    "",
    "2024-01-01 08:08:00 Task Started: nobracket",
    "[2024-01-01T08:08:00] Task Started: withT",
    "[2024-13-01 08:08:00] Task Started: badmonth",
    "[2024-01-01 08:09:00] Task Ended: orphan end",
    "[2024-01-01 07:10:00] Task Started: load /landing/x y.log",
    "[2024-01-01 07:09:00] Task Ended: load /landing/x y.log",
]


def _events(spark):
    lines = spark.createDataFrame([("h1", i + 1, v) for i, v in enumerate(LOG)],
                                  "host string, line_no bigint, value string")
    return RL.parse_run_log(lines)


def test_parse_run_log(spark):
    ev = {r.line_no: (r.kind, r.task, r.message) for r in _events(spark).collect()}
    assert set(ev) == {1, 2, 3, 4, 5, 6, 7, 13, 14, 15}
    assert ev[4] == ("info", None, "restarted")
    assert ev[6] == ("ended", "scan", None)
    assert ev[7] == ("failed", "report", "bad line - 7")


def test_task_runs(spark):
    runs = {r.line_no: r for r in RL.task_runs(_events(spark)).collect()}
    assert set(runs) == {1, 3, 5, 7, 14}
    assert (runs[1].status, runs[1].seconds) == ("finished", 3)
    assert (runs[3].status, runs[3].ended_at, runs[3].restarted) == ("unfinished", None, True)
    assert (runs[5].status, runs[5].seconds) == ("finished", 0)
    assert (runs[7].status, runs[7].started_at, runs[7].message) == ("failed", None, "bad line - 7")
    assert (runs[14].task, runs[14].seconds) == ("load /landing/x y.log", -60)


def test_redo_and_stats(spark):
    runs = RL.task_runs(_events(spark))
    redo = {r.task: (r.status, r.attempts) for r in RL.tasks_to_redo(runs).collect()}
    assert redo == {"report": ("failed", 1)}
    unfinished = [(r.task, r.line_no) for r in RL.unfinished_tasks(runs).collect()]
    assert unfinished == [("scan", 3)]
    stats = {r.task: r for r in RL.task_duration_stats(runs).collect()}
    assert (stats["scan"].runs, stats["scan"].finished, stats["scan"].unfinished) == (2, 1, 1)
    assert stats["report"].mean_seconds is None


def test_neighbours_across_chunks_match_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from clickscope.operators.ordered import with_neighbours

    # A hot key holding most rows, spread over many range partitions.
    rows = [("hot", i, f"v{i}") for i in range(0, 3000, 3)] + [(f"k{i % 7}", i, f"w{i}") for i in range(1, 300, 2)]
    df = spark.createDataFrame(rows, "k string, o bigint, v string")
    got = sorted(with_neighbours(df, ["k"], "o", ["v"], chunk=F.floor(F.col("o") / 50)).collect())
    w = Window.partitionBy("k").orderBy("o")
    want = sorted(df.select("*", F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("prev_v")).collect())
    assert got == want


def test_neighbours_do_not_depend_on_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from clickscope.operators.ordered import with_neighbours

    df = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, "busy").alias("k"), F.col("id").alias("o"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_neighbours(df, ["k"], "o", ["o"], chunk=F.floor(F.col("o") / 10_000))
        w = Window.partitionBy("k").orderBy("o")
        want = df.select("*", F.lead("o").over(w).alias("next_o"), F.lag("o").over(w).alias("prev_o"))
        assert got.exceptAll(want).isEmpty() and got.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_duration_over_a_clock_change(spark):
    # A made-up log of one task in the night when clocks in New York go forward.
    from clickscope.operators.runlog import parse_run_log, task_runs

    lines = spark.createDataFrame(
        [("h", 1, "[2026-03-08 01:00:00] Task Started: t"), ("h", 2, "[2026-03-08 04:00:00] Task Ended: t")],
        "host string, line_no bigint, value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.seconds for r in task_runs(parse_run_log(lines)).collect()] == [3 * 3600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_own_log_shows_failed_and_resumed_tasks(spark):
    from clickscope.operators.runlog import parse_run_log, task_runs, tasks_to_redo
    from clickscope.session import new_location
    from clickscope.sources.sinks import logged, one_task

    path = new_location(spark, "own_run_log")
    task = one_task(spark, "load a.log")

    def open_tasks():
        runs = task_runs(parse_run_log(spark.read.parquet(path)))
        return [(r.task, r.status, r.attempts) for r in tasks_to_redo(runs).collect()]

    with pytest.raises(OSError), logged(task, path):
        raise OSError("disk full\nsecond line")
    assert open_tasks() == [("load a.log", "failed", 1)]
    with logged(task, path):
        assert open_tasks() == [("load a.log", "unfinished", 2)]
    assert open_tasks() == []
