"""Plan checks: filters reach the scan, one scan per report, no Python in batch plans."""

import contextlib
import io
import os
import re

from clickscope.plans import insights, reports, runs
from clickscope.plans.common import click_log
from clickscope.operators.graph import related_queries
from clickscope.operators.search import search


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_search_filters_are_pushed_to_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    hits = search(click_log(spark, d), "09:00:00", "17:00:00", users=["42"], urls=["a.com"])
    p = plan(hits.select("record_id", "visit_time", "user_id", "url"))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(visit_time,09:00:00)" in pushed[0]
    assert "StringContains(user_id,42)" in pushed[0]
    read = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "loaded_at" not in read


def test_traffic_report_reads_the_log_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    p = plan(reports.traffic_report(spark, d))
    assert p.count("Scan parquet") == 2  # the tree line and its details: one scan
    # At most two exchanges (each named twice): spreading a one-file scan, and the aggregate.
    assert p.count("Exchange") <= 4


def test_ordered_work_is_dealt_by_chunks_of_a_key(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in [runs.task_runs(spark, d), insights.query_reformulations(spark, d)]:
        dealt = [line for line in plan(df).splitlines() if "hashpartitioning(" in line]
        assert any("_chunk" in line for line in dealt)


def test_related_queries_count_each_pair_once(spark, data_root):
    p = plan(insights.related_queries(spark, os.path.join(data_root, "sf0.001")))
    by_pair = [line for line in p.splitlines() if re.search(r"hashpartitioning\(query#\d+L?, related#\d+L?, ", line)]
    assert len(by_pair) == 1


def test_related_queries_need_shared_users(spark):
    # Made-up clicks: "rare" has one user, so it is related to nothing.
    log = spark.createDataFrame([("1", "a"), ("2", "a"), ("1", "b"), ("2", "b"), ("2", "rare"), ("3", "c"), ("1", "c")],
                                "user_id string, query string")
    got = related_queries(log).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 2), ("b", 1, "a", 2)]
