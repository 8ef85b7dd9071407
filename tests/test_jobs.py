"""Invariants, loads, round trips and approximations of the jobs on the small tables."""

import os
import re

import pytest
from pyspark.sql import functions as F
from clickscope.operators import reports as R
from clickscope.plans import exports, insights, loads, models, reports, runs
from clickscope.plans.common import click_log, default_suffixes, parsed_lines, table
from clickscope.session import new_location
from clickscope.sources import cells, documents
from clickscope.sources.tables import read_log_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_sections_sum_to_total(spark, small):
    rep = reports.traffic_report(spark, small).collect()
    total = [r.clicks for r in rep if r.section == "total"]
    assert len(total) == 1
    for section in ("query", "site"):
        assert sum(r.clicks for r in rep if r.section == section) == total[0]


def test_empty_range_reports_zero(spark, small):
    log = parsed_lines(spark, small)
    rep = R.traffic_report(log, "23:00:00", "01:00:00").collect()
    assert [(r.section, r.item, r.clicks) for r in rep] == [("total", None, 0)]
    assert R.traffic_summary(log, "b", "a").first() == (0, 0, 0)


def test_rank_groups_roll_up(spark, small):
    by_pair = reports.clicks_by_query_rank(spark, small)
    rolled = {r.result_rank: r.c for r in by_pair.groupBy("result_rank").agg(F.sum("clicks").alias("c")).collect()}
    direct = {r.result_rank: r.clicks for r in reports.clicks_by_rank(spark, small).collect()}
    assert rolled == direct


def test_results_do_not_depend_on_partitioning(spark, small):
    log = click_log(spark, small)
    a = sorted(R.clicks_by_site(log.repartition(1), "09:00:00", "17:00:00").collect())
    b = sorted(R.clicks_by_site(log.repartition(7), "09:00:00", "17:00:00").collect())
    assert a == b


def test_cells_and_documents_round_trip(spark, small):
    log = click_log(spark, small).select("record_id", "visit_time", "user_id", "query", "result_rank",
                                         "click_order", "url")
    cell_rows = exports.export_cells(spark, small).withColumn("cell_ts", F.current_timestamp().cast("timestamp_ntz"))
    back = cells.from_cells(cell_rows)
    assert sorted(back.collect()) == sorted(log.collect())
    docs = exports.export_documents(spark, small)
    recs, bad = documents.from_documents(docs)
    # A null field's key is left out of its document, and the importer needs all six keys.
    complete = log.dropna()
    assert bad.count() == log.count() - complete.count()
    assert sorted(recs.withColumnRenamed("doc_id", "record_id").collect()) == sorted(complete.collect())


def test_document_validation(spark):
    # Made-up bodies: valid, number rank, missing key, null url, cut off, array, escaped text.
    bodies = [
        ("a", '{"visit_time":"1","u_id":"2","query_word":"[q]","rank":"3","ordinal":"4","url":"u"}'),
        ("b", '{"visit_time":"1","u_id":"2","query_word":"[q]","rank":3,"ordinal":"04","url":"u","x":1}'),
        ("c", '{"visit_time":"1","u_id":"2","query_word":"[q]","rank":"3","ordinal":"4"}'),
        ("d", '{"visit_time":"1","u_id":"2","query_word":"[q]","rank":"3","ordinal":"4","url":null}'),
        ("e", '{"visit_time":"1","u_id":"2","query_word":"[q'),
        ("f", '[1, 2]'),
        ("g", '{"url": "u", "ordinal": "x", "rank": "9", "query_word": "[\\u5929]", "u_id": "7", "visit_time": "t"}'),
    ]
    recs, bad = documents.from_documents(spark.createDataFrame(bodies, "doc_id string, body string"))
    got = {r.doc_id: (r.query, r.result_rank, r.click_order) for r in recs.collect()}
    assert got == {"a": ("[q]", 3, 4), "b": ("[q]", 3, 4), "g": ("[天]", 9, None)}
    assert sorted(r.doc_id for r in bad.collect()) == ["c", "d", "e", "f"]


def test_load_replaces_and_quarantines(spark, small):
    target = new_location(spark, "test_load")
    stored = loads.load_click_files(spark, small, target)
    lines = table(spark, small, "log_lines").count()
    accepted = parsed_lines(spark, small).count()
    assert stored.count() == accepted
    assert stored.select(F.count_distinct("record_id")).first()[0] == accepted
    assert all(re.fullmatch("[0-9a-f]{32}", r.record_id) for r in stored.select("record_id").limit(50).collect())
    again = loads.load_click_files(spark, small, target)
    assert again.count() == accepted
    assert lines >= accepted


def test_append_doubles_and_resume_adds_nothing_twice(spark, small):
    stored_path = new_location(spark, "test_stored")
    table(spark, small, "click_log").write.partitionBy("log_date").parquet(stored_path)
    base = table(spark, small, "click_log").count()
    lines = table(spark, small, "log_lines")
    accepted = parsed_lines(spark, small).count()
    once = loads.resume_stopped_load(spark, lines, stored_path, table(spark, small, "run_log_lines")).count()
    twice = loads.resume_stopped_load(spark, lines, stored_path).count()
    assert once == twice and once >= base
    appended = loads.append_click_files(spark, lines, stored_path).count()
    assert appended == once + accepted


def test_replace_days_keeps_other_days(spark, small):
    stored_path = new_location(spark, "test_days")
    table(spark, small, "click_log").write.partitionBy("log_date").parquet(stored_path)
    before = read_log_table(spark, stored_path)
    other = before.where(F.col("log_date") != F.lit("2026-11-02").cast("date")).count()
    after = loads.replace_log_days(spark, table(spark, small, "log_lines"), stored_path)
    day = parsed_lines(spark, small).where(F.col("log_date") == F.lit("2026-11-02").cast("date")).count()
    assert after.count() == other + day


def test_upsert_keeps_one_row_per_sent_line(spark, small):
    merged = loads.upsert_click_lines(spark, small)
    keyed = merged.where(F.col("source_file").isNotNull())
    sent = parsed_lines(spark, small).select("source_file", "line_no")
    dup = keyed.join(sent, ["source_file", "line_no"]).groupBy("source_file", "line_no").count()
    assert dup.where(F.col("count") > 1).count() == 0
    assert merged.select(F.count_distinct("record_id")).first()[0] == merged.count()


def test_clusters_match_union_find(spark, small):
    got = {r.query: (r.cluster, r.cluster_queries, r.cluster_sites)
           for r in insights.query_site_clusters(spark, small).collect()}
    log = click_log(spark, small)
    edges = log.select("query", R.site_column(default_suffixes(spark, small)).alias("site")).distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        parent[find(("q", e.query))] = find(("s", e.site))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        qs = sorted(n[1] for n in members if n[0] == "q")
        ss = [n for n in members if n[0] == "s"]
        for q in qs:
            want[q] = (qs[0], len(qs), len(ss))
    assert got == want


def test_models_are_well_formed(spark, small):
    pbm = models.position_bias_model(spark, small)
    assert pbm.where(F.col("result_rank") == 1).select(F.min("propensity"), F.max("propensity")).first() == (1.0, 1.0)
    emb = models.query_embeddings(spark, small, 8).collect()
    assert all(abs(sum(x * x for x in r.vector) - 1.0) < 1e-6 for r in emb if r.norm > 0)
    scores = models.crawler_user_scores(spark, small).collect()
    assert all(0.0 <= r.score <= 1.0 for r in scores)


def test_run_jobs_agree(spark, small):
    assert runs.unfinished_tasks(spark, small).count() == runs.task_runs(spark, small).where(
        F.col("status") == "unfinished").count()


def test_site_rule_option(spark, small):
    log = click_log(spark, small)
    by_suffix = R.clicks_by_site(log, None, None, None, rule="suffix")
    assert by_suffix.agg(F.sum("clicks")).first()[0] == log.count()
    assert by_suffix.where(F.col("site") != F.lower(F.col("site"))).count() == 0
    with pytest.raises(ValueError):
        R.clicks_by_site(log, rule="nope")


def test_empty_inputs(spark, small):
    from clickscope.operators import graph, models as M, sessions

    log = click_log(spark, small).limit(0)
    assert M.position_bias_model(log).count() == 0
    assert M.query_embeddings(log).count() == 0
    assert M.crawler_user_scores(log).count() == 0
    assert graph.query_site_clusters(log).count() == 0
    assert graph.related_queries(log).count() == 0
    assert sessions.user_sessions(log).count() == 0
    assert R.traffic_report(log).collect()[0].clicks == 0


def test_replace_days_empties_a_day_without_lines(spark, small):
    import datetime

    stored_path = new_location(spark, "test_days_empty")
    table(spark, small, "click_log").write.partitionBy("log_date").parquet(stored_path)
    before = read_log_table(spark, stored_path)
    quiet = before.where(~F.col("source_file").contains("dt=2026-11-0")).select("log_date").first()
    if quiet is None:
        pytest.skip("every stored day has raw lines")
    day = quiet.log_date
    kept = before.where(F.col("log_date") != F.lit(day)).count()
    after = loads.replace_log_days(spark, table(spark, small, "log_lines"), stored_path, [day])
    assert after.where(F.col("log_date") == F.lit(day)).count() == 0
    assert after.count() == kept
    assert isinstance(day, datetime.date)


def test_raw_and_stored_searches_agree(spark, small):
    from clickscope.operators.search import search

    stored = loads.load_click_files(spark, small, new_location(spark, "test_agree"))
    raw = parsed_lines(spark, small)
    crit = dict(start="06:00:00", end="22:00:00", users=["1", "77"], keywords=["a", "["], urls=["com"])

    def keys(df):
        return sorted((r.source_file, r.line_no) for r in search(df, **crit).select("source_file", "line_no").collect())

    got = keys(stored)
    assert got and got == keys(raw)


def test_stored_rows_are_dealt_before_they_are_sorted_by_day(spark, tmp_path):
    from clickscope import schema
    from clickscope.sources import sinks

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(coalesce)
    rows = spark.range(0, 4000, 1, 1).selectExpr(
        "md5(string(id)) AS record_id", "date_add(DATE'2026-11-01', int(id % 2)) AS log_date", "id AS line_no")
    rows = rows.select(*(c if c in rows.columns else F.lit(None).cast(schema.CLICK_LOG[c].dataType).alias(c)
                         for c in schema.STORED_COLUMNS))
    try:
        spark.conf.set(coalesce, "false")
        sinks.write_stored(rows, str(tmp_path / "stored"), "overwrite")
    finally:
        spark.conf.set(coalesce, was)
    files = list((tmp_path / "stored").glob("log_date=2026-11-01/*.parquet"))
    assert len(files) > 1 and spark.read.parquet(str(tmp_path / "stored")).count() == 4000
