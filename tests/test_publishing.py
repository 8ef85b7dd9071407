"""Publishing clicks, and searches within sessions, on made-up clicks."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clickscope.operators.publishing import publishable_clicks
from clickscope.plans import exports
from clickscope.operators.quality import dedupe_click_log
from clickscope.plans.common import click_log


def test_keys_and_rare_queries(spark):
    rows = [("2026-11-02", "09:00:00", user, query, 1, None, "a.com", "secret source")
            for query, users in (("[often]", ["1", "2", "3"]), ("[rare]", ["1", "1", "2"]), (None, ["1", "2", "3"])) for user in users]
    log = spark.createDataFrame(rows, "log_date string, visit_time string, user_id string, query string, "
                                      "result_rank int, click_order int, url string, source_file string")
    for secret in ("s", "long " * 40):
        got = publishable_clicks(log, secret, 3)
        assert got.columns == ["log_date", "visit_time", "user_key", "query", "result_rank", "click_order", "url"]
        key = lambda user: hmac.new(secret.encode(), user.encode(), hashlib.sha256).hexdigest()
        assert sorted(map(tuple, got.collect())) == sorted(
            ("2026-11-02", "09:00:00", key(u), "[often]", 1, None, "a.com") for u in "123")
    with pytest.raises(ValueError):
        publishable_clicks(log, "", 3)


def test_published_table(spark, sf0001):
    log = dedupe_click_log(click_log(spark, sf0001))
    users = {r[0]: r[1] for r in log.groupBy("query").agg(F.count_distinct("user_id")).collect()}
    got = exports.publish_click_log(spark, sf0001, "a secret")
    assert got.count() == sum(users[r.query] >= 5 for r in log.collect())
    assert got.select("user_key").distinct().count() == log.where(
        F.col("query").isin([q for q, n in users.items() if n >= 5])).select("user_id").distinct().count()
    again = exports.publish_click_log(spark, sf0001, "a secret")
    assert got.exceptAll(again).isEmpty()
    assert got.join(exports.publish_click_log(spark, sf0001), "user_key").isEmpty()


def test_history_keeps_each_line_once(spark, sf0001):
    history = exports.build_click_history(spark, sf0001)
    counts = {r[0]: r[1] for r in history.groupBy("origin").count().collect()}
    assert counts["documents"] == exports.import_documents(spark, sf0001).count()
    assert counts["cells"] == exports.import_cells(spark, sf0001).count()
    assert history.select("origin", "origin_id").distinct().count() == history.count()
