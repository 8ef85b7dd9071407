"""Request parsing, per-request search and the recency list on hand-written rows."""

import pytest
from clickscope.operators.search import search

# Made-up requests and clicks for the test, including malformed requests.
REQUESTS = [
    ("00:00:00|00:00:02+++", "00:00:00", "00:00:02", [], [], [], True),
    ("+07|07||08++", None, None, ["07", "08"], [], [], True),
    ("|06:00:00++red+a.com|b", None, "06:00:00", [], ["red"], ["a.com", "b"], True),
    ("09:00:00+07", "09:00:00", None, ["07"], [], [], True),
    ("++#+#", None, None, [], ["#"], [], True),
    ("+++#|a", None, None, [], [], ["#", "a"], True),
    ("weather", "weather", None, [], [], [], True),
    ("+++", None, None, [], [], [], True),
    ("", None, None, [], [], [], True),
    ("++c+++", None, None, None, None, None, False),
    (" a ＋b+ 07 ", " a ＋b", None, [" 07 "], [], [], True),
]


CLICKS = [
    ("r1", "00:00:00", "07", "[red car]", 1, 1, "a.com/x"),
    ("r2", "00:00:02", "0708", "[blue]", 2, 1, "b.org"),
    ("r3", "05:00:00", "42", "[red]", 3, 2, "c.cn/b"),
    ("r4", "09:30:00", "077", "[x]", None, 1, None),
    ("r5", None, "08", "[red]", 1, 1, "a.com"),
]


def test_many_terms_build_a_shallow_predicate(spark):
    log = spark.createDataFrame(CLICKS, "record_id string, visit_time string, user_id string, query string, "
                                        "result_rank int, click_order int, url string")
    terms = [f"zz{i}" for i in range(3000)] + ["red"]
    assert search(log, keywords=terms).count() == 3
