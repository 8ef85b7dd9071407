"""The replay of the search cache against one plain cache that sees all requests in turn."""

import random

import pytest

from clickscope.operators import search_cache


def plain_replay(requests, size):
    cache, out = [], []
    for seq, request in sorted(requests):
        hit = request in cache
        cache = [r for r in cache if r != request] + [request]
        out.append((seq, request, hit, cache.pop(0) if len(cache) > size else None))
    return out, cache


@pytest.mark.parametrize("size,chunk,group", [(1, 7, 64), (3, 1, 2), (5, 10, 3), (20, 16, 2), (20, 10_000, 64)])
def test_every_cut_gives_the_same(spark, monkeypatch, size, chunk, group):
    monkeypatch.setattr(search_cache, "GROUP", group)
    draw = random.Random(size * chunk)
    requests = [(n * n, draw.choice(["", " ", "a|b", "a|b "]) if draw.random() < 0.2 else f"r{int(draw.expovariate(0.1))}")
                for n in range(300)]
    history = spark.createDataFrame(requests, "seq long, request string")
    got = search_cache.replay_search_cache(history, size, chunk).orderBy("seq").collect()
    assert [tuple(r) for r in got] == plain_replay(requests, size)[0]


def test_no_requests(spark):
    assert search_cache.replay_search_cache(spark.createDataFrame([], "seq long, request string")).count() == 0
