"""Conversation repair against a search through all cheap edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from clickscope.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "turn long, note string, conv_id long, role string, text string"


def plain_repair(turns):
    """Cheapest edits, least in ASCII order, by taking partial results off a queue in this order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, roles = heappop(queue)
        if i == len(turns) and SOUND.fullmatch(roles):
            return audit
        if (i, state := roles[-1:]) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((i, state))
        for role in "ua":
            heappush(queue, (cost + 3, audit + "I", i, roles + role))
        if i < len(turns):
            own, fault = turns[i]
            heappush(queue, (cost + 4, audit + "D", i + 1, roles))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                heappush(queue, (cost + more, audit + "K", i + 1, roles + own))
                for role in "ua":
                    heappush(queue, (cost + more + 3, audit + "R", i + 1, roles + role))
    raise AssertionError


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(1_500):
        turns = [(draw.choice("suuaaax"), draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randint(1, 9))]
        assert conversations.repair(turns) == plain_repair(turns), turns


def test_a_long_conversation():
    assert conversations.repair([("u", ""), ("a", "")] * 20_000) == "K" * 40_000
    assert conversations.repair([("x", "")] * 2_001) == "D" + "R" * 2_000


def test_report(spark):
    rows = [
        (0, "n", 1, "system", "Be kind."), (1, "n", 1, "user", "Hello!"), (2, "n", 1, "assistant", "Hi."),
        (0, "n", 2, "user", "Who?"), (0, "n", 2, "user", "Who?"), (3, "n", 2, "user", "Cut off"), (4, "n", 2, "assistant", " \n"),
        (None, "n", 3, None, None), (5, "n", 3, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_report(turns, listed).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello!\nassistant:Hi.")),
        2: (2, 1, 1, 1, 2, 14, "KDRD", digest("user:Who?\nassistant:Cut off")),
        3: (0, 1, 0, 0, 1, 7, "DIK", digest("user:\nassistant:Alone.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.conversation_report(none, none).count() == 0
    assert conversations.repair_conversations(none).count() == 0
