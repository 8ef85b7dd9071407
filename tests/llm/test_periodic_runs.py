"""Periodic runs against a search of every start and period."""

import hashlib
import random

import numpy as np

from clickscope.llm import periodic_runs


def plain_runs(words):
    """All runs, by trying each period at each place."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(
                    q % d == 0 and all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q)):
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs)


def test_all_runs_are_found():
    draw = random.Random(5)
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(0, 120):  # pieces of made-up words, many of them repeated
            piece = [draw.randint(0, draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 12))]
            words += (piece * draw.randint(1, 7))[:draw.randint(1, 60)]
        assert periodic_runs.find_runs(np.array(words, dtype=np.uint64)) == plain_runs(words), words


def test_a_long_text_of_one_word():
    assert periodic_runs.find_runs(np.zeros(300_000, dtype=np.uint64)) == [(0, 300_000, 1)]
    period = np.arange(1_000, dtype=np.uint64)
    assert periodic_runs.find_runs(np.tile(period, 90)) == [(0, 90_000, 1_000)]
