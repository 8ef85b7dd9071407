"""Byte-level token ids against the tokenizer library of the same vocabulary."""

import random

import numpy as np
import pytest
import tiktoken

from clickscope.llm import byte_tokens


@pytest.fixture(scope="module")
def encoder():
    return byte_tokens.encoder(byte_tokens.vocabulary_lines())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding(
        "own", pat_str=byte_tokens.PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


def ids(encoder, texts):
    return [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])]


def test_same_ids_as_the_library(encoder, library):
    draw = random.Random(3)
    texts = ["", " ", "  two  spaces ", "line\n\n  next", " x", "  y", "<|endoftext|>", "I'll 'S it's"]
    for _ in range(2_000):  # made-up texts, many of them periodic
        letters = draw.choice(["ab", "x", "the in", "=-", "漢字かな", "\n \t", "éàü ", "ABCabc012 '"])
        text = "".join(draw.choice(letters) for _ in range(draw.choice([3, 30, 300])))
        texts.append(text if draw.random() < 0.7 else text[:draw.randint(1, 9)] * draw.randint(1, 90))
    assert ids(encoder, texts) == [library.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("text", ["x" * 100_000, "ab" * 50_001, "漢" * 30_000, "abcde" * 20_000])
def test_very_long_pieces(encoder, library, text):
    assert ids(encoder, [text]) == [library.encode_ordinary(text)]


def test_joined_halves_equal_the_whole(encoder):
    draw, v = random.Random(4), encoder.vocabulary
    for _ in range(3_000):
        piece = "".join(draw.choice(draw.choice(["aeinst", "ab", "-="])) for _ in range(draw.randint(2, 60))).encode()
        cut = draw.randint(1, len(piece) - 1)
        assert v.join(v.merge(piece[:cut]), v.merge(piece[cut:])) == v.merge(piece)
