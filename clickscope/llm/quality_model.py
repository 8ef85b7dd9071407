"""Quality classifier: logistic regression on hashed word n-grams.

Each text becomes a sparse vector of its words, marks and neighbouring pairs,
hashed into a fixed number of weights and scaled to length one.  The weights
are learned with follow-the-regularised-leader updates, which leave weights
without evidence at exactly zero.  Several tasks learn on parts of the sample,
start each pass from the mean of all parts, and their mean is the model.
Scoring is a sparse dot product in each task.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import crc32_mod, from_texts, read, stored

BITS = 18
SAMPLE = 20_000
PARTS = 6
ROUNDS = 3
PASSES = 2
RATE, SMOOTH, L1 = 5.0, 1.0, 0.05
THRESHOLD = 0.3
FOLDS = 5
KEPT_WORDS = 500_000

# Words and runs of marks are tokens of their own, so marks stuck to words are seen.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x00-\x20]+")
REPEAT = np.uint32(0x51ED270B)


class Hashes(dict):
    """CRC-32 of each word, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = crc32(word)
        return value


def featurizer(bits: int = BITS):
    """The function that turns a text into (weight indices, their values).

    A token that repeats the one before it makes one feature of its own,
    whatever the token.  The ends of the text count as tokens, so an empty
    text has features too.
    """
    known = Hashes()
    shift = np.uint32(32 - bits)

    def each(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = np.array([1, *map(known.__getitem__, TOKEN.findall(text)), 2], dtype=np.uint32)
        pairs = np.where(words[1:] == words[:-1], REPEAT, words[:-1] * np.uint32(0x85EBCA6B) + words[1:])
        hashed = np.concatenate([words * np.uint32(0x9E3779B1), pairs * np.uint32(0xC2B2AE35)]) >> shift
        index, count = np.unique(hashed, return_counts=True)
        value = np.log1p(count)
        return index, value / np.sqrt((value**2).sum())

    return each


def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that follow from the summed gradients ``z`` and squared gradients ``n``."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / (SMOOTH + np.sqrt(n)) * RATE)


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]], z: np.ndarray, n: np.ndarray, passes: int) -> None:
    """Follow-the-regularised-leader updates over ``rows``, in place."""
    for _ in range(passes):
        for index, value, label in rows:
            w = weights_of(z[index], n[index])
            gradient = (1 / (1 + np.exp(-float(w @ value))) - label) * value
            grown = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / RATE * w
            n[index] = grown


def train(examples: DataFrame, bits: int = BITS, rounds: int = ROUNDS, parts: int = PARTS) -> np.ndarray:
    """Weights learned from the columns ``doc_id``, ``text`` and ``label`` (0 or 1).

    ``examples`` must be a bounded sample: each of the ``parts`` tasks keeps
    the features of its share in memory.  Without examples all weights are 0.
    """
    examples = stored(examples.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "label")
                      .repartition(parts, "doc_id"), "quality-examples").repartition(parts, "doc_id")
    state = np.zeros((2, 1 << bits))
    for _ in range(rounds):
        start = examples.sparkSession.sparkContext.broadcast(state)

        def run(batches):
            features, rows = featurizer(bits), []
            for batch in batches:
                for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                    rows.append((*features(text), label))
            if rows:
                order = np.random.default_rng(0).permutation(len(rows))
                state = start.value.copy()
                learn([rows[i] for i in order], *state, PASSES)
                change = len(rows) * (state - start.value)
                index = np.flatnonzero(change.any(axis=0))
                # The row with index -1 counts the examples.
                yield pa.RecordBatch.from_pydict({
                    "index": np.append(index, -1), "z": np.append(change[0, index], len(rows)), "n": np.append(change[1, index], 0.0)})

        changes = (examples.mapInArrow(run, "index bigint, z double, n double").groupBy("index")
                   .agg(F.sum("z").alias("z"), F.sum("n").alias("n")).toArrow())  # a row for each weight at most
        index, z, n = (changes.column(c).to_numpy() for c in ("index", "z", "n"))
        if len(index):
            state = state.copy()
            state[:, index[index >= 0]] += np.stack([z, n])[:, index >= 0] / z[index < 0]
        start.destroy()
    return weights_of(*state)


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` labelled documents of the training folds, the same ones on every run."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (crc32_mod("doc_id", FOLDS) != 0))
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each input row.

    ``score`` is the chance of label 1, from the text alone; ``predicted`` is
    1 from a score of 0.3 on.  ``held_out`` marks documents that training never
    sees.  A null text scores as an empty one, repeated rows get equal
    results, other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    bits = len(weights).bit_length() - 1

    def start():
        features, w = featurizer(bits), shared.value

        def each(text: bytes) -> tuple:
            index, value = features(text)
            return (float(1 / (1 + np.exp(-float(w[index] @ value)))),)

        return each

    scored = from_texts(documents, ["doc_id"], start, "score double")
    return scored.select(
        "doc_id", (crc32_mod("doc_id", FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the ``labels`` table."""
    documents = read(spark, data_dir, "documents")
    weights = train(labelled_sample(documents, read(spark, data_dir, "labels")))
    return score_quality(documents, weights)
