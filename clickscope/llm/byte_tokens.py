"""Byte-level BPE token ids of texts, and texts from ids.

Long pieces of text are encoded as a tree: both halves on their own, then
joined.  A join encodes a window around the seam anew, first the two tokens
that touch it, then more on each side whose outermost token has changed.

When to stop follows from how merging works: tokens are what merging gives for
their joint bytes exactly if each two neighbours, merged alone, stay as they
are.  Within the window this holds because merging made it.  If the window's
outermost tokens are the old ones, it holds at its edges too, and nothing
further out can change.

Decoding joins the bytes of the halves in the same way.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import read

RANKS = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
DECODED = 4_096
KEPT = 400_000
# Texts whose new chunks are encoded together.
TOGETHER = 200
NO_TOKEN = np.int64(1 << 40)


class Vocabulary:
    """Tokens and their ranks, which are their ids."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        get = self.ranks.get
        joined = sorted((get(token[:i]) << 32 | get(token[i:]), rank) for token, rank in self.ranks.items()
                        for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pairs, self.joined = np.array(joined, dtype=np.int64).T.copy()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two ids joined, NO_TOKEN where that is no token."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], NO_TOKEN)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Serialized ids of short pieces, merged side by side: one pair of each piece in every round."""
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [*map(len, pieces)])
        rank = np.full(len(ids), NO_TOKEN)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            going = least < NO_TOKEN
            done.append((owner[~going], ids[~going]))
            ids, owner, rank, least = ids[going], owner[going], rank[going], least[going]
            at = np.flatnonzero(rank == least)
            at = at[np.diff(owner[at], prepend=-1) > 0]  # the first one among equals
            ids[at] = rank[at]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                inside = (owner[left] == owner[right]) & (left < right)
                rank[left] = np.where(inside, self.pair_ranks(ids[left], ids[right]), NO_TOKEN)
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        joined = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece: the pair of least rank is merged, the first one among equals, until none is left."""
        rank, n = self.ranks.get, len(piece)
        after = [*range(1, n + 1)]  # where the token that begins here ends; 0 once it is merged away
        before = [*range(-1, n)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue  # one of the two has been merged since
            after[i], after[middle] = end, 0
            before[end] = i
            if end < n and (r := rank(piece[i:after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if i and (r := rank(piece[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        tokens, i = [], 0
        while i < n:
            tokens.append(piece[i:after[i]])
            i = after[i]
        return tokens

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of two neighbouring stretches as one stretch."""
        a = b = 1
        while True:
            window = self.merge(b"".join(left[-a:] + right[:b]))
            left_holds = a >= len(left) or window[0] == left[-a]
            right_holds = b >= len(right) or window[-1] == right[b - 1]
            if left_holds and right_holds:
                return left[:-a] + window + right[b:]
            a, b = a if left_holds else 2 * a, b if right_holds else 2 * b

    def split(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece of any length.

        The left part is a power of two long, so a repeated pattern is cut at
        the same places everywhere and joins settle at once.
        """
        if len(piece) <= LEAF:
            return self.merge(piece)
        middle = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.split(piece[:middle]), self.split(piece[middle:]))

    def encode(self, pieces: set[str]) -> dict[str, bytes]:
        """Serialized ids of each piece."""
        short = [piece for piece in pieces if len(piece.encode()) <= LEAF]
        known = dict(zip(short, self.merge_many([p.encode() for p in short]), strict=True)) if short else {}
        for piece in pieces - known.keys():
            known[piece] = np.array([self.ranks[t] for t in self.split(piece.encode())], dtype="<u4").tobytes()
        return known

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= DECODED:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class Encoder:
    """Serialized ids of whole texts.

    A space between two characters that aren't white space always begins a
    piece, so what stands between such spaces is encoded apart, with the space
    before it.  A bounded number of these chunks is remembered.
    """

    def __init__(self, lines: bytes):
        self.vocabulary = Vocabulary(lines)
        self.pieces = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        split = [*map(self.pieces, texts)]
        ids = self.vocabulary.encode(set().union(*split))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """All ids of each text, as little-endian unsigned 32-bit integers."""
        split = [text.decode().split(" ") for text in texts]
        chunks = set().union(*(chunks[1:] for chunks in split))
        odd = {chunk for chunk in chunks if not chunk or chunk != chunk.strip()}
        new = chunks - odd - self.known.keys()
        if len(self.known) + len(new) > KEPT:
            self.known.clear()
            new = chunks - odd
        new = [*new]
        self.known.update(zip(new, self.encode_all([f" {chunk}" for chunk in new]), strict=True))
        for i, (first, *rest) in enumerate(split):
            if first != first.strip() or not first or not odd.isdisjoint(rest):
                split[i] = [" ".join(split[i])]  # white space beside a single space: encoded as a whole
        heads = self.encode_all([chunks[0] for chunks in split])
        return [b"".join([head, *map(self.known.__getitem__, chunks[1:])]) for head, chunks in zip(heads, split, strict=True)]


@lru_cache(1)
def encoder(lines: bytes) -> Encoder:
    """The encoder of a rank file; tasks that follow each other in one Python process share it."""
    return Encoder(lines)


def vocabulary_lines(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def encode_bytes(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (serialized, little-endian unsigned 32-bit) and ``decoded`` of each row's text.

    ``decoded`` has the bytes that the ids stand for.  Nothing in a text counts
    as a special token.  Null and empty texts have no ids.  Texts of any length
    are encoded whole, repeated rows get equal results, a null ``doc_id`` stays
    null, other columns are ignored, and an empty table gives an empty result.
    """
    lines = vocabulary_lines(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(lines)
        for batch in batches:
            for rows in (batch.slice(i, TOGETHER) for i in range(0, batch.num_rows, TOGETHER)):
                ids = tokens.encode(rows.column(1).to_pylist())
                decoded = [tokens.vocabulary.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=["doc_id", "ids", "decoded"])

    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded binary")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the bytes decoded from them."""
    return encode_bytes(read(spark, data_dir, "documents")).select(
        "doc_id", F.expr("length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
