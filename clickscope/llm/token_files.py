"""Token-id files: each document's ids compressed on their own, with one shared dictionary.

A folder of token files holds two Parquet tables:

``dictionary``
    one row: the zstandard dictionary and its SHA-256
``blocks``
    runs of documents in ``doc_id`` order.  ``payload`` joins the compressed
    ids (little-endian unsigned 32-bit integers) of the block's documents;
    ``offsets`` says where each one begins, so a short document is read
    without its neighbours.  ``counts`` has the ids of each document,
    ``shard`` and ``start`` the place of the block's first id in its shard,
    ``dictionary`` the hash of the dictionary that the block needs.

Text is tokenized by chunks between white space: the tokenizer never joins text
across white space, which it drops.  A worker remembers the ids of chunks from
task to task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from clickscope.llm.common import read
from clickscope.session import new_location

TOKENIZER = "word_bpe_49k.json"
END = 2
DICTIONARY_BYTES = 64 * 1024
SAMPLE = 2_000
SAMPLE_BYTES = 8_192
LEVEL = 3
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 4_096
KEPT_CHUNKS = 400_000
# Texts whose new words are encoded in one call.
TOGETHER = 200
MARKS = b".,;:!?#$%&*|)"
# A mark right after a letter.
CLOSING = re.compile(rb"[%s](?<=[a-z].)" % re.escape(MARKS))

BLOCKS = (
    "shard int, start bigint, first_doc bigint, last_doc bigint, dictionary string, doc_ids array<bigint>, "
    "counts array<int>, offsets array<bigint>, payload binary"
)


class ChunkIds(dict):
    """Serialized ids of chunks without white space, remembered up to a bounded number.

    The tokenizer lower-cases, and marks never join the letters or digits
    before them.  So capitals and closing marks need no call of their own,
    except in chunks that may hold a special token.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")

    def learn(self, chunks: set[bytes]) -> None:
        """Encode the new plain words of ``chunks`` in one call; each ends with an id that closes a word."""
        if len(self) + len(chunks) > KEPT_CHUNKS:
            self.clear()
        words = {chunk.rstrip(MARKS).lower() for chunk in chunks if b"<|" not in chunk} - self.keys()
        words = [w for w in words if w.isalpha() or w.decode().isalpha()]
        if words:
            ids = self.encode(b" ".join(words))
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(words):
                joined = ids.tobytes()
                self.update(zip(words, (joined[4 * i:4 * j] for i, j in zip([0, *stops[:-1]], stops, strict=True)), strict=True))

    def __missing__(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(MARKS)
        if b"<|" in chunk:
            value = self.one(chunk)
        elif word != chunk and (word[-1:].isalnum() or word.decode()[-1:].isalpha()):
            value = self[word] + self[chunk[len(word):]]
        elif chunk != (small := chunk.lower()):
            value = self[small]
        else:
            value = self.one(chunk)
        self[chunk] = value
        return value

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, dtype="<u4")

    def one(self, chunk: bytes) -> bytes:
        return np.array(self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def known_chunks(tokenizer: str) -> ChunkIds:
    """The chunks that this process remembers."""
    return ChunkIds(tokenizer)


def split(text: bytes) -> list[bytes]:
    """Chunks of a text; without special tokens, capitals and closing marks make no further chunks of a word."""
    return (text if b"<|" in text else CLOSING.sub(rb" \g<0>", text.lower())).split()


def serializer(tokenizer: str, end: int = END):
    """The function that turns texts (UTF-8 bytes) into their serialized ids, each with the end id last."""
    known, last = known_chunks(tokenizer), np.array([end], dtype="<u4").tobytes()

    def each(texts: list[bytes | None]) -> Iterator[bytes]:
        for i in range(0, len(texts), TOGETHER):
            chunked = [split(text or b"") for text in texts[i:i + TOGETHER]]
            known.learn(set().union(*chunked) - known.keys())
            for chunks in chunked:
                yield b"".join([*map(known.__getitem__, chunks), last])

    return each


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the first ids of a fixed sample of documents.

    The sample is bounded: SAMPLE documents and SAMPLE_BYTES of each one's
    ids.  Too few documents give an empty dictionary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize = serializer(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ids": [
                ids[:SAMPLE_BYTES] for ids in serialize(batch.column(0).to_pylist())]})

    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    texts = documents.join(F.broadcast(chosen), "doc_id").select(F.substring("text", 1, SAMPLE_BYTES).cast("binary").alias("text"))
    samples = [bytes(r["ids"]) for r in texts.limit(SAMPLE).mapInArrow(run, "ids binary").collect()]
    samples.sort()  # the dictionary doesn't depend on the order of tasks
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def compression(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_tokens(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of every document to a new folder ``path``.

    ``tokenizer`` is the text of a tokenizer file.  A null text counts as
    empty and has the end id alone.  Repeated rows are written each time, null
    ids first.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    schema = to_arrow_schema(T._parse_datatype_string(BLOCKS))
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize = serializer(tokenizer)
        shared = compression(dictionary)
        compress = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=shared, write_content_size=True).compress
        shard, start = TaskContext.get().partitionId(), 0
        docs, counts, frames = [], [], []

        def block() -> pa.RecordBatch:
            known = [d for d in docs if d is not None]
            offsets = [0, *np.cumsum([len(f) for f in frames]).tolist()]
            row = (shard, start, min(known, default=None), max(known, default=None), digest, docs, counts, offsets,
                   b"".join(frames))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), serialize(batch.column(1).to_pylist()), strict=True):
                docs.append(doc_id)
                counts.append(len(ids) // 4)
                frames.append(compress(ids))
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(docs) >= BLOCK_DOCUMENTS:
                    yield block()
                    start += sum(counts)
                    docs, counts, frames, size = [], [], [], 0
        if docs:
            yield block()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (serialized) of every document, or of one.

    ``start`` counts the ids of all documents before it.  Blocks of another
    dictionary are an error.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary = stored["sha256"], bytes(stored["dictionary"])
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (  # a row for each written partition
        blocks.select("shard", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
        .groupBy("shard").agg(F.sum("n").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=compression(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"block needs dictionary {row['dictionary']}, the folder has {digest}")
                counts = np.array(row["counts"], dtype=np.int64)
                starts = row["shard_start"] + row["start"] + np.cumsum(counts) - counts
                chosen = [i for i, d in enumerate(row["doc_ids"]) if doc_id is None or d == doc_id]
                ids = [decompress(row["payload"][row["offsets"][i]:row["offsets"][i + 1]]) for i in chosen]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][i] for i in chosen], pa.int64()), pa.array(starts[chosen], pa.int64()),
                    pa.array(counts[chosen], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([crc32(x) for x in ids], pa.int64())], names=["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary, ids_crc32 bigint")


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and read them back.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each row.
    """
    path = new_location(documents.sparkSession, "token-files")
    write_tokens(documents, path, tokenizer_text(folder))
    return read_tokens(documents.sparkSession, path).drop("ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, as read back."""
    return encode_documents(read(spark, data_dir, "documents"))
