"""Steps that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickscope.session import new_location

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back.

    Later steps start from the written files, so a lost executor costs one
    task and not the whole history, and no step computes ``df`` twice.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_mod(column: str, n: int):
    """Remainder of the CRC-32 of a column's text: a split into folds that never changes."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def from_texts(df: DataFrame, keep: Sequence[str], start: Callable[[], Callable], schema: str) -> DataFrame:
    """One row for each row of ``df``: the columns ``keep``, then what Python computes from the text.

    ``start`` runs once in each task and returns the function that maps one
    text (UTF-8 bytes; null comes as empty) to a tuple in the order of
    ``schema``.  Only ``keep`` and ``text`` leave the scan.
    """
    kept = [df.schema[c] for c in keep]
    made = T._parse_datatype_string(schema).fields
    out = T.StructType(kept + made)
    source = df.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        each = start()
        for batch in batches:
            if batch.num_rows:
                rows = [each(text) for text in batch.column(len(keep)).to_pylist()]
                columns = [pa.array(values, type=arrow.field(len(keep) + i).type)
                           for i, values in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))] + columns, schema=arrow)

    return source.mapInArrow(run, out)


def filter_texts(df: DataFrame, start: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """The rows of ``df`` whose text passes, with every column as it was.

    ``start`` runs once in each task and returns the test of one text (UTF-8
    bytes; null comes as empty).
    """
    at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([passes(text or b"") for text in texts], type=pa.bool_()))

    return df.mapInArrow(run, df.schema)
