"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the one before it kept.  They are written
to the shared folder in between, so a stage that fails is run again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm.common import read, stored
from clickscope.llm.decontamination import drop_contaminated
from clickscope.llm.mixing import apply_mix
from clickscope.llm.near_duplicates import keep_one
from clickscope.llm.quality_rules import keep_good
from clickscope.llm.token_files import encode_documents


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and neither repetitive nor noise."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until their domains have the target weights."""
    return apply_mix(docs, read(spark, data_dir, "labels"))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, listed as read back."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_domains),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the listing of the token files."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
