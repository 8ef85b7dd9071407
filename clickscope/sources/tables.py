"""Reading the click-log tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope import schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet`` with its declared schema.

    The schema is given, never inferred, so a file with a drifted column fails
    at the scan instead of producing silently different types downstream.
    """
    return spark.read.schema(schema.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when it came out in too few partitions.

    A large table stored as one unsplittable unit (a single parquet row group,
    a gzip text file) is read by one task, and everything fused into that
    scan's stage runs in that one task.  When the scan has fewer than half as
    many partitions as the cluster has cores, its rows are dealt round-robin
    to ``min_partitions`` (default: the cluster's parallelism).  Splittable
    inputs with enough partitions are returned unchanged, so at scale this
    adds no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored click table (a folder of parquet files, maybe partitioned by day).

    Filters on ``log_date`` prune whole partitions and filters on the text
    fields reach the parquet reader as pushed filters.
    """
    df = spark.read.schema(schema.CLICK_LOG).parquet(path)
    return df.select(*[c for c in schema.STORED_COLUMNS if c in df.columns])


def read_log_lines(spark: SparkSession, path: str, encoding: str = "utf-8", numbered: bool = False) -> DataFrame:
    """Read raw click-log text files, one row per line.

    The text reader keeps each line's bytes as they are; a file in another
    encoding (``encoding="GBK"``, say) is decoded from those bytes.  Charsets
    outside Spark's standard list need ``spark.sql.legacy.javaCharsets=true``.
    A line ends at LF alone; parsers trim a CR before it as white space.

    ``numbered`` adds ``source_file`` and ``line_no`` (1-based within each
    file).  Text files carry no row index, so each line's position is taken
    at the scan: the file, the start offset of its split, and its order
    within the split.  Lines are numbered within each split, and each split
    adds the line counts of the splits before it in the same file, so a very
    large file is numbered by as many tasks as it has splits.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.text(path, lineSep="\n")
    if encoding.lower().replace("-", "") not in ("utf8",):
        df = df.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"), "_metadata")
    if not numbered:
        return df.select("value")
    df = df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    local = df.withColumn("_k", F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_pos")))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return local.join(offsets, ["source_file", "_block"]).select(
        "source_file", (F.col("_off") + F.col("_k")).cast("bigint").alias("line_no"), "value")
