"""The wide-column form of a click table: one cell per row key, family and qualifier.

``to_cells`` gives the cells a wide-column bulk loader takes (family
``infos``, one qualifier per field, text values).  ``from_cells`` rebuilds
typed records from a cell dump in one aggregation: per row key and qualifier
the latest version wins, ties going to the largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.text import digits_to_int

FAMILY = "infos"
# Qualifier of each click field in the wide-column table.
QUALIFIERS = {
    "visit_time": "visit_time",
    "user_id": "u_id",
    "query": "query_word",
    "result_rank": "rank",
    "click_order": "ordinal",
    "url": "url",
}


def to_cells(log: DataFrame) -> DataFrame:
    """``row_key, family, qualifier, value``: one cell per non-null field of each row."""
    wide = log.select(F.col("record_id").alias("row_key"),
                      *[F.col(f).cast("string").alias(q) for f, q in QUALIFIERS.items()])
    cells = wide.unpivot("row_key", list(QUALIFIERS.values()), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(FAMILY).alias("family"), "qualifier", "value")


def from_cells(cells: DataFrame) -> DataFrame:
    """Typed records from cells: latest version per qualifier; a missing qualifier gives null.

    Only family ``infos`` and the six field qualifiers count.  Numbers are
    read only when all ASCII digits within 32 bits.
    """
    kept = cells.where((F.col("family") == FAMILY) & F.col("qualifier").isin(list(QUALIFIERS.values())))
    latest = {
        f: F.max(F.when(F.col("qualifier") == q, F.struct("cell_ts", "value")))["value"].alias(f)
        for f, q in QUALIFIERS.items()
    }
    rec = kept.groupBy(F.col("row_key").alias("record_id")).agg(*latest.values())
    return rec.select(
        "record_id", "visit_time", "user_id", "query",
        digits_to_int(F.col("result_rank")).alias("result_rank"),
        digits_to_int(F.col("click_order")).alias("click_order"),
        "url",
    )


def write_cells(cells: DataFrame, path: str) -> None:
    """Write cells as tab-separated text files with a header, quoted where needed."""
    (cells.write.mode("overwrite").option("sep", "\t").option("header", True).option("quoteAll", True)
     .option("escape", '"').option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_cells(spark, path: str) -> DataFrame:
    return (spark.read.schema("row_key string, family string, qualifier string, value string")
            .option("sep", "\t").option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
