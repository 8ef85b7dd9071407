"""The document form of a click table: one flat JSON object of six strings per row.

``to_documents`` writes what a document store loads: keys ``visit_time,
u_id, query_word, rank, ordinal, url`` in that order, compact, null fields
left out.  ``from_documents`` reads bodies with an explicit document schema
whose fields are JSON variants: a body is accepted when it is a JSON object
holding the six keys, each a string or a number.  Everything else is
quarantined with its id and body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.text import digits_to_int

# JSON key of each click field in a document.
KEYS = {
    "visit_time": "visit_time",
    "user_id": "u_id",
    "query": "query_word",
    "result_rank": "rank",
    "click_order": "ordinal",
    "url": "url",
}

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT", "DECIMAL")


def to_documents(log: DataFrame) -> DataFrame:
    """``doc_id, body``: the six fields as JSON strings, compact, nulls omitted."""
    body = F.to_json(F.struct(*[F.col(f).cast("string").alias(k) for f, k in KEYS.items()]))
    return log.select(F.col("record_id").alias("doc_id"), body.alias("body"))


# Explicit document schema: the six keys, each read as a JSON variant so that its
# JSON type (string, number, or anything else) can be checked.
DOCUMENT_SCHEMA = T.StructType([T.StructField(k, T.VariantType()) for k in KEYS.values()])


def _checked(docs: DataFrame) -> DataFrame:
    d = F.from_json(F.col("body"), DOCUMENT_SCHEMA)
    parsed = F.try_parse_json(F.col("body"))
    df = docs.withColumn("_d", d)
    ok = parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT")
    for k in KEYS.values():
        t = F.schema_of_variant(F.col("_d")[k])
        is_num = F.lit(False)
        for n in NUMBER_TYPES:
            is_num = is_num | t.startswith(n)
        ok = ok & F.coalesce((t == "STRING") | is_num, F.lit(False))
    return df.withColumn("_ok", ok)


def from_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, quarantined ``doc_id, body``); together they are the input.

    A JSON number becomes its decimal text.  One with a fraction or exponent is
    written in its shortest form, so ``1.50`` gives ``1.5`` and ``1e3`` ``1000.0``.
    """
    checked = _checked(docs)
    good = checked.where(F.col("_ok"))

    def text(k):
        return F.try_variant_get(F.col("_d")[k], "$", "string")

    records = good.select(
        "doc_id",
        *[(digits_to_int(text(k)) if f in ("result_rank", "click_order") else text(k)).alias(f)
          for f, k in KEYS.items()],
    )
    bad = checked.where(~F.col("_ok")).select("doc_id", "body")
    return records, bad
