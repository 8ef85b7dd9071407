"""Load quality: per-file audits, parser disagreements, repeated lines and repeated loads.

"The line just before" is found with an equi-join on ``(file, line_no - 1)``
rather than a window over each file: the join key is a single line, so a file
holding a third of all lines still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.text import date_from_path, positional_tokens, run_tokens, strip_controls
from clickscope.schema import CLICK_FIELDS, STORED_COLUMNS


def with_previous_value(lines: DataFrame, key: str = "source_file") -> DataFrame:
    """Add ``prev_value``: the value of the line numbered one less in the same file (null if none)."""
    prev = lines.select(key, (F.col("line_no") + 1).alias("line_no"), F.col("value").alias("prev_value"))
    return lines.join(prev, [key, "line_no"], "left")


def is_blank(value) -> F.Column:
    """Empty or only characters U+0000 to U+0020."""
    return strip_controls(value) == ""


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines identical to the line just before them in the same file."""
    df = with_previous_value(lines)
    return df.where((F.col("value") == F.col("prev_value")) & ~is_blank(F.col("value"))).select(
        "source_file", "line_no", "value")


def load_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted, rejected, blank and repeated lines, first and last line number."""
    df = with_previous_value(lines).select(
        "source_file", "line_no",
        (F.size(run_tokens(F.col("value"))) >= 6).alias("ok"),
        is_blank(F.col("value")).alias("blank"),
        F.coalesce(F.col("value") == F.col("prev_value"), F.lit(False)).alias("rep"),
    )
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count(F.when(F.col("rep"), 1)).alias("repeated"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ).select("source_file", date_from_path(F.col("source_file")).alias("log_date"), "lines", "accepted",
             "rejected", "blank", "repeated", "first_line", "last_line")


def parser_disagreements(lines: DataFrame) -> DataFrame:
    """Lines on which the run-splitting and the positional parser disagree, with the differing fields."""
    a_tok = run_tokens(F.col("value"))
    b_tok = positional_tokens(F.col("value"))
    df = lines.select("source_file", "line_no", "value", a_tok.alias("_a"), b_tok.alias("_b"))
    df = df.select("*", (F.size("_a") >= 6).alias("a_accepted"), (F.size("_b") >= 6).alias("b_accepted"))
    from clickscope.functions.text import fields_from_tokens

    a = fields_from_tokens(F.col("_a"))
    b = fields_from_tokens(F.col("_b"))
    diffs = [F.when(~fa.eqNullSafe(fb), F.lit(name)) for name, fa, fb in zip(CLICK_FIELDS, a, b)]
    differing = F.when(F.col("a_accepted") & F.col("b_accepted"),
                       F.filter(F.array(*diffs), lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>"))
    out = df.select("source_file", "line_no", "value", "a_accepted", "b_accepted", differing.alias("differing"))
    return out.where((F.col("a_accepted") != F.col("b_accepted"))
                     | (F.col("a_accepted") & (F.size("differing") > 0)))


def double_loaded_records(log: DataFrame) -> DataFrame:
    """Source lines held by two or more stored rows, with load times and whether the copies agree."""
    fields = F.struct(*CLICK_FIELDS)
    return (
        log.where(F.col("source_file").isNotNull() & F.col("line_no").isNotNull())
        .groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"),
             F.max("loaded_at").alias("last_loaded_at"), F.min(fields).alias("_lo"), F.max(fields).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("source_file", "line_no", "copies", "first_loaded_at", "last_loaded_at",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_fields"))
    )


def dedupe_click_log(log: DataFrame) -> DataFrame:
    """One row per source line, the earliest loaded (ties: smallest key); rows without a source kept."""
    keyed = F.col("source_file").isNotNull() & F.col("line_no").isNotNull()
    rest = [c for c in STORED_COLUMNS if c not in ("source_file", "line_no", "loaded_at", "record_id")]
    best = (
        log.where(keyed).groupBy("source_file", "line_no")
        .agg(F.min(F.struct("loaded_at", "record_id", *rest)).alias("_r"))
        .select("source_file", "line_no", "_r.*")
    )
    return best.select(*STORED_COLUMNS).unionByName(log.where(~keyed).select(*STORED_COLUMNS))


def load_reconciliation(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Per file: accepted raw lines against stored rows: missing, doubled and orphan line numbers."""
    raw = lines.select("source_file", "line_no", (F.size(run_tokens(F.col("value"))) >= 6).alias("accepted"),
                       F.lit(True).alias("in_raw"))
    stored = (log.where(F.col("source_file").isNotNull()).groupBy("source_file", "line_no")
              .agg(F.count(F.lit(1)).alias("n_stored")))
    both = raw.join(stored, ["source_file", "line_no"], "full")
    has_line = F.col("line_no").isNotNull()
    stored_here = F.coalesce(F.col("n_stored"), F.lit(0))
    return both.groupBy("source_file").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("raw_accepted"),
        F.sum(stored_here).cast("bigint").alias("stored_rows"),
        F.count(F.when(has_line & (stored_here > 0), 1)).alias("stored_lines"),
        F.count(F.when(F.col("accepted") & (stored_here == 0), 1)).alias("missing"),
        F.count(F.when(has_line & (stored_here >= 2), 1)).alias("doubled"),
        F.count(F.when(has_line & (stored_here > 0) & F.col("in_raw").isNull(), 1)).alias("orphans"),
    )
