"""From raw log lines to typed click rows, and the lines that cannot be read.

Input is any DataFrame with a ``value`` column of log lines; other columns
(``source_file``, ``line_no``) ride along.  A line is accepted when it has at
least six tokens; tokens past the sixth are ignored, so a space inside a query
shifts the later fields, which is how the stored table holds such lines.
Identical lines stay separate rows: nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.text import (
    date_from_path,
    fields_from_tokens,
    positional_tokens,
    run_tokens,
    spaced_query_tokens,
    whole_query_tokens,
)

PARSED_COLUMNS = ["source_file", "line_no", "log_date", "visit_time", "user_id", "query",
                  "result_rank", "click_order", "url"]


def _keep(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def _parse(lines: DataFrame, tokens) -> DataFrame:
    extra = _keep(lines)
    tok = tokens(F.col("value"))
    # A generator keeps the accepted token arrays: each line is split exactly
    # once, and no filter on the tokens is pushed below the split (which would
    # split the line a second time).
    accepted = F.filter(F.array(tok), lambda t: F.size(t) >= 6)
    df = lines.select(*extra, F.explode(accepted).alias("_tok"))
    cols = [F.col(c) for c in extra]
    if "source_file" in extra and "log_date" not in extra:
        cols.append(date_from_path(F.col("source_file")).alias("log_date"))
    return df.select(*cols, *fields_from_tokens(F.col("_tok")))


def parse_log(lines: DataFrame) -> DataFrame:
    """Default parser: trim both ends, split at whitespace runs, keep lines of six or more tokens."""
    return _parse(lines, run_tokens)


def parse_log_positional(lines: DataFrame) -> DataFrame:
    """Positional parser: split at every whitespace character; empty fields stay in place."""
    return _parse(lines, positional_tokens)


def recover_spaced_queries(lines: DataFrame) -> DataFrame:
    """Clicks whose bracketed query holds white space, which the other parsers cut and shift.

    The query ends at the first ``]`` after which two numbers and a URL follow.
    """
    return _parse(lines, spaced_query_tokens)


def parse_log_whole_queries(lines: DataFrame) -> DataFrame:
    """The default parser, with the clicks of :func:`recover_spaced_queries` read as these say."""
    return _parse(lines, whole_query_tokens)


def rejected_lines(lines: DataFrame, collapse: bool = True) -> DataFrame:
    """The lines a parser drops, unchanged, with the number of tokens each gives.

    ``collapse`` picks the default (run-splitting) rule, otherwise the
    positional one.  Together with the parser's output these are all input
    lines.
    """
    tok = run_tokens(F.col("value")) if collapse else positional_tokens(F.col("value"))
    return (
        lines.select("*", F.size(tok).alias("field_count"))
        .where(F.col("field_count") < 6)
        .select(*lines.columns, F.col("field_count").cast("int"))
    )


def with_record_id(df: DataFrame, key_cols=("source_file", "line_no"), salt: str | None = None) -> DataFrame:
    """Add ``record_id``: 32 lower-case hex digits, unique per source position.

    The key is the MD5 of the row's source position, so processing the same
    input again gives every line the same id.  ``salt`` (one value per load)
    makes the ids of a new load differ from those of earlier loads of the
    same lines.  Without a source position a random UUID is used.
    """
    if key_cols and all(c in df.columns for c in key_cols):
        parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]
        if salt is not None:
            parts = [F.lit(salt)] + parts
        rid = F.md5(F.concat_ws("\u0001", *parts))
    else:
        rid = F.regexp_replace(F.expr("uuid()"), "-", "")
    return df.withColumn("record_id", rid)
