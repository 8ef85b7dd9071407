"""Column names and explicit schemas of the click-log tables."""

from pyspark.sql import types as T

# The six fields of one click, in the order a log line carries them.
CLICK_FIELDS = ["visit_time", "user_id", "query", "result_rank", "click_order", "url"]
INT_FIELDS = ["result_rank", "click_order"]

LOG_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("log_date", T.DateType()),
    T.StructField("visit_time", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("result_rank", T.IntegerType()),
    T.StructField("click_order", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LOG_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("cell_ts", T.TimestampNTZType()),
])

LOG_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("request", T.StringType()),
])

RUN_LOG_LINES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

IMPRESSIONS = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("shown_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("result_rank", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("clicked", T.BooleanType()),
])

CACHED_RESULTS = T.StructType([
    T.StructField("request", T.StringType()),
    T.StructField("matches", T.LongType()),
    T.StructField("records", T.ArrayType(T.StringType())),
    T.StructField("saved_at", T.TimestampNTZType()),
])

SITE_SUFFIXES = T.StructType([
    T.StructField("suffix", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("in_default", T.BooleanType()),
])

TABLES = {
    "log_lines": LOG_LINES,
    "click_log": CLICK_LOG,
    "log_cells": LOG_CELLS,
    "log_documents": LOG_DOCUMENTS,
    "search_requests": SEARCH_REQUESTS,
    "run_log_lines": RUN_LOG_LINES,
    "cached_results": CACHED_RESULTS,
    "impressions": IMPRESSIONS,
    "site_suffixes": SITE_SUFFIXES,
}

# Columns of a stored click row, in table order.
STORED_COLUMNS = [f.name for f in CLICK_LOG.fields]
# Columns of a search hit: the row key and the six fields.
HIT_COLUMNS = ["record_id"] + CLICK_FIELDS
