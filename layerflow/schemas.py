"""Declared schemas.  Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The directory record as stored in the keyed (silver) table, in column order.
RECORD_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
]
INT_RECORD_COLUMNS = ("country", "state")

RECORD_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in INT_RECORD_COLUMNS else T.StringType())
    for c in RECORD_COLUMNS
])

# The same record with every column as text (country and state conformed to strings).
TEXT_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])

STRING_RECORD_COLUMNS = [c for c in RECORD_COLUMNS if c not in INT_RECORD_COLUMNS]

GOLD_SCHEMA = T.StructType([
    T.StructField("brewery_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("quantity_of_breweries", T.LongType()),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("search_datetime", T.TimestampNTZType()),
    T.StructField("load_status", T.StringType()),
])

# Inputs: the replayed REST traffic, the raw zone, run history and the file listing.
LIST_PAGES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DETAIL_FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("requested_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

JOB_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("result", T.StringType()),
    T.StructField("root_path", T.StringType()),
    T.StructField("cores", T.StringType()),
])

TABLE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("table_path", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("superseded_at", T.TimestampType()),
])

INPUT_SCHEMAS = {
    "list_pages": LIST_PAGES_SCHEMA,
    "detail_fetches": DETAIL_FETCHES_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "directory_state": RECORD_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "table_files": TABLE_FILES_SCHEMA,
}
