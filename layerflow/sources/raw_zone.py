"""The raw zone: one JSON object per record file, partitioned by local run date.

A file may be written several times (same-day reruns, late re-landings); the
file as it stands is its latest write.  Parsing uses the declared record schema
and never infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions.clock import partition_date
from layerflow.functions.json_text import parse_object, read_records
from layerflow.operators.dedup import latest_per_key
from layerflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA

WRITE_ORDER = ["landed_at", "value"]
RECORD_ORDER = ["year", "month", "day", "landed_at", "value"]


def _on_or_after(d) -> "F.Column":
    y, m, dd = F.col("year"), F.col("month"), F.col("day")
    return (y > d.year) | ((y == d.year) & ((m > d.month) | ((m == d.month) & (dd >= d.day))))


def _on_or_before(d) -> "F.Column":
    y, m, dd = F.col("year"), F.col("month"), F.col("day")
    return (y < d.year) | ((y == d.year) & ((m < d.month) | ((m == d.month) & (dd <= d.day))))


def restrict_dates(raw: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Keep partitions dated within [from_date, to_date] (``datetime.date`` or ISO text).

    The bounds are plain comparisons on the year, month and day columns, so
    Parquet can skip row groups (and a partitioned layout whole folders).
    """
    from datetime import date
    if from_date is not None:
        d = from_date if isinstance(from_date, date) else date.fromisoformat(str(from_date))
        raw = raw.filter(_on_or_after(d))
    if to_date is not None:
        d = to_date if isinstance(to_date, date) else date.fromisoformat(str(to_date))
        raw = raw.filter(_on_or_before(d))
    return raw


def effective_files(raw_lines: DataFrame) -> DataFrame:
    """One row per file_path: its latest write (greatest landed_at, then greatest value)."""
    return latest_per_key(raw_lines, ["file_path"], WRITE_ORDER)


def file_id(path_col="file_path"):
    """The record file name without its '.json' ending."""
    return F.regexp_replace(F.regexp_extract(F.col(path_col), "([^/]*)\\z", 1), "\\.json\\z", "")


def parse_files(files: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse each file's value under the 16 stored columns or some of them, keeping the file's own columns.

    A value that is not one complete JSON object gives null in all these columns.
    """
    own = ["file_path", "year", "month", "day", "landed_at", "value"]
    own += [c for c in ("endpoint", "context") if c in files.columns]
    return read_records(files, "value", schema, own, whether="is_object")


def scan_raw(raw_lines: DataFrame, from_date=None, to_date=None, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """The raw zone as its files stand, parsed: one row per file_path."""
    return parse_files(effective_files(restrict_dates(raw_lines, from_date, to_date)), schema)


def latest_records(parsed: DataFrame) -> DataFrame:
    """One row per non-null parsed id: latest partition date, then landed_at, then value."""
    keyed = parsed.filter(F.col("id").isNotNull()).select(*RECORD_COLUMNS, *RECORD_ORDER)
    return latest_per_key(keyed, ["id"], RECORD_ORDER)


def latest_raw_files(raw_lines: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """``id`` and the order columns of each id's latest file; only the id is parsed, and only the text travels."""
    files = effective_files(restrict_dates(raw_lines, from_date, to_date))
    ident = parse_object(F.col("value"), StructType([RECORD_SCHEMA["id"]]))["id"]
    keyed = files.select(ident.alias("id"), *RECORD_ORDER).filter(F.col("id").isNotNull())
    return latest_per_key(keyed, ["id"], RECORD_ORDER)


def latest_raw_records(raw_lines: DataFrame, from_date=None, to_date=None,
                       schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """``latest_records(scan_raw(...))`` for whole histories, without the order columns."""
    return read_records(latest_raw_files(raw_lines, from_date, to_date), "value", schema, [])


def null_key_count(parsed: DataFrame) -> DataFrame:
    """One-row report of the files set aside because their parsed id is null."""
    return parsed.agg(F.count_if(F.col("id").isNull()).alias("null_key_rows"))


def snapshot_dates(parsed: DataFrame) -> DataFrame:
    """Each parsed file with its partition date."""
    return parsed.withColumn("snapshot_date", partition_date())
