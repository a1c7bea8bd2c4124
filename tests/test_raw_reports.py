"""Reports on the raw zone and on stored files, with small invented tables and results worked out by hand."""

import uuid
from datetime import datetime, timedelta

import pytest

from layerflow.operators.merge import null_safe_match_counts, upsert_by_key
from layerflow.plans import raw_reports
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.session import shared_dir
from layerflow.sources.tables import expired_files

NOON = datetime(2026, 9, 2, 12)


def raw_line(name, day, value, hours=0, path_day=None):
    path = f"bronze-layer/api.example/raw-data/places/year=2026/month=9/day={path_day or day}/{name}.json"
    return {"file_path": path, "endpoint": "api.example", "context": "places", "year": 2026, "month": 9, "day": day,
            "landed_at": NOON + timedelta(hours=hours), "value": value}


@pytest.fixture(scope="module")
def raw_zone(spark):
    lines = [raw_line("a", 2, '{"id":"a","name":"old"}'), raw_line("a", 2, '{"id":"a","name":"new"}', hours=1),
             raw_line("b", 2, '{"id":"b", "longitude":-81.50}'), raw_line("c", 2, '{"id":"c"} {"id":"x"}'),
             raw_line("d", 2, '{"id":"d", bro'), raw_line("e", 2, '{"id":"d", bro'),
             # written on day 1, then again under day 3: day 1 keeps a write but no file
             raw_line("f", 1, '{"id":"f"}', path_day=1), raw_line("f", 3, '{"id":"f"}', hours=2, path_day=1)]
    schema = INPUT_SCHEMAS["raw_lines"]
    folder = f"{shared_dir(spark)}/raw-zone-test-{uuid.uuid4().hex}"
    rows = [tuple(line[c] for c in schema.fieldNames()) for line in lines]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/raw_lines.parquet")
    return folder


def test_every_partition_with_a_write_is_counted(spark, raw_zone):
    rows = raw_reports.daily_volume(spark, raw_zone).collect()
    assert {(r.day, r.writes, r.files, r.malformed_files, r.distinct_ids) for r in rows} == {
        (1, 1, 1, 0, 0), (2, 6, 5, 3, 2), (3, 1, 1, 0, 1)}


def test_compaction_keeps_each_files_text(spark, raw_zone):
    rows = raw_reports.compact_raw_zone(spark, raw_zone).collect()
    assert {(r.day, r.file_id, r.value) for r in rows} == {
        (2, "a", '{"id":"a","name":"new"}'), (2, "b", '{"id":"b", "longitude":-81.50}'), (2, "c", '{"id":"c"} {"id":"x"}'),
        (2, "d", '{"id":"d", bro'), (2, "e", '{"id":"d", bro'), (3, "f", '{"id":"f"}')}
    assert len(rows) == 6


def test_retention_reads_the_time_from_all_layers(spark):
    old, late = NOON - timedelta(hours=170), NOON
    files = spark.createDataFrame(
        [(1, "t", "silver", 1, True, old, old), (2, "t", "silver", 2, True, old, None),
         (3, "log", "bronze-log", 1, True, late, None), (4, "t", "silver", 1, False, late - timedelta(hours=167), None)],
        "file_id long, table_path string, layer string, version long, committed boolean, written_at timestamp, "
        "superseded_at timestamp")
    assert [r.file_id for r in expired_files(files).collect()] == [1]


def test_a_repeated_key_is_replaced_row_by_row(spark):
    target = spark.createDataFrame([("hot", 1)] * 500 + [("a", 2), (None, 3), ("kept", 4)], "id string, v int")
    source = spark.createDataFrame([("hot", 10), (None, 30), ("new", 50)], "id string, v int")
    rows = upsert_by_key(target, source, ["id"]).collect()
    assert sorted(((r.id, r.v) for r in rows), key=repr) == sorted(
        [("hot", 10)] * 500 + [("a", 2), (None, 30), ("kept", 4), ("new", 50)], key=repr)
    counts = {r.id: (r.target_rows, r.source_rows, r.pairs) for r in null_safe_match_counts(target, source, "id").collect()}
    assert counts == {"hot": (500, 1, 500), None: (1, 1, 1)}
