"""A stopped run is continued by a later one, and a silver run is audited; all rows are invented."""

import json
import uuid
from datetime import datetime

from layerflow.plans import silver
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.session import shared_dir

START = datetime(2026, 9, 30, 5)


def store(spark, **tables):
    folder = f"{shared_dir(spark)}/restart-test-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        schema = INPUT_SCHEMAS[name]
        data = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_silver_run_is_audited(spark, tmp_path):
    def line(name, text):
        return {"file_path": f"bronze-layer/x/{name}.json", "endpoint": "x", "context": "y", "year": 2026, "month": 9,
                "day": 1, "landed_at": START, "value": text}

    folder = store(
        spark, directory_state=[{"id": "a", "name": "same"}, {"id": "a", "name": "other"}, {"id": "k"}, {}],
        raw_lines=[line("a", '{"id":"a","name":"same"}'), line("n", '{"id":"n"}'), line("bad", '{"id":"q"'), line("e", "{}")])
    audit = f"file:{tmp_path}/audit"
    want = (2, 1, 1, 2, 2)
    assert tuple(silver.curate_report(spark, folder, audit).first()) == want
    assert silver.curate(spark, folder).count() == want[0] + want[2] + want[3]
    silver.curate_report(spark, folder, audit)
    assert [tuple(r) for r in spark.read.parquet(audit).collect()] == [want, want]
