"""Record files come back from JSON Lines exactly as they were, and only those whose line is there."""

from datetime import datetime, timezone

from layerflow.plans.raw_reports import compact_raw_zone, landing_status
from layerflow.schemas import RAW_LINES_SCHEMA

T0 = datetime(2026, 9, 30, 4, tzinfo=timezone.utc)
FILES = "endpoint string, context string, year int, month int, day int, file_id string, landed_at timestamp, value string"


def files(spark, *rows, day=30):
    return spark.createDataFrame([("api.example", "breweries", 2026, 9, day, i, T0, v) for i, v in rows], FILES)


def test_texts_with_line_breaks_survive_compaction(spark, tmp_path):
    texts = ['{"id":"a"}', '{\n  "id": "b",\r\n  "name": "x"\n}', '{"id": "c",\n"na', "", '{"id":"a"}']
    rows = [(f"bronze-layer/api.example/raw-data/breweries/year=2026/month=9/day=30/{i}.json", "api.example", "breweries",
             2026, 9, 30, T0, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, RAW_LINES_SCHEMA).write.parquet(str(tmp_path / "raw_lines.parquet"))
    found = compact_raw_zone(spark, str(tmp_path)).collect()
    assert sorted((r.file_id, r.value) for r in found) == [(str(i), t) for i, t in enumerate(texts)]


def test_landing_status_names_the_run_whose_object_stands(spark, tmp_path):
    def sent(run, ident, page, fetch, value, day=30):
        return "api.example", "breweries", run, ident, page, T0, fetch, value, day and 2026, day and 9, day
    rows = [sent(1, "a", 2, 1, '{"id":"a"}'), sent(1, "a", 1, 2, '{"id":"a","x":\n1}'), sent(2, "a", 5, 3, '{"id":"a","x":2}'),
            sent(1, "b", 1, 4, '{"id":"b"}'), sent(3, "b", 1, 5, '{"id":"b"}', None)]
    table = spark.createDataFrame(rows, "endpoint string, context string, run_id long, id string, page long, requested_at timestamp, "
                                        "fetch_id long, value string, year int, month int, day int")
    got = landing_status(table, str(tmp_path / "zone")).drop("endpoint", "context").collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1, 2, "Loaded", 2), (1, "b", 1, 1, "Loaded", 1), (2, "a", 5, 1, "Loaded", 2),
                                       (3, "b", 1, 1, "Not Loaded", None)]
