import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from layerflow.sources.tables import SchemaMismatch, TableMissing, VersionedTable, conform

from conftest import normalize


def _table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="lf-table-") + "/t")


def test_missing_table(spark):
    t = _table(spark)
    assert not t.exists()
    with pytest.raises(TableMissing):
        t.read()


def test_schema_modes(spark):
    t = _table(spark)
    t.create(spark.createDataFrame([("a", "x", "c1")], "id string, name string, city string"))
    extra = spark.createDataFrame([("b", "y", "cat")], "id string, name string, category string")
    with pytest.raises(SchemaMismatch):
        t.write(extra, schema_mode="keep")
    t.write(extra, schema_mode="merge")
    merged = t.read()
    assert merged.columns == ["id", "name", "city", "category"]
    assert normalize(merged.collect()) == [("b", "y", None, "cat")]
    t.write(extra, schema_mode="replace")
    assert t.read().columns == ["id", "name", "category"]


def test_incompatible_type_fails_and_keeps_old_rows(spark):
    t = _table(spark)
    t.create(spark.createDataFrame([("a", 1)], "id string, n int"))
    bad = spark.createDataFrame([("b", [1, 2])], "id string, n array<int>")
    for mode in ("keep", "merge"):
        with pytest.raises(SchemaMismatch):
            t.write(bad, schema_mode=mode)
    assert normalize(t.read().collect()) == [("a", 1)]


def test_failed_write_is_invisible(spark):
    t = _table(spark)
    t.create(spark.createDataFrame([("a", 1)], "id string, n int"))
    boom = spark.createDataFrame([("b", 0)], "id string, n int").select("id", (F.lit(1) / F.col("n")).cast("int").alias("n"))
    with pytest.raises(Exception):
        t.write(boom)
    assert normalize(t.read().collect()) == [("a", 1)]


def test_conform_matches_names_case_insensitively(spark):
    df = spark.createDataFrame([("x", 7)], "ID string, Country int")
    out = conform(df, __import__("pyspark.sql.types", fromlist=["StructType"]).StructType.fromJson(
        {"type": "struct", "fields": [{"name": "id", "type": "string", "nullable": True, "metadata": {}},
                                      {"name": "country", "type": "long", "nullable": True, "metadata": {}},
                                      {"name": "city", "type": "string", "nullable": True, "metadata": {}}]}))
    assert out.columns == ["id", "country", "city"] and tuple(out.first()) == ("x", 7, None)


def test_compact_keeps_rows(spark):
    t = _table(spark)
    rows = spark.range(0, 500).select(F.col("id").cast("string").alias("id"), (F.col("id") % 7).alias("g"))
    t.create(rows.repartition(20))
    before = normalize(t.read().collect())
    assert t.file_stats()[0] == 20
    assert t.compact() is not None
    assert t.file_stats()[0] == 1
    assert normalize(t.read().collect()) == before
    assert t.compact() is None


def test_sweep_removes_only_expired_superseded_versions(spark):
    t = _table(spark)
    for i in range(3):
        t.write(spark.createDataFrame([(str(i),)], "id string"), schema_mode="replace")
    now = datetime.now(tz=timezone.utc)
    assert t.sweep(168, now) == []
    removed = t.sweep(168, now + timedelta(hours=200))
    assert removed == [1, 2]
    assert normalize(t.read().collect()) == [("2",)]
