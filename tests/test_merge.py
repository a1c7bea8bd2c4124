import pytest

from layerflow.operators.dedup import latest_per_key
from layerflow.operators.merge import MergeError, upsert_all_columns, upsert_by_key

from conftest import normalize


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", None), (None, 4), ("c", 5)], "k string, v int")
    got = normalize(upsert_by_key(target, source, ["k"]).collect())
    assert got == normalize([("a", 1), ("b", None), (None, 4), ("c", 5)])


def test_upsert_updates_every_matching_target_row(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    source = spark.createDataFrame([("a", 9)], "k string, v int")
    assert normalize(upsert_by_key(target, source, ["k"]).collect()) == [("a", 9), ("a", 9)]


def test_upsert_rejects_bad_keys_and_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    dup = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(MergeError):
        upsert_by_key(target, dup, ["k"])
    with pytest.raises(MergeError):
        upsert_by_key(target, target, ["nope"])
    with pytest.raises(MergeError):
        upsert_by_key(target, target, [])
    with pytest.raises(MergeError):
        upsert_by_key(target, target, "k")


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 7), ("c", 5)], "k string, v int")
    once = upsert_by_key(target, source, ["k"])
    twice = upsert_by_key(once, source, ["k"])
    assert normalize(once.collect()) == normalize(twice.collect())


def test_merge_on_all_columns_inserts_changed_rows_beside_old(spark):
    target = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("b", None)], "k string, v int")
    got = normalize(upsert_all_columns(target, source).collect())
    assert got == normalize([("a", 1), ("a", 2), ("b", None)])


def test_latest_per_key_ignores_input_order(spark):
    rows = [("p", 1, "x"), ("p", 3, "a"), ("p", 3, "b"), ("q", None, "z"), ("q", 2, "y"), ("p", 3, "b")]
    forward = spark.createDataFrame(rows, "k string, t int, v string")
    backward = spark.createDataFrame(list(reversed(rows)), "k string, t int, v string").repartition(3)
    a = normalize(latest_per_key(forward, ["k"], ["t", "v"]).collect())
    b = normalize(latest_per_key(backward, ["k"], ["t", "v"]).collect())
    assert a == b == normalize([("p", 3, "b"), ("q", 2, "y")])
    with pytest.raises(ValueError):
        latest_per_key(forward, ["k"], [])
