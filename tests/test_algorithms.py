"""Queries without reference SQL, checked against brute force or an exact replay."""

import math

from pyspark.sql import functions as F

from layerflow.operators.components import connected_components
from layerflow.operators.merge import upsert_by_key
from layerflow.operators.nearest import nearest_neighbours
from layerflow.plans import gold, quality, silver
from layerflow.schemas import RECORD_COLUMNS
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import latest_records, scan_raw

from conftest import normalize, rows_of

R = 6371.0088


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_matches_brute_force(spark, sf):
    pts = quality.usable_positions(spark, sf).collect()
    # Odd rows made up for the test: two records at one position and one far away.
    extra = [("zz-dup-1", 40.0, -90.0), ("zz-dup-0", 40.0, -90.0), ("zz-far", -60.0, 120.0)]
    rows = [(r.id, r.lat, r.lon) for r in pts] + extra
    got = {r.id: (r.nearest_id, r.distance_km)
           for r in nearest_neighbours(spark.createDataFrame(rows, "id string, lat double, lon double")).collect()}
    assert len(got) == len(rows)
    for pid, lat, lon in rows:
        best = min((_haversine((lat, lon), (b[1], b[2])), b[0]) for b in rows if b[0] != pid)
        nid, d = got[pid]
        assert abs(d - best[0]) < 1e-9 and (nid == best[1] or abs(_haversine((lat, lon), dict(
            (b[0], (b[1], b[2])) for b in rows)[nid]) - best[0]) < 1e-9)
    assert got["zz-dup-1"] == ("zz-dup-0", 0.0) and got["zz-dup-0"] == ("zz-dup-1", 0.0)


def test_components_match_union_find(spark):
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("f", "k4"),
             ("g", "k5"), ("a", "k6")]
    got = {r.id: r.label for r in connected_components(spark.createDataFrame(edges, "id string, key string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e", "g": "g"}


def test_a_long_chain_is_one_component(spark):
    edges = [(f"r{i:04d}", f"k{k}") for i in range(300) for k in (i, i + 1)]
    rows = connected_components(spark.createDataFrame(edges, "id string, key string").repartition(4)).collect()
    assert len(rows) == 300 and {r.label for r in rows} == {"r0000"}


def test_duplicate_clusters_match_brute_force(spark, odd):
    recs = silver.rebuild_from_history(spark, odd)
    keys = quality.match_keys(recs).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_key = {}
    for r in keys:
        by_key.setdefault(r.key, []).append(r.id)
    for ids in by_key.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in {r.id for r in keys}:
        groups.setdefault(find(i), []).append(i)
    expected = sorted((i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g)
    got = sorted(tuple(r) for r in quality.duplicate_record_clusters(spark, odd).collect())
    assert got == expected


def test_backfill_equals_day_by_day_replay(spark, sf):
    raw = read_input(spark, sf, "raw_lines")
    state = read_input(spark, sf, "directory_state")
    direct = rows_of(gold.backfill_summaries(state, raw))
    dates = sorted({r[0] for r in direct})
    for d in [dates[0], dates[len(dates) // 2], dates[-1]]:
        source = latest_records(scan_raw(raw, to_date=d)).select(*RECORD_COLUMNS)
        replay = gold.summary(upsert_by_key(state, source, ["id"]))
        expected = normalize((d, *r) for r in replay.collect())
        assert [r for r in direct if r[0] == d] == expected


def test_approx_distinct_within_error(spark, sf):
    exact = {tuple(r[:3]): r[3] for r in gold.summarize(spark, sf).collect()}
    approx = {tuple(r[:3]): r[3] for r in gold.summarize_approx(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.05 * v)


def test_group_with_only_null_ids_counts_zero(spark):
    df = spark.createDataFrame([("x", None), (None, "a"), (None, "a")], "brewery_type string, id string")
    df = df.withColumn("city", F.lit(None).cast("string")).withColumn("state_province", F.lit(None).cast("string"))
    got = normalize(gold.summary(df).collect())
    assert got == normalize([("x", None, None, 0), (None, None, None, 1)])


def test_classifier_is_deterministic_and_reports(spark, sf, tmp_path):
    a = rows_of(quality.type_classifier(spark, sf, str(tmp_path / "m1")))
    b = rows_of(quality.type_classifier(spark, sf, str(tmp_path / "m2")))
    assert a == b and len(a) > 0
    report = quality.classifier_report(spark, sf).collect()
    assert len(report) == 1 and report[0].n_eval == len(a)
    assert report[0].accuracy == sum(actual == predicted for _, actual, predicted in a) / len(a)
