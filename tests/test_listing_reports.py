"""Load log and listing reports on a few invented runs, with the expected rows written by hand."""

import json
from itertools import permutations

import pytest

from layerflow.plans import bronze, raw_reports, silver
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.sources.tables import VersionedTable

from small_tables import body, fetch, listing, raw, run, stored, write


def ids(*names):
    return body(*({"id": n} for n in names))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run 1 is older than run 2; the listing of run 3 has no end."""
    return write(
        spark, tmp_path_factory.mktemp("runs") / "tables",
        list_pages=[*listing(1, "c", ids("a", "b"), ids("b", "x"), "[]", ids("z")), *listing(2, "c", ids("a", "d"), "[]"),
                    *listing(3, "c", ids("e"), "error")],
        job_runs=[run(1, "c"), run(2, "c", hour=1), run(3, "c", hour=2)],
        detail_fetches=[fetch(1, 1, "c", "a", '{"id":"a","v":1}'), fetch(2, 1, "c", "b", '{"id":"b"}'),
                        fetch(3, 2, "c", "a", "oops", 500), fetch(4, 2, "c", "d", '{"id": "d", "name": "Ä", "n": null}'),
                        fetch(5, 2, "c", "b", '{"id":"b","v":2}')],
        raw_lines=[raw("c", 30, "b", '{"id":"b","v":0}'), raw("c", 30, "k", '{"id":"k","name":"kept"}'),
                   raw("c", 29, "o", '{"id":"o","name":"older"}')],
        directory_state=[stored("a", name="old"), stored("k", name="stale"), stored("k", name="stale too"), stored(None, name="none")])


def test_load_log_keeps_the_latest_run_of_each_id(spark, folder):
    rows = {(r.id, r.run_id, r.page, r.load_status) for r in bronze.cumulative_load_log(spark, folder).collect()}
    assert rows == {("a", 2, 1, "Not Loaded"), ("b", 1, 1, "Loaded"), ("x", 1, 2, "Not Loaded"), ("d", 2, 1, "Loaded")}


def test_runs_merge_into_the_stored_log_in_any_order(spark, folder, tmp_path):
    pages, fetches, runs = bronze._inputs(spark, folder, "list_pages", "detail_fetches", "job_runs")
    log, results = bronze.load_log(pages, fetches, runs), []
    for order in permutations((1, 2)):
        table = VersionedTable(spark, f"{tmp_path}/log{order[0]}")
        for number in (*order, order[0]):  # the first one is merged again
            bronze.merge_into_stored_log(log.filter(log.run_id == number), runs.filter(runs.run_id == number), table)
        results.append({(r.id, r.run_id, r.load_status) for r in table.read().collect()})
    assert results[0] == results[1] == {("a", 2, "Not Loaded"), ("b", 1, "Loaded"), ("x", 1, "Not Loaded"), ("d", 2, "Loaded")}


def test_listing_reports(spark, folder):
    by_page = {tuple(r) for r in bronze.load_status_by_page(spark, folder).collect()}
    assert by_page == {(1, 1, 2, 2, 0), (1, 2, 1, 0, 1), (2, 1, 2, 1, 1)}
    assert [tuple(r) for r in bronze.repeated_listings(spark, folder).collect()] == [(1, "b", 2, 1, 2)]
    assert {tuple(r) for r in bronze.unseen_listed_ids(spark, folder).collect()} == {
        ("e", "c", "b", 1, 1), ("e", "c", "x", 2, 1), ("e", "c", "d", 1, 1)}
    health = {tuple(r) for r in bronze.listing_health(spark, folder).collect()}
    assert health == {(1, 4, 0, 0, 3, 1, None, True), (2, 2, 0, 0, 2, 0, None, True), (3, 2, 1, 0, None, 0, None, False)}


def test_landed_objects_join_those_of_the_day(spark, folder):
    rows = {(r.year, r.month, r.day, r.id): json.loads(r.value) for r in raw_reports.land_objects(spark, folder).collect()}
    assert rows == {(2026, 9, 30, "a"): {"id": "a", "v": 1}, (2026, 9, 30, "b"): {"id": "b", "v": 2},
                    (2026, 9, 30, "d"): {"id": "d", "name": "Ä", "n": None}, (2026, 9, 30, "k"): {"id": "k", "name": "kept"}}


def test_incremental_run_reads_the_latest_day_only(spark, folder):
    result = silver.incremental_curate(spark, folder)
    assert result.columns == INPUT_SCHEMAS["directory_state"].fieldNames()
    # every row of an id is replaced whole; the older day's record stays out
    assert sorted(((r.id, r.name) for r in result.collect()), key=repr) == sorted(
        [("a", "old"), ("b", None), ("k", "kept"), ("k", "kept"), (None, "none")], key=repr)
