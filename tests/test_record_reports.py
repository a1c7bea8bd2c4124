"""Reports on raw files, stored rows and coordinates over a few invented records, with the expected rows written by hand."""

import json
import re
from datetime import date, timedelta

import pytest

from layerflow.plans import gold, history, quality, raw_reports, silver

from small_tables import T0, body, fetch, listing, raw, run, stored, write


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def place(day, ident, **values):
        return raw("c", day, ident, json.dumps({"id": ident, **values}))

    latencies = [(*fetch(n, 1, "c", "a", None)[:8], n, None) for n in range(1, 101)]
    return write(
        spark, tmp_path_factory.mktemp("records") / "tables",
        raw_lines=[place(29, "a", brewery_type="micro", city="X", latitude="-80.5", longitude="10.9"),
                   place(30, "a", brewery_type="micro", city="Y", latitude="-80.5", longitude="10.9"),
                   place(30, "b", brewery_type="micro", city="Y", latitude="-80.1", longitude="10.0", country=5, extra=[1]),
                   place(30, "c", city=7, country="text", state=1.5, latitude="95", longitude="1"),
                   raw("c", 30, "cut", '{"id":"cut"'), raw("c", 30, "nameless", '{"id":"","name":null}'),
                   raw("c", 30, "mended", "{", landed=T0 - timedelta(hours=1)), raw("c", 30, "mended", '{"id":"m"}')],
        directory_state=[stored("a", brewery_type="micro", city="X", latitude="-80.5", longitude="10.9"),
                         stored("m"), stored("gone", name="G"), stored(None)],
        list_pages=[*listing(1, "c", body({"id": "m"}), "[]")], job_runs=[run(1, "c")], detail_fetches=latencies)


def test_files_set_aside(spark, folder):
    rows = {(r.file_path.rsplit("/", 1)[1], r.reason, r.value_chars) for r in raw_reports.malformed_quarantine(spark, folder).collect()}
    assert rows == {("cut.json", "malformed", 11), ("nameless.json", "no_id", 21)}


def test_fields_and_their_types(spark, folder):
    found = {(r.day, r.field): (r.n_files, r.n_null, r.n_text, r.n_number, r.in_schema)
             for r in raw_reports.field_inventory(spark, folder).collect()}
    assert found[30, "id"] == (5, 0, 5, 0, True) and found[30, "name"] == (1, 1, 0, 0, True)
    assert found[30, "extra"] == (1, 0, 0, 0, False) and found[30, "city"] == (3, 0, 2, 1, True)
    types = {(r.field, r.json_type): (r.n_files, r.outcome) for r in raw_reports.type_conflicts(spark, folder).collect()}
    assert types["city", "integer"] == (1, "converted") and types["city", "string"] == (3, "kept")
    assert types["country", "string"] == (1, "lost") and types["country", "integer"] == (1, "kept")
    assert types["state", "number"] == (1, "lost") and ("extra", "array") not in types


def test_stored_rows_against_raw_records(spark, folder):
    assert [tuple(r) for r in silver.raw_drift(spark, folder).collect()] == [("a", ["city"])]
    assert {tuple(r) for r in history.last_seen(spark, folder).collect()} == {
        ("a", date(2026, 9, 30), False), ("m", date(2026, 9, 30), True), ("gone", None, False)}


def test_summary_against_the_day_before(spark, folder):
    rows = {tuple(r) for r in gold.day_over_day(spark, folder).collect()}
    assert rows == {("micro", "X", None, 1, 0, -1), ("micro", "Y", None, 0, 2, 2), (None, "7", None, 0, 1, 1),
                    (None, None, None, 0, 2, 2)}  # only a null id is no record: the empty one counts beside "m"


def test_cells_hold_usable_coordinates(spark, folder):
    assert [tuple(r) for r in quality.geo_grid_density(spark, folder).collect()] == [(-81, 10, 2)]


@pytest.mark.parametrize("report", [raw_reports.field_inventory, raw_reports.type_conflicts])
def test_members_are_counted_without_keeping_their_files(spark, folder, report, capsys):
    """Groups hold counts alone: memory for the paths of all files would grow with the raw zone."""
    report(spark, folder).explain()
    assert not re.search(r"keys=\[[^]]*field#[^]]*file_path#", capsys.readouterr().out)


@pytest.fixture(scope="module")
def typed_names(spark, tmp_path_factory):
    """Invented records: a and b train, c and d are evaluated."""
    names = {"a": ("Old Mill", "micro"), "b": ("Big Hall", "large"), "c": ("New Mill", "micro"), "d": ("Hall", "micro")}
    return write(spark, tmp_path_factory.mktemp("types") / "tables", raw_lines=[
        raw("c", 30, i, json.dumps({"id": i, "name": name, "brewery_type": kind})) for i, (name, kind) in names.items()])


def test_types_are_predicted_without_reading_the_raw_zone_again(spark, typed_names):
    found = quality.type_classifier(spark, typed_names)
    assert {tuple(r) for r in found.collect()} == {("c", "micro", "micro"), ("d", "micro", "large")}
    assert not any("raw_lines" in f for f in found.inputFiles())


def test_the_classifiers_report_reads_the_raw_zone_once(spark, typed_names, monkeypatch):
    rebuild, calls = quality.rebuild_from_history, []
    monkeypatch.setattr(quality, "rebuild_from_history", lambda *a: calls.append(a) or rebuild(*a))
    assert [tuple(r) for r in quality.classifier_report(spark, typed_names).collect()] == [(2, 2, "large", 0.0, 0.5, None)]
    assert len(calls) == 1
