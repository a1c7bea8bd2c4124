"""Record history on a few invented raw files, with the expected rows written by hand."""

import json
from datetime import date

import pytest

from layerflow.plans import history

from small_tables import raw, write


def record(day, ident, **values):
    return raw("c", day, ident, json.dumps({"id": ident, **values}))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("history") / "tables", raw_lines=[
        record(1, "a", name="A", city="X"), record(2, "a", name="A", city="Y"), record(5, "a", name="A2", city="X"),
        record(1, "b", name="B"), record(5, "b", name="B"),      # missing on the 2nd, then as before
        record(2, "c", name="C"), record(5, "c"),                # its name becomes null
        record(5, "d", name="D"), raw("c", 5, "broken", "{")])


def test_versions_are_runs_of_equal_content(spark, folder):
    rows = {(r.id, r.version_no, r.valid_from.day, r.valid_to and r.valid_to.day, r.days_seen, r.name, r.city)
            for r in history.record_versions(spark, folder).collect()}
    assert rows == {("a", 1, 1, 2, 1, "A", "X"), ("a", 2, 2, 5, 1, "A", "Y"), ("a", 3, 5, None, 1, "A2", "X"),
                    ("b", 1, 1, None, 2, "B", None), ("c", 1, 2, 5, 1, "C", None), ("c", 2, 5, None, 1, None, None),
                    ("d", 1, 5, None, 1, "D", None)}


def test_changes_since_the_previous_partition_date(spark, folder):
    rows = sorted(tuple(r) for r in history.daily_changes(spark, folder).select("snapshot_date", "id", "change").collect())
    second, fifth = date(2026, 9, 2), date(2026, 9, 5)
    assert rows == [(second, "a", "changed"), (second, "b", "removed"), (second, "c", "new"),
                    (fifth, "a", "changed"), (fifth, "b", "new"), (fifth, "c", "changed"), (fifth, "d", "new")]


def test_changes_per_field(spark, folder):
    rows = {r.field: (r.n_changes, r.n_ids) for r in history.field_changes(spark, folder).collect()}
    assert {f: n for f, n in rows.items() if n != (0, 0)} == {"city": (2, 1), "name": (2, 2)}
    assert list(rows) == history.VALUE_COLUMNS
