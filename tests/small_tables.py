"""Builders of small input folders, invented for the tests."""

import json
from datetime import datetime, timedelta, timezone

from layerflow.schemas import INPUT_SCHEMAS

T0 = datetime(2026, 9, 30, 12, tzinfo=timezone.utc)


def body(*objects):
    return json.dumps(list(objects))


def listing(run, dataset, *pages):
    """One answer per page, from the first page on; text is an answer of its own, with an error status."""
    return [(run * 100 + n, run, "e", dataset, n + 1, 200, T0 + timedelta(seconds=n), 500 if page == "error" else 200, page)
            for n, page in enumerate(pages)]


def fetch(n, run, dataset, requested, answer, status=200):
    return n, run, "e", dataset, requested, 1, T0 + timedelta(minutes=n), status, 5, answer


def raw(dataset, day, name, value, landed=None):
    path = f"bronze-layer/e/raw-data/{dataset}/year=2026/month=9/day={day}/{name}.json"
    return path, "e", dataset, 2026, 9, day, landed or T0.replace(day=day), value


def run(ident, dataset, hour=0):
    return ident, "e", dataset, "bronze", 1, T0 + timedelta(hours=hour), None, None, None, None


def stored(ident, **values):
    return tuple({"id": ident, **values}.get(c) for c in INPUT_SCHEMAS["directory_state"].fieldNames())


def write(spark, folder, **tables):
    """A folder with the given tables; returns its path."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
