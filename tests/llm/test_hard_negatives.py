import math
import random

from pyspark.sql import functions as F

from layerflow.llm import hard_negatives as module
from layerflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, angle string"


def plain(rows, is_anchor):
    """All scores of each anchor, sorted."""
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in sorted(rows, key=repr, reverse=True)
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (vector, label) in rows.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in rows.items() if i != anchor)
        for score, positive in [x for x in ranked if rows[x[1]][1] == label][:5]:
            others = [x for x in ranked if rows[x[1]][1] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            out += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i) in enumerate(others)]
    return sorted(out)


def vectors(n, width, spread):
    """Invented vectors around a few centres; a third of them are the same one."""
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, [c + rnd.gauss(0, spread) for c in rnd.choice(centres)], rnd.randrange(3), "x") for i in range(n)]
    return [(i, centres[0] if i % 3 == 0 else v, label, x) for i, v, label, x in rows]


def test_result_is_that_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(module, "WINDOW_ROWS", 16)  # so that whole windows can be left out
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 7)
    for spread in (0.05, 1.0):
        rows = [(i, [round(x * 16) / 16 for x in v], label, x) for i, v, label, x in vectors(300, 6, spread)]
        found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
        want = plain(rows, lambda i: i % 10 == 0)
        assert want and sorted(map(tuple, found.collect())) == want


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1, None), (1, [1.0, 0.25], 1, "x"), (2, [0.9, 0.4], 2, "x"), (2, [0.9, 0.4], 2, "x"),
            (3, [1.0], 2, "x"), (4, [nan, 1.0], 1, "x"), (5, [inf, 1.0], 2, "x"), (6, [None, 1.0], 2, "x"), (7, None, 2, "x"),
            (8, [1.0, 0.5], None, "x"), (None, [1.0, 0.5], 2, "x"), (9, [], 2, "x"), (10, [0.0, 0.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert [r[:4] for r in found] == [(0, 1, 1, 2), (0, 1, 2, 3), (0, 10, 1, 9), (10, 0, 1, 2), (10, 0, 2, 3), (10, 0, 3, 9),
                                      (10, 1, 1, 2), (10, 1, 2, 3), (10, 1, 3, 9)]
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
