from collections import defaultdict

import pytest
from odd_rows import odd_documents
from pyspark.sql import functions as F

from layerflow.llm.mixing import mix, plan_mix, training_position


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share, cap and reshare the excess until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, full = dict.fromkeys(order, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-9:
        open_ones = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_ones)
        for s in open_ones:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in open_ones:
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_and_totals(spark):
    sources = {"a": 400, "b": 300, "é": 5, "z": 900, None: 12, "B": 40}
    rows = [(i, s, " ".join(["word"] * (1 + i * 7 % 30))) for s, n in sources.items() for i in range(n)]
    docs = spark.createDataFrame([(k, s, t) for k, (_, s, t) in enumerate(rows)], "doc_id long, source string, text string")
    plan = plan_mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert r.copies == len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions)
    want = plain_targets(sizes)
    for r in plan:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for source, total in want.items():
        assert abs(taken[source] - total) <= 16
    assert sorted((r.doc_id, r.copies) for r in plan_mix(docs).collect()) == sorted((r.doc_id, r.copies) for r in plan)


def test_position_inverts_the_integrated_curve(spark):
    curve = ((0.0, 0.4), (0.7, 1.0), (1.0, 2.0))
    area = 0.49 + 0.45
    got = spark.range(0, 101).select(training_position(F.col("id") / 100, curve).alias("t")).collect()
    for k, r in enumerate(got):
        t = r.t
        used = 0.4 * t + (0.6 / 0.7) * t * t / 2 if t <= 0.7 else 0.49 + (t - 0.7) + (1 / 0.3) * (t - 0.7) ** 2 / 2
        assert used / area == pytest.approx(k / 100, abs=1e-9)


def test_odd_rows(spark, odd_documents):
    mixed = mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in odd_documents.collect()}
    assert mix(odd_documents.limit(0)).count() == 0
