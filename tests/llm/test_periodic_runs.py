from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents

from layerflow.llm.periodic_runs import periodic_runs, _codes, _search


def all_runs(words):
    """Every run by comparing the words with themselves at each distance: start, length, period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(24, 3 * period):
                found.append((start, stop + period - start, period))
            start = stop + 1
    return sorted((s, n, p) for s, n, p in found
                  if not any(q < p and t <= s and t + m >= s + n for t, m, q in found))


@st.composite
def repetitive(draw):
    """Invented words of which some stretches repeat."""
    words = draw(st.lists(st.sampled_from("abc" if draw(st.booleans()) else "abcdefghijklmnopqrstuvwxyz"), max_size=200))
    for _ in range(draw(st.integers(0, 3))):
        if words:
            period, start = draw(st.integers(1, 50)), draw(st.integers(0, len(words) - 1))
            for i in range(start + period, min(len(words), start + draw(st.integers(0, 200)))):
                words[i] = words[i - period]
    return words


@settings(max_examples=200, deadline=None)
@given(st.lists(repetitive(), min_size=1, max_size=6))
def test_runs_are_those_of_a_plain_search(texts):
    found = _search([_codes([w.encode() for w in words]) for words in texts])
    assert [sorted((s, e - s, p) for p, s, e in runs.tolist()) for runs in found] == [all_runs(w) for w in texts]


def expected(text):
    words = (text or "").split()
    runs = all_runs(words)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest())


@pytest.mark.parametrize("tile_words", [64, 256, 4096])
def test_tiles_of_any_length_give_the_same_runs(spark, tile_words):
    texts = ["one two three " * 100, "word " * 700, " ".join(f"w{i % 130}" for i in range(900)) + " end",
             " ".join(f"w{i % 7 if 200 < i < 600 else i}" for i in range(800)), "a b " * 11 + "c", "x\ty\nz " * 9, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: r[1:] for r in map(tuple, periodic_runs(docs, tile_words).collect())} == {
        i: expected(t) for i, t in enumerate(texts)}


def test_odd_rows(spark, odd_documents):
    rows = periodic_runs(odd_documents).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.period) for r in rows) == [
        (0, 0, None), (1, 0, None), (1, 0, None), (2, 0, None), (3, 0, None), (4, 0, None), (5, 1, 5000), (6, 0, None)]
    assert periodic_runs(odd_documents.limit(0)).count() == 0
