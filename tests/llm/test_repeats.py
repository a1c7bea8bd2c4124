import random

from odd_rows import odd_documents

from layerflow.llm.repeats import LENGTH, remove_repeats


def plain_removal(docs):
    """Look every 100 bytes up among all that began earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            window = data[i:i + LENGTH]
            if window in seen:
                gone[i:i + LENGTH] = [True] * LENGTH
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_matches_a_plain_search(spark):
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    common = [text(n) for n in (99, 100, 101, 140, 160, 400, 1500)]
    docs = [(0, None), (1, ""), (2, "a" * 350), (3, "ab" * 200), (4, "x" + "a" * 120), (5, text(99)), (6, common[-1])]
    for i in range(7, 240):
        parts = [text(rng.randint(0, 200)), rng.choice(common), text(rng.randint(0, 60)), rng.choice(common)]
        if i % 5 == 0:
            copy = list(common[-1])
            copy[rng.randrange(1500)] = "#"
            parts.append("".join(copy))
        docs.append((i, "".join(parts)))
    rng.shuffle(docs)
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    want = plain_removal(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_equal_rows_are_one_document(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(4)]
    texts[3] = texts[3][:200] + texts[0][:150] + texts[3][200:]
    rows = [(None, texts[0]), (1, texts[1]), (2, texts[2]), (3, texts[3])]
    got = remove_repeats(spark.createDataFrame(rows * 3, "doc_id long, text string").repartition(4)).collect()
    want = plain_removal([(-1 if i is None else i, t) for i, t in rows])
    assert len(got) == 12
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[-1 if r.doc_id is None else r.doc_id] for r in got)
    assert {r.doc_id for r in got if r.n_removed} == {3}


def test_odd_rows(spark, odd_documents):
    rows = remove_repeats(odd_documents).collect()
    assert len(rows) == 8
    long = next(r for r in rows if r.doc_id == 5)
    assert long.n_removed > 0.9 * long.n_bytes and long.n_spans == 1
    assert all(r.n_removed == 0 for r in rows if r.doc_id != 5)
    assert remove_repeats(odd_documents.limit(0)).count() == 0
