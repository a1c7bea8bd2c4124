import random
import re

from odd_rows import odd_documents

from layerflow.llm.decontamination import MIN_WORDS, contaminated_documents, drop_contaminated


def plain_overlaps(docs, items):
    """Compare every document with every item along every line."""
    def split(text):
        return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]

    found = set()
    for item_id, item in items:
        v = split(item)
        n = min(MIN_WORDS, len(v))
        changed = 2 if n == MIN_WORDS else 1 if n >= 8 else 0
        for doc_id, text in docs:
            w = split(text)
            for shift in range(-len(v), len(w)):
                same = [0 <= i + shift < len(w) and v[i] == w[i + shift] for i in range(len(v))]
                inside = [i for i in range(len(v)) if 0 <= i + shift < len(w)]
                if len(v) >= 5 and inside and any(sum(same[i:i + n]) >= n - changed for i in inside if i + n - 1 <= inside[-1]):
                    found.add((doc_id, item_id))
    return found


def test_matches_a_full_comparison(spark):
    rng = random.Random(2)

    def text(n):
        return ["w%d" % rng.randrange(4000) for _ in range(n)]

    items = [(i, text(rng.randint(3, 40))) for i in range(12)]
    docs = []
    for k in range(60):
        words, (_, item) = text(rng.randint(0, 120)), rng.choice(items)
        start = rng.randrange(len(words) + 1)
        if k % 3 == 0:
            passage = list(item)
            for i in range(4, len(passage), 6):  # one word in six is changed
                passage[i] = "changed"
            words[start:start] = passage
        elif k % 3 == 1:
            words[start:start] = item[:9]  # too short to tell
        docs.append((k, ", ".join(words).upper()))
    items = [(i, " ".join(v)) for i, v in items]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    want = plain_overlaps(docs, items)
    assert len(want) > 12 and {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_short_items_with_every_word_changed_in_turn(spark):
    items = [(n, " ".join(f"{chr(97 + n)}{i}" for i in range(n))) for n in (5, 7, 8, 10, 12)]
    docs = [(100 * n + i, "before it " + text.replace(text.split()[i], "other", 1) + " and after")
            for n, text in items for i in range(n)]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == [100 * n + i for n in (8, 10, 12) for i in range(n)]


def test_odd_rows(spark, odd_documents):
    benchmark = spark.createDataFrame(
        [(1, None), (2, ""), (3, "too short"), (None, "the same short text twice in the table"), (5, "a b c d e f g")],
        "item_id long, text string")
    assert sorted(r.doc_id for r in contaminated_documents(odd_documents, benchmark).collect()) == [1, 1, 6]
    kept = drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count() - 3
    assert contaminated_documents(odd_documents.limit(0), benchmark).count() == 0
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
