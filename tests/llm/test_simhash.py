import random

import numpy as np
import pandas as pd
import xxhash

from odd_rows import odd_documents

from layerflow.llm.simhash import MAX_DISTANCE, drop_near_duplicates, fingerprint, near_duplicates, near_links
from layerflow.operators.components import link_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_the_definition():
    texts = [None, "", " \n", "One", "One two", "Ünder THE Bridge", "a b c d\x0be f", "x y " * 40_000]
    assert [fingerprint(t) % (1 << 64) for t in texts] == [plain_fingerprint(t) for t in texts]


def brute_components(values):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= MAX_DISTANCE and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_links_match_brute_force_in_small_and_crowded_groups(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(62) for _ in range(60)}
    for centre, copies in ((rng.getrandbits(62), 150), (0, 12), (rng.getrandbits(62), 6)):
        for _ in range(copies):
            value = centre
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(62)
            values.add(value)
    values = sorted(values)
    links = near_links(spark.createDataFrame(pd.DataFrame({"fp": np.array(values, np.int64)})))
    got = {r.id: r.label for r in link_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == brute_components(values)


def test_odd_rows(spark, odd_documents):
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(odd_documents).collect()), key=repr)
    assert got == sorted([(1, 1), (1, 1), (6, 1), (2, 2), (3, 2), (4, 2), (5, 5), (None, None)], key=repr)
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, odd_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [1, 2, 5, None]


def test_unlike_texts_stay_when_ids_are_missing_or_equal(spark):
    rng = random.Random(6)
    texts = [" ".join("w%d" % rng.randrange(9000) for _ in range(50)) for _ in range(10)]
    rows = [(None if i < 5 else 7, t) for i, t in enumerate(texts)] * 2
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
