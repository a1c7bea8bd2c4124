import re

from hypothesis import given, settings
from hypothesis import strategies as st

from odd_rows import odd_documents

from layerflow.llm.repetition import describe, repetition_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    dup = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", "\n", " \n", " ", "c d e f g h i j\n", "\x1c"]), max_size=60))
def test_counts_match_a_plain_count(parts):
    text = " ".join(parts)
    assert describe(text)[:6] == plain_counts(text)


def test_verdicts():
    fresh = " ".join(f"w{i}" for i in range(400))
    assert describe(fresh)[6]
    assert not describe(fresh + "\n" + "\n".join(["one line that is said again"] * 60))[6]
    passage = " ".join(f"p{i}" for i in range(60))
    twice = f"{fresh[:600]} {passage} and then {passage}"
    assert describe(twice)[4] == 120 and not describe(twice)[6]


def test_odd_rows(spark, odd_documents):
    got = {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in repetition_rules(odd_documents).collect()}
    assert got[2] == got[3] == got[4] == (0, True, False)
    assert got[5][0] == 60_000 and got[5][1:] == (True, False)
    assert repetition_rules(odd_documents.limit(0)).count() == 0
