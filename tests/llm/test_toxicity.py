import math
import random
import zlib

import pytest
from odd_rows import odd_documents

from layerflow.llm import toxicity
from layerflow.llm.toxicity import KINDS, Grammar


def kinds(grammar, text):
    return {kind: round(float(x), 3) for kind, x in zip(KINDS, grammar.text(text)) if x}


def test_grammar_tells_kinds_of_clauses():
    g = Grammar({"fool": math.e - 1, "blurg*": math.e - 1})
    assert kinds(g, "You are a fool.") == kinds(g, "you ARE a blurgish thing") == {"aimed": 1}
    assert kinds(g, "What a fool.") == kinds(g, "You. Fool.") == {"alone": 1}
    assert kinds(g, "You are not a fool.") == {"denied": 1}
    assert kinds(g, "They said a fool did it") == {"quoted": 1}
    assert kinds(g, "I will kill you") == {"threat": round(math.log(4), 3)}
    assert kinds(g, "I will never kill you") == {"denied": round(math.log(4), 3)}
    assert kinds(g, "They kill. You go") == kinds(g, "ablurg") == kinds(g, None) == kinds(g, "") == {}


def test_the_same_word_counts_by_its_clause(spark):
    """Made-up texts: one word is toxic when aimed at someone, and harmless when denied or quoted."""
    rng, rows = random.Random(3), []
    clauses = {1: ["you are a zorgle", "they all look like zorgle to me"],
               0: ["this is not a zorgle", "the paper wrote about some zorgle"]}
    for i in range(1600):
        filler = ["w" + "".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(5, 30))]
        toxic = int(i % 8 == 0)
        clause = [rng.choice(clauses[toxic])] if toxic or i % 8 == 1 and i % 3 == 0 else []
        rows.append((i, ". ".join([" ".join(filler), *clause, "end"]), toxic))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic"))
    asked = spark.createDataFrame([("So you are a zorgle.",), ("It is not a zorgle.",), ("He wrote about zorgle.",)], "text string")
    assert [r.p >= toxicity.THRESHOLD for r in asked.select(model.score("text").alias("p")).collect()] == [True, False, False]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts in which two made-up terms mark the toxic ones."""
    rng, rows = random.Random(1), []
    for i in range(1200):
        words = ["w" + "".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(5, 80))]
        toxic = i % 8 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorgle", "quib" + rng.choice("abcdefghij") + "x"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark, corpus):
    model = toxicity.train(corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic"))
    rows = (corpus.filter(toxicity.held_out()).withColumn("p", model.score("text") >= toxicity.THRESHOLD).collect())
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    assert len(rows) > 200 and sum(r.p == bool(r.toxic) for r in rows) >= 0.97 * len(rows)


def test_odd_rows_keep_their_columns(spark, corpus, odd_documents):
    labels = corpus.select("doc_id", "toxic")
    kept = toxicity.drop_toxic(odd_documents, labels)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert toxicity.drop_toxic(odd_documents.limit(0), labels.limit(0)).count() == 0
