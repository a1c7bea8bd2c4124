"""Toxicity of texts by a weighted finite-state grammar over the words of a clause.

Five small transducers read a clause word by word.  The insult and threat transducers mark a match, the
target, negation and reported-speech transducers mark what surrounds it.  They are composed into one machine
whose transitions say in which of the ``KINDS`` of clauses a match stands.  A text's score follows from its
matched clauses, each kind with a weight of its own, not from single words.

The vocabulary of the grammar is a short list of general words and the terms learned from labelled texts:
words, and beginnings of words, that are found in toxic texts and hardly in others.  A logistic regression,
fitted on the same sample, gives the weight of each kind of clause, so that an insult may count when it is
aimed at someone and not when it is denied or quoted.  Kinds that the sample hardly has keep their usual weight.

Results for odd input: null and empty texts score as a text without any match; a row without a doc_id is
never labelled; repeated labels of a doc_id count once, as toxic if any of them is; without toxic labels
only the general words count; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.texts import read_documents
from layerflow.session import shared_dir
from layerflow.sources.inputs import read_input

#: Labelled texts that the vocabulary and the curve are learned from, drawn by a hash of doc_id.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
#: A leaning term found in this share of the toxic texts is learned even if others explain the same texts.
COMMON_SHARE = 0.1

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: General words of the grammar, in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy beat burn strangle töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself he she they them these those dich euch du ihr toi vous eux tú vosotros ellos",
    NEGATION: "not never no isn aren wasn don nicht kein keine niemals pas jamais aucun nunca jamás",
    REPORT: "said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
THREAT_WEIGHT = 3.0
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]+")


#: What a transducer can mark at a word.
MATCHED_INSULT, MATCHED_THREAT, AIMED, DENIED, QUOTED = 1, 2, 4, 8, 16
#: Kinds of matches, and how much each usually counts compared with an insult that stands alone.
KINDS = {"aimed": 1.2, "alone": 1.0, "threat": 1.2, "denied": 0.7, "quoted": 0.8}


@dataclass(frozen=True)
class Transducer:
    """``step(state, symbol)`` gives the next state and the marks set at this word."""
    states: int
    step: Callable[[int, int], tuple[int, int]]


def _window(opens: int, length: int, mark: int) -> Transducer:
    """Marks the ``length`` words after the symbol ``opens``."""
    return Transducer(length + 1, lambda state, symbol: (
        length if symbol == opens else max(state - 1, 0), mark if state else 0))


insult = Transducer(1, lambda state, symbol: (0, MATCHED_INSULT if symbol == INSULT else 0))
#: A threat is a match only once it meets a target within three words.
threat = Transducer(4, lambda state, symbol: (
    (3, 0) if symbol == THREAT else (0, MATCHED_THREAT) if state and symbol == TARGET else (max(state - 1, 0), 0)))
target = _window(TARGET, 6, AIMED)
negation = _window(NEGATION, 3, DENIED)
reported = _window(REPORT, 12, QUOTED)


def kind_of(marks: int) -> str | None:
    """The kind of match that a word with these marks completes, if any."""
    if not marks & (MATCHED_INSULT | MATCHED_THREAT):
        return None
    if marks & DENIED:
        return "denied"
    if marks & QUOTED:
        return "quoted"
    return "threat" if marks & MATCHED_THREAT else "aimed" if marks & AIMED else "alone"


def compose(*machines: Transducer) -> tuple[list[list[int]], list[list[int | None]]]:
    """One machine that runs all of them side by side: next states and kinds of matches by state and symbol."""
    states = list(product(*(range(m.states) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    kinds = {None: None} | {kind: i for i, kind in enumerate(KINDS)}
    following, matches = [], []
    for state in states:
        steps = [[m.step(s, symbol) for m, s in zip(machines, state)] for symbol in range(6)]
        following.append([number[tuple(x[0] for x in step)] for step in steps])
        matches.append([kinds[kind_of(sum(x[1] for x in step))] for step in steps])
    return following, matches


class Grammar:
    """The composed machine with a vocabulary of learned terms; ``term*`` stands for a beginning."""

    def __init__(self, learned: dict[str, float]):
        self.following, self.matches = compose(insult, threat, target, negation, reported)
        self.symbols = {w: (symbol, 1.0) for symbol, words in WORDS.items() for w in words.split()}
        self.symbols |= {w: (INSULT, x) for w, x in learned.items() if not w.endswith("*")}
        self.beginnings = {w[:-1]: x for w, x in learned.items() if w.endswith("*")}
        self.lengths = sorted({len(w) for w in self.beginnings})
        self.matching = {w for w, (symbol, _) in self.symbols.items() if symbol in (INSULT, THREAT)}

    def symbol(self, word: str) -> tuple[int, float]:
        if word in self.symbols:
            return self.symbols[word]
        found = [self.beginnings[word[:n]] for n in self.lengths if word[:n] in self.beginnings]
        return (INSULT, max(found)) if found else (OTHER, 0.0)

    def may_match(self, words: set[str]) -> bool:
        return not self.matching.isdisjoint(words) or any(
            not self.beginnings.keys().isdisjoint({w[:n] for w in words}) for n in self.lengths)

    def clause(self, words: list[str]) -> np.ndarray:
        """Weight of the matches of each kind in a clause."""
        state, total = 0, np.zeros(len(KINDS))
        for word in words:
            symbol, weight = self.symbol(word)
            kind = self.matches[state][symbol]
            if kind is not None:
                total[kind] += weight if symbol == INSULT else THREAT_WEIGHT
            state = self.following[state][symbol]
        return total

    def text(self, text: str | None) -> np.ndarray:
        """Weight of the matched clauses of each kind, on a logarithmic scale."""
        lowered = (text or "").lower()
        if not self.may_match(set(WORD.findall(lowered))):
            return np.zeros(len(KINDS))
        return np.log1p(sum(self.clause(WORD.findall(c)) for c in CLAUSE_END.split(lowered)))


def _terms(text: str | None) -> set[str]:
    """A text's distinct words, and their beginnings of 4 to 9 letters marked by ``*``."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in range(4, min(len(w), 10))}


def _document_counts(texts: DataFrame, among: set[str] | None = None) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter[str] = Counter()
            for text in batch["text"]:
                terms = _terms(text)
                total.update(terms if among is None else terms & among)
            yield pd.DataFrame({"term": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

    return texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_terms(sample: DataFrame, min_texts: int = 5, min_share: float = 0.9) -> dict[str, float]:
    """Terms with their log odds, from ``text, toxic`` rows.

    A term must be in ``min_texts`` toxic texts and lean to them by ``min_share``.  Of a beginning and its
    continuations, the longest that keeps nine tenths of the toxic texts stands for all.
    """
    n_toxic, n_other = (sample.filter(F.col("toxic") == v).count() for v in (1, 0))
    counts = _document_counts(sample.filter("toxic = 1")).filter(F.col("n") >= min_texts)
    in_toxic = {r.term: r.n for r in counts.collect()}
    in_other = {r.term: r.n for r in _document_counts(sample.filter("toxic = 0"), set(in_toxic)).collect()}

    def odds(term: str) -> float:
        return (in_toxic[term] + 0.5) / (n_toxic + 1) / ((in_other.get(term, 0) + 0.5) / (n_other + 1))

    leaning = {t for t in in_toxic if odds(t) / (1 + odds(t)) >= min_share
               and in_toxic[t] >= 3 * in_other.get(t, 0)}
    longer: dict[str, int] = {}
    for term in leaning:  # the best continuation by one letter or to a whole word
        stem = term.rstrip("*")
        shorter = (stem[:-1] if term.endswith("*") else stem[:9] if len(stem) > 9 else stem[:-1]) + "*"
        longer[shorter] = max(longer.get(shorter, 0), in_toxic[term])
    kept = {t for t in leaning if longer.get(t, 0) < 0.9 * in_toxic[t]}
    # a term whose beginning is kept as well adds nothing
    kept = {t for t in kept if not any(t[:n] + "*" in kept for n in range(4, len(t.rstrip("*"))))}
    found = _terms_found(sample.filter("toxic = 1"), kept)
    common = [t for t in sorted(kept) if in_toxic[t] >= COMMON_SHARE * n_toxic]
    chosen = dict.fromkeys([*common, *_cover(found, in_toxic, min_texts)])
    return {t: math.log(odds(t)) for t in chosen}


def _terms_found(texts: DataFrame, among: set[str]) -> list[set[str]]:
    """For each text of the sample, which of the given terms it has."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [sorted(_terms(t) & among) for t in batch["text"]]})

    return [set(r.terms) for r in texts.select("text").mapInPandas(find, "terms array<string>").collect()]


def _cover(found: list[set[str]], in_toxic: dict[str, int], min_texts: int) -> list[str]:
    """Terms in the order in which each explains most texts that none before it did, while these are enough.

    Words that merely come along with the telling ones, as in copies of a toxic text, are left out.
    """
    left, chosen = found, []
    while left:
        new = Counter(t for terms in left for t in terms)
        best = max(new, key=lambda t: (new[t], in_toxic[t], t), default=None)
        if best is None or new[best] < min_texts:
            break
        chosen.append(best)
        left = [terms for terms in left if best not in terms]
    return chosen


def _logistic(x: np.ndarray, toxic: np.ndarray, usual: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, held near the usual ones where rows say little."""
    weights, strength = usual.copy(), penalty * max(len(x), 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - strength * (weights - usual)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(usual))
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_weights(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Intercept and weight of each kind of clause.

    One common weight is fitted first; from there each kind finds its own.  A match never speaks for a text:
    a kind whose weight would fall below zero is left out.
    """
    factors, ones = np.array([*KINDS.values()]), np.ones(len(found))
    intercept, common = _logistic(np.column_stack([ones, found @ factors]), toxic, np.array([-3.0, 1.0]))
    usual = np.array([intercept, *(max(common, 0.0) * factors)])
    x, used = np.column_stack([ones, found]), np.ones(len(usual), bool)
    while True:
        weights = np.zeros(len(usual))
        weights[used] = _logistic(x[:, used], toxic, usual[used])
        below = (weights < 0) & (np.arange(len(usual)) > 0)
        if not below.any():
            return weights
        used &= ~below


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    intercept: float
    weights: dict[str, float]

    def score(self, text: str) -> Column:
        """Probability that the text of a column is toxic."""
        terms, intercept, weights = self.terms, self.intercept, np.array([self.weights[kind] for kind in KINDS])

        @F.pandas_udf("double")
        def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            grammar = Grammar(terms)
            for texts in parts:
                logits = np.array([intercept + grammar.text(t) @ weights for t in texts], np.float64)
                yield pd.Series(1 / (1 + np.exp(-logits)))

        return probability(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most ``TRAINING_ROWS`` labelled documents that are not held out."""
    shared_dir(docs.sparkSession)
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
                    .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").dropDuplicates().checkpoint()
    terms = learn_terms(sample)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(terms)
        for batch in batches:
            yield pd.DataFrame({"found": [grammar.text(t) for t in batch["text"]], "toxic": batch["toxic"]})

    # a few numbers for each sampled text
    weighed = sample.mapInPandas(weigh, "found array<double>, toxic int").toPandas()
    found = np.array([*weighed["found"]], float).reshape(-1, len(KINDS))
    intercept, *weights = fit_weights(found, weighed["toxic"].to_numpy(float)).tolist()
    return ToxicityModel(terms, intercept, dict(zip(KINDS, weights)))


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_documents(spark, source_dir)
    model = train(docs, read_input(spark, source_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
                .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""
    return docs.filter(train(docs, labels).score("text") < THRESHOLD)
