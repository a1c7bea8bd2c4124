"""A multinomial naive Bayes text classifier trained and applied with Spark aggregations.

Training counts (label, token) pairs with a grouped count; the model is one
row per vocabulary token holding the log-probabilities of every label (the
label set is small: it is the list of training label counts).  Prediction
joins each document's tokens to the model on token and sums the vectors per
document, so no document is ever compared with every label row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000


def tokenize(text_col) -> F.Column:
    """Lower-case word tokens: maximal runs of letters and digits."""
    return F.filter(F.split(F.lower(text_col), "[^\\p{L}\\p{N}]+"), lambda t: t != "")


@dataclass
class NaiveBayesModel:
    labels: list[str]
    label_counts: dict
    token_vectors: DataFrame  # token, vec array<double> (log P(token | label) per label)
    log_priors: list[float]

    def predict(self, docs: DataFrame, doc_col: str = "id", text_col: str = "text") -> DataFrame:
        """One row per document: ``predicted``, the label with the greatest posterior."""
        n = len(self.labels)
        tokens = docs.select(doc_col, F.explode(tokenize(F.col(text_col))).alias("token"))
        scored = (tokens.join(self.token_vectors, "token")
                        .groupBy(doc_col).agg(*[F.sum(F.col("vec")[i]).alias(f"s{i}") for i in range(n)]))
        scores = [F.coalesce(F.col(f"s{i}"), F.lit(0.0)) + F.lit(self.log_priors[i]) for i in range(n)]
        best = F.greatest(*scores)
        label = F.lit(None).cast("string")
        for i in reversed(range(n)):  # the first label (by name) wins a tie
            label = F.when(scores[i] == best, F.lit(self.labels[i])).otherwise(label)
        return docs.select(doc_col).join(scored, doc_col, "left").select(doc_col, label.alias("predicted"))

    def save(self, path: str) -> None:
        """Store the token vectors and the training label counts under ``path``."""
        spark = self.token_vectors.sparkSession
        self.token_vectors.write.mode("overwrite").parquet(f"{path}/token_vectors")
        spark.createDataFrame([(k, int(v)) for k, v in sorted(self.label_counts.items())],
                              "label string, n_docs long").write.mode("overwrite").parquet(f"{path}/label_counts")


def train_naive_bayes(docs: DataFrame, text_col: str = "text", label_col: str = "label",
                      alpha: float = 1.0) -> NaiveBayesModel:
    """Fit label priors and smoothed token likelihoods from labelled documents."""
    label_counts = {r[0]: r[1] for r in docs.groupBy(label_col).count().collect()}
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{len(label_counts)} labels: too many for a dense per-token label vector")
    labels = sorted(label_counts)
    total_docs = sum(label_counts.values())
    tokens = docs.select(F.col(label_col).alias("label"), F.explode(tokenize(F.col(text_col))).alias("token"))
    pair_counts = tokens.groupBy("token", "label").count()
    totals = {r[0]: r[1] for r in tokens.groupBy("label").count().collect()}
    vocab = pair_counts.select("token").distinct().count()
    by_token = pair_counts.groupBy("token").agg(F.map_from_entries(
        F.collect_list(F.struct("label", "count"))).alias("m"))
    vec = F.array(*[F.log((F.coalesce(F.col("m")[lbl], F.lit(0)) + F.lit(alpha))
                          / F.lit(totals.get(lbl, 0) + alpha * vocab)) for lbl in labels])
    vectors = by_token.select("token", vec.alias("vec"))
    priors = [math.log(label_counts[lbl] / total_docs) for lbl in labels]
    return NaiveBayesModel(labels, label_counts, vectors, priors)
