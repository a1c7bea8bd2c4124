"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a true match.

Each anchor's positives are the rows of its label with the highest scores; for each positive, the hard
negatives are the best-scoring rows of other labels whose score lies between a share of the positive's score
and that score.  A score is the inner product of the vectors' components in whole steps, so it is exact and
the same on every machine.

Every row stores its angles to a few reference directions.  Rows near one another form windows, each with the
range of its angles and lengths.  By the triangle inequality, the angles of an anchor bound its scores in a
window; only windows whose bounds reach the scores still wanted are scored.  The less the vectors resemble
each other, the fewer windows this spares; the result does not depend on it.

Anchors are searched in blocks of a fixed size, each against all windows; a task keeps a few rows per anchor.

Results for odd input: rows without an id, a label or a vector, or with a null or non-finite component, take
no part; of rows with the same id, the one with the smallest label and vector does; missing components of
shorter vectors count as zero; equal scores are ordered by id; an anchor without a positive, or a positive
without a negative, gives no rows; an empty table gives an empty result; further columns are not read.
Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.operators.aggregate import top_n_per_group
from layerflow.session import new_work_dir

N_REFERENCES = 16
WINDOW_ROWS = 512
#: Anchors that are sent to all tasks at once; at 64 components, a block has 8 MB.
ANCHORS_AT_ONCE = 16_384
#: Anchors that are scored against a window together.
ANCHORS_SCORED = 1024

WINDOW_SCHEMA = ("ids binary, labels binary, vectors binary, width int, low binary, high binary, "
                 "shortest double, longest double")
FOUND_SCHEMA = "anchor_id long, slot int, positive_id long, positive_score long, vec_id long, score long"


def usable_vectors(embeddings: DataFrame, steps: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part; components are whole numbers of 1/``steps``."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
                      .filter(finite)
                      .select("vec_id", F.struct(F.col("label").cast("long").alias("label"),
                                                 F.transform(values, lambda x: F.floor(x * steps).cast("double")).alias("vector"))
                                         .alias("row"))
                      .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def _matrix(vectors, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest one."""
    sizes = np.array([len(v) for v in vectors], np.int64)
    width = max(int(sizes.max(initial=0)), width or 0)
    if (sizes == width).all() and width:
        return np.stack(vectors).astype(np.float64)
    out = np.zeros((len(sizes), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference; a vector of zeros is at right angles to all."""
    lengths = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    a, b = _same_width(vectors, references)
    return np.arccos(np.clip(np.divide(a @ b.T, lengths, out=np.zeros_like(lengths), where=lengths > 0), -1, 1))


def _windows(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Rows side by side that are near the same reference, in groups with the range of their angles and lengths."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = angles(_matrix(batch["vector"]), references)
            batch["cell"], batch["angle"] = found.argmin(1), found.min(1)
            yield batch

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), WINDOW_ROWS):
                some = batch.iloc[start:start + WINDOW_ROWS]
                vectors = _matrix(some["vector"])
                found, lengths = angles(vectors, references), np.linalg.norm(vectors, axis=1)
                yield pd.DataFrame({
                    "ids": [some["vec_id"].to_numpy("<i8").tobytes()], "labels": [some["label"].to_numpy("<i8").tobytes()],
                    "vectors": [vectors.tobytes()], "width": [vectors.shape[1]], "low": [found.min(0).tobytes()],
                    "high": [found.max(0).tobytes()], "shortest": [lengths.min()],
                    "longest": [lengths.max()]})

    order = ["cell", "angle", "vec_id"]
    placed = rows.mapInPandas(place, "vec_id long, label long, vector array<double>, cell int, angle double")
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInPandas(gather, WINDOW_SCHEMA))


class BestRows:
    """The ``keep`` best rows of each slot among those seen: highest score first, then smallest id."""

    def __init__(self, least: np.ndarray, keep: int):
        self.keep, self.least = keep, least.astype(np.float64)
        #: With ``keep`` rows found, one that only ties with the last of them must have a smaller id.
        self.last_id = np.full(len(least), np.iinfo(np.int64).max)
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.new, self.n_new = [], 0

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.least[slots]
        better = (scores > least) | ((scores == least) & (ids < self.last_id[slots]))
        self.new.append((slots[better], ids[better], scores[better]))
        self.n_new += int(better.sum())
        if self.n_new > len(self.least) * self.keep:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best rows only, and return them as slots, ids and scores."""
        slots, ids, scores = map(np.concatenate, zip(self.found, *self.new))
        self.new, self.n_new = [], 0
        order = np.lexsort((ids, -scores, slots))
        slots, ids, scores = slots[order], ids[order], scores[order]
        first = np.flatnonzero(np.diff(slots, prepend=-1))
        rank = np.arange(len(slots)) - np.repeat(first, np.diff(np.append(first, len(slots))))
        last = rank == self.keep - 1
        self.least[slots[last]], self.last_id[slots[last]] = scores[last], ids[last]
        best = rank < self.keep
        self.found = slots[best], ids[best], scores[best]
        return self.found


def score_bounds(turned: np.ndarray, lengths: np.ndarray, window) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor in a window, from angles to the references alone."""
    low, high = np.frombuffer(window.low), np.frombuffer(window.high)
    # two vectors differ by at least the gap of their angles to a reference, and at most by the sum
    nearest = np.cos(np.maximum(np.maximum(low - turned, turned - high), 0).max(1))
    farthest = np.cos(np.minimum(np.minimum(turned + high, 2 * np.pi - turned - low).min(1), np.pi))
    slack = 1 + 1e-6 * lengths * window.longest  # more than rounding can change
    return (lengths * farthest * np.where(farthest > 0, window.shortest, window.longest) - slack,
            lengths * nearest * np.where(nearest > 0, window.longest, window.shortest) + slack)


def _search(windows: DataFrame, slots: pd.DataFrame, references: np.ndarray, own_label: bool, keep: int) -> DataFrame:
    """For each slot, the best rows that each task has seen, with a score from ``least`` to ``most``.

    They are of the anchor's own label (but not the anchor itself) or of other labels.  An anchor's slots
    follow one another.
    """
    shared = windows.sparkSession.sparkContext.broadcast((slots, references))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, references = shared.value
        anchor_ids, most = slots["anchor_id"].to_numpy(), slots["most"].to_numpy()
        first = np.flatnonzero(np.append(True, anchor_ids[1:] != anchor_ids[:-1]))
        count = np.diff(np.append(first, len(slots)))
        vectors, labels = _matrix(slots["vector"].iloc[first]), slots["label"].to_numpy()[first]
        turned, lengths = angles(vectors, references), np.linalg.norm(vectors, axis=1)
        highest = np.maximum.reduceat(most, first)
        best = BestRows(slots["least"].to_numpy(), keep)
        for batch in batches:
            for window in batch.itertuples(index=False):
                ids, row_labels = np.frombuffer(window.ids, "<i8"), np.frombuffer(window.labels, "<i8")
                rows = np.frombuffer(window.vectors).reshape(len(ids), window.width)
                lower, upper = score_bounds(turned, lengths, window)
                lowest = np.minimum.reduceat(best.least, first)
                wanted = np.flatnonzero((upper >= lowest) & (lower <= highest))
                for start in range(0, len(wanted), ANCHORS_SCORED):
                    some = wanted[start:start + ANCHORS_SCORED]
                    a, b = _same_width(vectors[some], rows)
                    scores = a @ b.T
                    right = (labels[some][:, None] == row_labels) == own_label
                    at, row = np.nonzero(right & (scores >= lowest[some][:, None]) & (scores <= highest[some][:, None]))
                    score, at = scores[at, row], some[at]
                    for turn in range(int(count[some].max())):
                        inside = turn < count[at]
                        slot, found, value = first[at[inside]] + turn, ids[row[inside]], score[inside]
                        fits = (value <= most[slot]) & (found != anchor_ids[slot])
                        best.add(slot[fits], found[fits], value[fits])
        at, ids, scores = best.settle()
        yield slots.iloc[at][["anchor_id", "slot", "positive_id", "positive_score"]].assign(
            vec_id=ids, score=scores.astype(np.int64))

    return windows.mapInPandas(search, FOUND_SCHEMA)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, steps: int = 256, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranks from 1.

    A negative's score is at least ``least_percent`` percent of the positive's, and not above it.
    """
    spark = embeddings.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    usable_vectors(embeddings, steps).write.parquet(f"{folder}/rows")
    rows = spark.read.schema("vec_id long, label long, vector array<double>").parquet(f"{folder}/rows")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(N_REFERENCES).toPandas()["vector"]
    references = _matrix(chosen) if len(chosen) else np.zeros((1, 1))
    _windows(rows, references).write.parquet(f"{folder}/windows")
    windows = spark.read.schema(WINDOW_SCHEMA).parquet(f"{folder}/windows")

    anchors = rows.filter(is_anchor)
    cuts = anchors.count() // ANCHORS_AT_ONCE
    edges = anchors.approxQuantile("vec_id", [(i + 1) / (cuts + 1) for i in range(cuts)], 0.1 / cuts) if cuts else []
    edges = [-np.inf, *sorted(set(edges)), np.inf]
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], out).write.parquet(f"{folder}/found")
    for low, high in zip(edges, edges[1:]):
        block = (anchors.filter((F.col("vec_id") > low) & (F.col("vec_id") <= high)).orderBy("vec_id")
                        .withColumnRenamed("vec_id", "anchor_id").toPandas())
        if not len(block):
            continue
        anyone = block.assign(slot=0, positive_id=0, positive_score=0, least=-np.inf, most=np.inf)
        found = top_n_per_group(_search(windows, anyone, references, True, positives), ["anchor_id"],
                                [F.desc("score"), F.asc("vec_id")], positives, "slot").toPandas()
        slots = found.drop(columns=["positive_id", "positive_score"]).rename(
            columns={"vec_id": "positive_id", "score": "positive_score"}).merge(block, on="anchor_id")
        # below zero, no score is both at least a share of the positive's and not above it
        slots = slots[slots["positive_score"] >= 0].sort_values(["anchor_id", "slot"], ignore_index=True)
        slots["least"], slots["most"] = -(-least_percent * slots["positive_score"] // 100), slots["positive_score"]
        if len(slots):
            (top_n_per_group(_search(windows, slots, references, False, negatives), ["anchor_id", "slot"],
                             [F.desc("score"), F.asc("vec_id")], negatives)
             .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                     "positive_score", F.col("score").alias("negative_score"))
             .write.mode("append").parquet(f"{folder}/found"))
    return spark.read.schema(out).parquet(f"{folder}/found")
