"""Mixing sources to target weights along a training curriculum.

Every source has a share of the whole mix and a curve that says how its weight changes over the
course of training.  The integral of the curve is the source's cumulative token demand; inverting it
at a document's place in the source's token sequence gives the position in training (0 to 1) at which
the document is read.  Documents are then range-sorted by position.

A source whose target exceeds its size is read several times.  What is left after whole passes is
filled with whole documents in a fixed pseudo-random order: first any that fit, then, in two further
passes, smaller ones into the gap that remained, so a source's total ends close to its target.

Results for odd input: a null text has size 0; a null source is a source of its own and comes last;
rows equal in id, source and size are planned together and get the same number of copies; documents of
size 0 are copied with their source's whole passes and add no words; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.texts import null_safe_join, read_documents, running_total, word_count
from layerflow.session import shared_dir

Curve = Sequence[tuple[float, float]]

#: Weight curves dealt to the sources in turn, as (training position, relative weight) knots.
DEFAULT_CURVES: tuple[Curve, ...] = (
    ((0.0, 1.5), (1.0, 0.5)),                # fades out
    ((0.0, 1.0), (1.0, 1.0)),                # constant
    ((0.0, 0.4), (0.7, 1.0), (1.0, 2.0)),    # favoured towards the end
)
ROWS_PER_SLICE = 10_000
GAP_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target size per source from ``(source, source_size)`` rows, one for each source.

    All sources together keep the total size.  Weights are dealt in turn to the sources in code point
    order.  A target stops at ``max_repeats`` times the source's size and the excess is shared by weight
    among the others: target = min(limit, level * weight), for the one level at which the sum fits.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.row_number().over(ordered) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    return (sizes.withColumn("_turn", turn).withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_limits_before", F.coalesce(F.sum("_limit").over(by_limit), F.lit(0.0)))
            .withColumn("_weight_left", F.sum("_weight").over(everything)
                        - F.coalesce(F.sum("_weight").over(by_limit), F.lit(0.0)))
            # the level if exactly the sources before this one were at their limits
            .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_limits_before"))
                        / F.col("_weight_left"))
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), F.col("_limit")))
            .select("source", "source_size", "n_rows", "target", F.col("_turn").alias("turn")))


def training_position(progress: Column, curve: Curve) -> Column:
    """The time at which a piecewise linear weight curve has used the share ``progress`` of its integral."""
    pieces, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(curve, curve[1:]):
        grown = (w0 + w1) / 2 * (t1 - t0)
        pieces.append((t0, t1, w0, w1, area, area + grown))
        area += grown
    position = F.lit(curve[-1][0])
    for t0, t1, w0, w1, before, after in reversed(pieces):
        slope, need = (w1 - w0) / (t1 - t0), F.greatest(progress * area - before, F.lit(0.0))
        # solves w0 * x + slope * x^2 / 2 = need in the form that also holds for slope 0
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + need * (2 * slope), F.lit(0.0)))
        step = F.when(need > 0, need * 2 / (root + w0)).otherwise(0.0)
        position = F.when(progress * area <= after, F.lit(t0) + step).otherwise(position)
    return position


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
             curves: Sequence[Curve] = DEFAULT_CURVES) -> DataFrame:
    """How often and when each document is read.

    Returns ``doc_id, source, size, n_rows, source_size, target, copies, positions``: one row per
    distinct (doc_id, source, size), of which the table holds ``n_rows`` rows.
    """
    shared_dir(docs.sparkSession)
    units = (docs.select("doc_id", "source", word_count("text").alias("size"))
                 .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
                 .withColumn("words", F.col("size") * F.col("n_rows"))
                 .checkpoint())
    sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("n_rows"))
    targets = (source_targets(sizes, weights, max_repeats)
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                      .otherwise(0).cast("int"))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .withColumn("slices", F.ceil(F.col("n_rows") / ROWS_PER_SLICE))
               .drop("n_rows"))
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("mix")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = (null_safe_join(units, targets, ["source"])
            .withColumn("_draw", draw).withColumn("_slice", F.floor(F.col("_draw") * F.col("slices")))
            .withColumn("_extra", F.lit(0)).withColumn("_gap", F.col("rest")))
    order = ["_draw", "doc_id", "size"]
    for turn in range(GAP_PASSES):
        fits = (F.col("_extra") == 0) & (F.col("words") > 0) & (F.col("words") <= F.col("_gap") / (1 if turn == 0 else 2))
        rows = rows.withColumn("_try", F.when(fits, F.col("words")).otherwise(0))
        rows = running_total(rows, "source", "_slice", order, "_try", "_tried")
        taken = (F.col("_try") > 0) & (F.col("_tried") + F.col("_try") <= F.col("_gap"))
        rows = rows.withColumn("_extra", F.when(taken, 1).otherwise(F.col("_extra"))).drop("_try", "_tried").checkpoint()
        if turn < GAP_PASSES - 1:
            filled = rows.groupBy("source").agg(F.sum(F.col("_extra") * F.col("words")).alias("_filled"))
            rows = (null_safe_join(rows, filled, ["source"])
                    .withColumn("_gap", F.col("rest") - F.col("_filled")).drop("_filled"))
    rows = running_total(rows, "source", "_slice", order, "words", "_offset")
    # the last, partial pass lies within the pass length in the same order
    copies = F.col("passes") + F.col("_extra")
    total = F.greatest(F.col("target"), F.lit(1.0))
    share = F.when(F.col("source_size") > 0, F.col("_offset") / F.col("source_size")).otherwise(0.0)

    def position(k: Column) -> Column:
        length = F.when(k < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
        progress = F.least((k * F.col("source_size") + share * length) / total, F.lit(1.0))
        placed = F.lit(None).cast("double")
        for i, curve in enumerate(curves):
            placed = F.when(F.col("turn") % len(curves) == i, training_position(progress, curve)).otherwise(placed)
        return placed

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), position)).otherwise(
        F.array().cast("array<double>"))
    return rows.select("doc_id", "source", "size", "n_rows", "source_size", "target", copies.alias("copies"),
                       positions.alias("positions"))


def mix(docs: DataFrame, position: str | None = None, **options) -> DataFrame:
    """The mixed corpus in training order: the input's rows, repeated or left out as planned.

    ``position`` names a column to add at the end, which holds each row's place in training, from 0 to 1; it
    replaces one of the same name.  All other columns are kept, whatever their names.
    """
    plan = plan_mix(docs, **options).select("doc_id", "source", "size", "positions")
    # the row travels as one column, so that its names cannot meet those used here
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("row"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != position]
    return (null_safe_join(sized, plan, ["doc_id", "source", "size"])
            .withColumn("place", F.explode("positions"))
            .repartitionByRange("place").sortWithinPartitions("place", "doc_id")
            .select(*kept, *([F.col("place").alias(position)] if position else [])))


def mixing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document in the mix, ordered by the document's first training position."""
    plan = plan_mix(read_documents(spark, source_dir))
    return (plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
            .withColumn("first_position", F.get("positions", F.lit(0)))
            .repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "first_position"))
