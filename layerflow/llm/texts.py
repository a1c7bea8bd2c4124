"""What the corpus operators share: the word pattern, table reading, null-safe keys and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.sources.inputs import read_input

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "documents")


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys in which null equals null; the right side's keys are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") if k in keys else F.col(k) for k in right.columns])
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(renamed[f"_r_{key}"])
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def running_total(rows: DataFrame, group: str, slice_col: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows.

    ``slice_col`` numbers ordered slices of a group, so that no task has to hold a whole group: totals
    per slice are accumulated first, then rows within each slice.
    """
    by_group = Window.partitionBy(group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(group, slice_col).agg(F.sum(value).alias("_slice_total"))
                  .withColumn("_before", F.coalesce(F.sum("_slice_total").over(by_group), F.lit(0)))
                  .drop("_slice_total"))
    return (null_safe_join(rows, slices, [group, slice_col])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_before"))
