"""Keeping one row per key.

Both forms aggregate rather than sort a whole key group: the aggregate is
computed partially before the shuffle, so a key that holds a large share of
all rows (such as a placeholder record) reaches the reducer as one partial row
per map task instead of as every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order``, then by its other columns.

    ``order`` columns compare ascending with nulls lowest, so the chosen row is
    the latest; ties on ``order`` go to the greatest remaining values, which
    makes the choice independent of input order.  Exact repeated rows give one.
    """
    if not keys:
        raise ValueError("latest_per_key needs at least one key column")
    if not order:
        raise ValueError("latest_per_key needs an ordering; an arbitrary survivor is not allowed")
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by an explicit ordering (Column expressions allowed).

    Planned as ``row_number() == 1``, which Spark executes with a group limit
    on both sides of the shuffle.
    """
    if not order:
        raise ValueError("first_per_key needs an ordering; an arbitrary survivor is not allowed")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
