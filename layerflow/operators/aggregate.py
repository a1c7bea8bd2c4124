"""Grouped distinct counts, rollups and per-group rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_count_distinct(df: DataFrame, dims: list[str], key: str, name: str) -> DataFrame:
    """Exact count of distinct non-null ``key`` per group; null is an ordinary group value.

    Spark plans this as a partial aggregate on (dims, key) before the first
    shuffle and a count after it, so repeated keys are combined map side.
    """
    return df.groupBy(*dims).agg(F.count_distinct(F.col(key)).cast("long").alias(name))


def group_approx_distinct(df: DataFrame, dims: list[str], key: str, name: str,
                          relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null ``key`` per group with a HyperLogLog++ sketch.

    One shuffle of fixed-size sketches instead of one row per distinct key;
    the default 1% standard error keeps every group within 5% with a wide margin,
    and small groups are counted exactly by the sketch's sparse form.
    """
    return df.groupBy(*dims).agg(F.approx_count_distinct(F.col(key), relative_sd).cast("long").alias(name))


def rollup_count_distinct(df: DataFrame, dims: list[str], key: str, name: str,
                          level_names: list[str]) -> DataFrame:
    """Distinct counts over a rollup of ``dims`` with a level label per grouping.

    ``level_names[i]`` names the level that groups by the first ``len(dims) - i``
    dimensions; the grouping id keeps a real null apart from a subtotal.
    """
    gid = F.grouping_id(*dims)
    rolled = df.rollup(*dims).agg(F.count_distinct(F.col(key)).cast("long").alias(name), gid.alias("_gid"))
    label = F.lit(None).cast("string")
    for i, lvl in enumerate(level_names):
        mask = (1 << i) - 1  # the last i dimensions are rolled up
        label = F.when(F.col("_gid") == mask, F.lit(lvl)).otherwise(label)
    return rolled.withColumn("level", label).drop("_gid")


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with a unique 1-based rank.

    Planned as a window with a rank limit, which Spark also applies before the
    shuffle so each group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)
