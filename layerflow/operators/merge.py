"""Upserts on plain Parquet, expressed as joins.

``upsert_by_key`` gives the result of a keyed MERGE with update-all and
insert-all clauses and no delete: every target row whose key matches a source
row is replaced whole by it (a source null overwrites a value), unmatched
source rows are inserted, and all other target rows stay.  Keys compare null
safely, so a null key matches a null key.

The plan avoids a full outer join.  Unmatched target rows and inserted source rows come from anti joins,
and each matched target row is replaced through an inner join on the key columns alone, which adaptive
execution can split when a key is repeated many times in the target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.session import shared_dir


class MergeError(ValueError):
    """Raised for unusable keys or a source that repeats a key."""


def null_safe_condition(left: DataFrame, right: DataFrame, columns: list[str]):
    """Conjunction of ``left.c <=> right.c`` over the columns."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def check_keys(target: DataFrame, source: DataFrame, keys) -> list[str]:
    """Validate a key list: non-empty, and every key present on both sides."""
    if isinstance(keys, str) or not keys:
        raise MergeError("merge keys must be a non-empty list of column names")
    keys = list(keys)
    for side, df in (("target", target), ("source", source)):
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise MergeError(f"merge keys {missing} are not columns of the {side}")
    return keys


def repeated_source_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once in the source (null is a key value)."""
    return source.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique_source(source: DataFrame, keys: list[str]) -> None:
    """Fail when a source key repeats: several source rows for one target row are ambiguous."""
    dup = repeated_source_keys(source, keys).limit(1).collect()
    if dup:
        raise MergeError(f"source repeats merge key {[dup[0][k] for k in keys]}")


def upsert_by_key(target: DataFrame, source: DataFrame, keys, check_unique: bool = True,
                  materialize: bool = True) -> DataFrame:
    """Keyed upsert (update all, insert all, no delete).  Output has the target's columns.

    The source must have every target column (extra source columns are
    ignored); with ``check_unique`` a repeated source key raises first.
    """
    keys = check_keys(target, source, keys)
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise MergeError(f"source lacks target columns {missing}")
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    if materialize:
        # The source feeds the key check and both sides of the plan; computing it once
        # (written to the shared checkpoint folder) keeps its upstream scan from running three times.
        shared_dir(src.sparkSession)
        src = src.checkpoint(eager=True)
    if check_unique:
        assert_unique_source(src, keys)

    kept = target.join(src.select(*keys), null_safe_condition(target, src, keys), "left_anti")

    matched = target.select(*[F.col(k).alias(f"_target_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [matched[f"_target_{k}"].eqNullSafe(src[k]) for k in keys])
    replaced = matched.join(src, same).select(*target.columns)
    inserted = src.join(matched, same, "left_anti")
    return kept.unionByName(replaced).unionByName(inserted)


def upsert_all_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge on every shared column: insert source rows with no identical target row.

    Every target row stays; a changed record therefore appears beside its old
    version.  Null equals null in the comparison.
    """
    cols = target.columns
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    fresh = src.join(target, null_safe_condition(src, target, cols), "left_anti")
    return target.unionByName(fresh)


def null_safe_match_counts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Per key value present on both sides (null is a value): row counts and matched pairs.

    Both sides are counted before the join, so no pair is ever materialized.
    """
    t = target.groupBy(key).agg(F.count(F.lit(1)).alias("target_rows"))
    s = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    return (t.join(s, t[key].eqNullSafe(s[key]), "inner")
             .select(t[key].alias(key), "target_rows", "source_rows",
                     (F.col("target_rows") * F.col("source_rows")).alias("pairs")))
