"""Reports over the listing of stored table files: versions, live and stale data, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.inputs import read_input
from layerflow.sources.tables import current_versions, expired_files


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "table_files")


def current_table_versions(files: DataFrame) -> DataFrame:
    """Per table: the newest committed version and the files, rows and bytes it reads."""
    cur = current_versions(files)
    return (files.join(cur, "table_path")
                 .filter(F.col("version") == F.col("current_version"))
                 .groupBy("table_path")
                 .agg(F.first("layer").alias("layer"), F.first("current_version").alias("current_version"),
                      F.count(F.lit(1)).alias("n_files"), F.sum("row_count").alias("total_rows"),
                      F.sum("size_bytes").alias("total_bytes")))


def table_scan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored table's current version and what it reads."""
    return current_table_versions(_files(spark, source_dir))


def version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table version: commit state, write and supersede times, files, rows, bytes."""
    files = _files(spark, source_dir)
    per_version = files.groupBy("table_path", "version").agg(
        F.bool_or("committed").alias("committed"), F.min("written_at").alias("written_at"),
        F.max("superseded_at").alias("superseded_at"), F.count(F.lit(1)).alias("n_files"),
        F.sum("row_count").alias("total_rows"), F.sum("size_bytes").alias("total_bytes"))
    return (per_version.join(current_versions(files), "table_path", "left")
            .withColumn("is_current", F.coalesce(F.col("version") == F.col("current_version"), F.lit(False)))
            .drop("current_version"))


def storage_by_layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer: tables, and files and bytes split into live and stale."""
    files = _files(spark, source_dir)
    live = F.coalesce(F.col("version") == F.col("current_version"), F.lit(False))
    size = F.col("size_bytes")
    return (files.join(current_versions(files), "table_path", "left")
            .groupBy("layer")
            .agg(F.count_distinct("table_path").alias("tables"),
                 F.count_if(live).alias("live_files"),
                 F.sum(F.when(live, size).otherwise(F.lit(0))).cast("long").alias("live_bytes"),
                 F.count_if(~live).alias("stale_files"),
                 F.sum(F.when(~live, size).otherwise(F.lit(0))).cast("long").alias("stale_bytes")))


def retention_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of silver and gold tables that the 168-hour retention removes."""
    return expired_files(_files(spark, source_dir)).select("file_id", "table_path", "version", "file_name")


# Reference SQL (DuckDB) for each table's current version and what it reads.
TABLE_SCAN_SQL = """
WITH cur AS (SELECT table_path, max(version) AS v FROM table_files WHERE committed GROUP BY table_path)
SELECT f.table_path, min(f.layer) AS layer, cur.v AS current_version, count(*) AS n_files,
       sum(f.row_count) AS total_rows, sum(f.size_bytes) AS total_bytes
FROM table_files f JOIN cur ON f.table_path = cur.table_path AND f.version = cur.v
GROUP BY f.table_path, cur.v
"""

# Reference SQL (DuckDB) for the version history of every stored table.
VERSION_TIMELINE_SQL = """
WITH cur AS (SELECT table_path, max(version) AS v FROM table_files WHERE committed GROUP BY table_path)
SELECT f.table_path, f.version, bool_or(f.committed) AS committed, min(f.written_at) AS written_at,
       max(f.superseded_at) AS superseded_at, count(*) AS n_files, sum(f.row_count) AS total_rows,
       sum(f.size_bytes) AS total_bytes, coalesce(f.version = any_value(cur.v), false) AS is_current
FROM table_files f LEFT JOIN cur ON f.table_path = cur.table_path
GROUP BY f.table_path, f.version
"""

# Reference SQL (DuckDB) for live and stale storage per layer.
STORAGE_BY_LAYER_SQL = """
WITH cur AS (SELECT table_path, max(version) AS v FROM table_files WHERE committed GROUP BY table_path),
     f AS (SELECT t.*, coalesce(t.version = cur.v, false) AS live
           FROM table_files t LEFT JOIN cur ON t.table_path = cur.table_path)
SELECT layer, count(DISTINCT table_path) AS tables,
       count(*) FILTER (WHERE live) AS live_files, coalesce(sum(size_bytes) FILTER (WHERE live), 0) AS live_bytes,
       count(*) FILTER (WHERE NOT live) AS stale_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT live), 0) AS stale_bytes
FROM f GROUP BY layer
"""

# Reference SQL (DuckDB) for the files that the 168-hour retention removes.
RETENTION_SWEEP_SQL = """
WITH s AS (SELECT * FROM table_files WHERE layer IN ('silver', 'gold')),
     clock AS (SELECT max(written_at) - INTERVAL 168 HOUR AS lim FROM table_files),
     cur AS (SELECT table_path, max(version) AS v FROM s WHERE committed GROUP BY table_path)
SELECT s.file_id, s.table_path, s.version, s.file_name
FROM s JOIN cur ON s.table_path = cur.table_path, clock
WHERE s.version < cur.v
  AND CASE WHEN s.committed THEN s.superseded_at <= clock.lim ELSE s.written_at <= clock.lim END
"""
