"""Exact nearest neighbour on the sphere without comparing all pairs.

Points become unit vectors; chord length orders pairs the same way as
great-circle distance.  Search runs over grids of growing cell size h: a point
looks only at the 27 cells around its own, starting where cells hold a few points
each, and is settled once its best match
is within chord h, since every point closer than that lies in those cells.
Unsettled points move to the next, coarser grid; at h >= 2 every point is a
neighbour, so the search always ends exact.  A point still unsettled at level k
has no neighbour within the previous cell size, so few such points share a
cell, and the candidate pairs stay linear in the number of points.

Records at identical positions are collapsed first (their nearest is the
smallest other id at the same position, distance 0), so a hot position never
produces pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.functions.geo import haversine_km
from layerflow.session import shared_dir

OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _unit_vectors(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                     F.sin(lat).alias("z"))


def _first_cell(positions: DataFrame, crowd: float = 6.0) -> float:
    """The largest of several cell sizes at which a point shares its cell with at most ``crowd`` on average."""
    sizes = [2.0 / 4 ** k for k in range(1, 11)]
    cells = positions.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("h"), *[F.floor(F.col(a) / h).alias(f"k{a}") for a in ("x", "y", "z")])
        for h in sizes])).alias("c")).groupBy("c").count()
    shared = cells.groupBy("c.h").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("points"))
    return max((r.h for r in shared.collect() if r.points <= crowd), default=sizes[-1])


def nearest_neighbours(points: DataFrame, start_cell: float | None = None, growth: float = 4.0) -> DataFrame:
    """For ``points(id, lat, lon)``: one row per id with nearest_id and distance_km (ties: smallest id)."""
    spark = points.sparkSession
    shared_dir(spark)
    pts = points.select("id", "lat", "lon").filter(F.col("id").isNotNull())

    # Identical positions: smallest and second smallest id per position.
    first = pts.groupBy("lat", "lon").agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n"))
    second = (pts.join(first, ["lat", "lon"]).filter(F.col("id") != F.col("min_id"))
                 .groupBy("lat", "lon").agg(F.min("id").alias("second_id")))
    positions = (_unit_vectors(first.join(second, ["lat", "lon"], "left"))
                 .withColumn("pos", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    shared = (pts.join(positions.filter(F.col("n") > 1), ["lat", "lon"])
                 .select("id", F.when(F.col("id") == F.col("min_id"), F.col("second_id"))
                                .otherwise(F.col("min_id")).alias("nearest_id"),
                         F.lit(0.0).alias("distance_km")))

    settled = []
    pending = positions.filter(F.col("n") == 1).select("pos", "min_id", "lat", "lon", "x", "y", "z")
    h = start_cell or _first_cell(positions)
    while True:
        grid = positions.select(F.col("pos").alias("c_pos"), F.col("min_id").alias("c_id"),
                                F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                                F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("z").alias("cz"),
                                *[F.floor(F.col(a) / h).alias(f"k{a}") for a in ("x", "y", "z")])
        probe = pending.select("*", F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                                                          for a, b, c in OFFSETS])).alias("_o"))
        probe = probe.select("pos", "min_id", "lat", "lon", "x", "y", "z",
                             *[(F.floor(F.col(a) / h) + F.col("_o")[i]).alias(f"k{a}")
                               for i, a in enumerate(("x", "y", "z"))])
        cand = (probe.join(grid, ["kx", "ky", "kz"]).filter(F.col("pos") != F.col("c_pos"))
                     .select("pos", "min_id",
                             haversine_km("lat", "lon", "c_lat", "c_lon").alias("d"),
                             F.sqrt(F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2)
                                    + F.pow(F.col("z") - F.col("cz"), 2)).alias("chord"), "c_id"))
        best = (cand.groupBy("pos", "min_id")
                    .agg(F.min(F.struct("d", "c_id", "chord")).alias("b"))
                    .select("pos", "min_id", F.col("b.d").alias("d"), F.col("b.c_id").alias("c_id"),
                            F.col("b.chord").alias("chord")))
        final = h >= 2.0
        done = best if final else best.filter(F.col("chord") <= h * 0.999)
        done = done.checkpoint(eager=True)
        settled.append(done.select(F.col("min_id").alias("id"), F.col("c_id").alias("nearest_id"),
                                   F.col("d").alias("distance_km")))
        if final:
            break
        pending = pending.join(done.select("pos"), "pos", "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
        h *= growth
    out = shared
    for part in settled:
        out = out.unionByName(part)
    return out
