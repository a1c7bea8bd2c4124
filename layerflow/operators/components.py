"""Connected components of a graph too large for one machine.

The graph is contracted by alternating two steps until it no longer changes.  In the first, every node
links its larger neighbours to the smallest node it knows; in the second, it links its smaller neighbours
and itself to the smallest of them.  Connectivity never changes and the edges end as stars around the
smallest node of each component, after a number of rounds that grows with the logarithm of the longest
chain.  Both steps are a grouped minimum, partly computed before its shuffle, and an equi-join that
adaptive execution can split, so a node linked to a large share of all others is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.session import shared_dir


def link_components(links: DataFrame) -> DataFrame:
    """``id, label`` for each node of ``links(a, b)`` that is linked to a smaller one.

    ``label`` is the smallest id of the component.  Nodes that are themselves the smallest, and ids
    without a link, are left out.  Links with a null end link nothing.
    """
    shared_dir(links.sparkSession)
    edges = (links.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("label")).distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("label").alias("id"), F.col("id").alias("label")))
        lowest = both.groupBy("id").agg(F.least(F.min("label"), F.first("id")).alias("low"))
        raised = (both.filter(F.col("label") > F.col("id")).join(lowest, "id")
                      .select(F.col("label").alias("id"), F.col("low").alias("label")).distinct())
        lowest = raised.groupBy("id").agg(F.min("label").alias("low"))
        edges = (raised.join(lowest, "id")
                       .select(F.explode(F.array(F.struct("id", F.col("low").alias("label")),
                                                 F.struct(F.col("label").alias("id"), F.col("low").alias("label"))))
                               .alias("e")).select("e.*")
                       .filter(F.col("id") != F.col("label")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "label"))).first()
        if now == state:
            return edges
        state = now


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels from ``edges(id, key)``: one row per id with ``label``, the smallest id in its component.

    Ids that share a key are linked.  Each id is linked to the smallest id of its key only, so a popular
    key costs one link per id and not one per pair.
    """
    edges = edges.select("id", "key").distinct()
    first = edges.groupBy("key").agg(F.min("id").alias("b"))
    labels = link_components(edges.join(first, "key").select(F.col("id").alias("a"), "b"))
    return edges.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
