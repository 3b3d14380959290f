"""Connected components of a graph by alternating large-star and small-star steps.

A large-star step joins every node's larger neighbours to the smallest node it knows; a small-star
step does the same with its smaller neighbours and itself.  Both keep the components, and repeated
they turn each one into a star around its smallest node.  Minima are aggregated before they are
joined back, so a node with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with ``m``, the smallest node among u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, "u")


def large_star(edges: DataFrame) -> DataFrame:
    near = _with_smallest(_both_ways(edges))
    return near.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from larger to smaller nodes."""
    near = _with_smallest(edges)
    moved = near.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(near.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); a component is named by its smallest node.

    Nodes without edges do not appear.  Loops, repeated edges and edges with a null end are ignored.
    The edges are checkpointed after every round, so ``spark.checkpoint.dir`` must be set.
    """
    now = (
        edges.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == mark or state[0] == 0:
            break
        mark = state
        now = small_star(large_star(now)).checkpoint()
    roots = now.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
