"""Connected components of a large graph, with joins and grouped minima only.

Alternating stars: in the large-star step every node hands its smallest
neighbour to its larger neighbours, in the small-star step to its smaller
ones.  The edges turn into one star per component around its smallest node in
a logarithmic number of steps.  A node's neighbours are never gathered, so a
node with a third of all edges is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetcraft.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(u, v)``.

    The component is its smallest node.  Self-links, repeated links and either
    direction are allowed; a null end links nothing; no edges give no rows,
    and a node that has only a self-link is left out.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = scratch.keep(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        edges = scratch.keep(_small_star(_large_star(edges)), "stars")
