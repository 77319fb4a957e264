"""Connected components of an undirected graph in logarithmic rounds.

Alternates two rewrites of the edge set until it no longer changes. The large
star links every neighbour above a node to the least node around it, the small
star links every neighbour below a node (and the node) to the least of them.
Both keep connectivity, and together they turn each component into a star
around its least node. A hub's edges are never gathered: a node's least
neighbour is a pre-aggregated minimum that is joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """The least ``dst`` of each ``src``.

    The rebalance keeps the aggregate's partitioning from being reused by the
    join that follows, so that adaptive execution may split a hub's edges.
    """
    return edges.groupBy("src").agg(F.min("dst").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = F.least("src", "least")
    return (both.join(_least_neighbour(both), "src").where("dst > src")
            .select(F.col("dst").alias("src"), least.alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the greater node to the lesser one."""
    least = _least_neighbour(edges)
    moved = (edges.join(least, "src").where("dst > least")
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.union(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its least node.

    ``edges`` has two columns of one orderable type, taken by position. Edge
    direction, repeats, self-loops and edges with a null end do not matter; a
    node that has only self-loops is a component of its own.
    """
    a, b = edges.columns
    pairs = stage(edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "component-edges")
    stars, before = pairs.where("src > dst"), None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        stars = stage(_small_star(stage(_large_star(stars), "large-star")), "small-star")
    linked = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = stars.select("dst").union(pairs.where("src = dst").select("dst")).distinct()
    alone = roots.join(stars.select("src"), F.col("dst") == F.col("src"), "left_anti")
    return linked.union(alone.select("dst", "dst"))
