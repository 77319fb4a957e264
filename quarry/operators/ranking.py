"""PageRank by power iteration.

Rank that reaches a node without outgoing edges is spread evenly over all nodes,
just like the share that every node gets anyway. It therefore scales all ranks
alike, and the iteration can leave it out and bring the sum to one at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import graph_nodes
from quarry.session import stage

DAMPING = 0.85
#: Steps between two checks, taken in one job.
STEPS = 4
#: The iteration ends when no rank changes by more than this share of itself in a step.
TOLERANCE = 1e-4


def page_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(node, rank) for every endpoint of ``edges`` (src, dst); ranks sum to one.

    A node passes its rank on in equal parts over its distinct edges, self-loops
    included. What is still missing after a step that changes a rank by the share t
    is about t * damping / (1 - damping) of it.
    """
    links = edges.select("src", "dst").distinct()
    out = links.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("share"))
    links = stage(links.join(out, "src"), "rank-links")
    nodes = stage(graph_nodes(links).select("node"), "rank-nodes")
    ranks = nodes.select("node", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before"))
    change = 1.0
    while change > tolerance:
        for _ in range(STEPS):
            received = links.join(ranks, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("rank") * F.col("share")).alias("received"))
            ranks = ranks.select("node", F.col("rank").alias("before")).join(received, "node", "left").select(
                "node", (1 + F.coalesce("received", F.lit(0.0))).alias("rank"), "before")
        ranks = stage(ranks, "ranks")
        total, change = ranks.agg(F.sum("rank"), F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()
        if total is None:
            return ranks.select("node", "rank")
    return ranks.select("node", (F.col("rank") / total).alias("rank"))
