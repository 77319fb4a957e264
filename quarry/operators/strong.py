"""Strongly connected components by forward and backward reachability.

Every node takes the least node that reaches it as its colour. The nodes of a
colour that also reach back to it form a component; all colours are searched at
once. What is left is searched again. Nodes without an edge in or out cannot lie
on a cycle and are trimmed before each pass, and chains count as one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.chains import contract_chains
from quarry.operators.graph import SessionViews, graph_nodes, join_hint, split_hubs
from quarry.operators.iterate import iterate_to_fixpoint
from quarry.session import scratch_path, stage


def least_label_before(spark: SparkSession, labels: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the least label of a node and of all nodes that reach it.

    ``labels`` has a row (node, label) for each node, null where it has none, and
    ``edges`` has (src, dst).
    """
    salted, nodes = split_hubs(edges, labels)
    links = salted.repartition("src", "salt").persist()
    views = SessionViews(spark, links=links)

    def step(state: DataFrame, changed_bytes: int) -> DataFrame:
        view = views.bind_state(state)
        return spark.sql(f"""
            WITH front AS (
              SELECT node, label, explode(sequence(0, salts - 1)) AS salt FROM {view} WHERE changed),
            best AS (
              SELECT {join_hint(changed_bytes)} e.dst AS node, min(f.label) AS label
              FROM front f JOIN {views["links"]} e ON f.node = e.src AND f.salt = e.salt GROUP BY e.dst)
            SELECT s.node, s.salts, least(s.label, b.label) AS label,
                   b.label IS NOT NULL AND (s.label IS NULL OR b.label < s.label) AS changed
            FROM {view} s LEFT JOIN best b ON s.node = b.node""")

    initial = nodes.select("node", "salts", "label", F.col("label").isNotNull().alias("changed"))
    try:
        state, _ = iterate_to_fixpoint(spark, initial, step, ["node"], F.octet_length("node") * 2 + 60,
                                       scratch_path(spark, "labels"), resume=False)
    finally:
        links.unpersist()
        views.drop()
    return state.select("node", "label")


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without edges at nodes that lack an edge in or out."""
    left, before = links.count(), None
    while left and left != before:
        before = left
        links = stage(links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                      .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                      .select("src", "dst"), "trimmed-links")
        left = links.count()
    return links


def strong_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every endpoint of ``edges`` (src, dst).

    Two nodes share a component if each can be reached from the other; component is
    its least node. Repeated edges and self-loops change nothing.
    """
    links = stage(edges.select("src", "dst").where("src != dst").distinct().withColumn("weight", F.lit(0)), "links")
    outer, inner = contract_chains(links)
    _, from_end = contract_chains(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    rest = _trimmed(stage(outer.select("src", "dst").where("src != dst").distinct(), "outer-links"))
    found = stage(links.select(F.col("src").alias("node"), F.col("src").alias("root")).limit(0), "components")
    while not rest.isEmpty():
        nodes = graph_nodes(rest).select("node")
        colours = stage(least_label_before(spark, nodes.withColumn("label", F.col("node")), rest), "colours")
        back = (rest.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "other"), "dst")
                .where("colour = other").select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        roots = colours.withColumn("label", F.when(F.col("node") == F.col("label"), F.col("label")))
        done = stage(least_label_before(spark, roots, stage(back, "links-back")).where("label IS NOT NULL")
                     .toDF("node", "root"), "components")
        found = found.unionByName(done)
        rest = _trimmed(stage(rest.join(done.select(F.col("node").alias("src")), "src", "left_anti")
                              .join(done.select(F.col("node").alias("dst")), "dst", "left_anti")
                              .select("src", "dst"), "links-left"))

    def root_of(end: str):
        return F.coalesce(f"{end}_root", end)

    chained = (inner.select("node", "head").join(from_end.select("node", F.col("head").alias("end")), "node")
               .join(found.toDF("head", "head_root"), "head", "left").join(found.toDF("end", "end_root"), "end", "left")
               .where(root_of("head") == root_of("end")).select("node", root_of("head").alias("root")))
    members = stage(graph_nodes(edges).select("node").join(found.unionByName(chained), "node", "left")
                    .select("node", F.coalesce("root", "node").alias("root")), "component-members")
    names = members.groupBy("root").agg(F.min("node").alias("component"))
    return members.join(names, "root").select("node", "component")
