"""Graph queries over ``edge_lines``: edge tables, node profiles and routes.

Edges come from lines ``src,dst,weight``. Ids are text, compared byte for
byte, so ' N5' and 'N5' are different nodes. A repeated (src, dst) keeps the
weight of its line with the greatest line_id. Route queries use source 'N0'
and cap 5000 unless told otherwise: a route qualifies while the weight of
every prefix is below the cap, and nodes without one are unreachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.components import connected_components
from quarry.operators.ranking import page_rank
from quarry.operators.strong import strong_components
from quarry.plans.ingest import ingest_edges
from quarry.plans.layout_sql import VALID_EDGES_SQL
from quarry.session import scratch_path, stage
from quarry.sources.layouts import EDGES, malformed_rows, typed_rows
from quarry.sources.sinks import content_mark, is_complete, write_table, write_text_report

SOURCE = "N0"
CAP = 5000
HOP_LIMIT = 3
HUB_SOURCES = tuple(f"N{i}" for i in range(32))


def valid_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_edges(spark, tables_dir)


def staged_edges(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """De-duplicated edges written once under ``work_dir``, so route rounds read
    a small table instead of re-parsing the raw lines."""
    path = f"{work_dir}/edges"
    write_table(G.deduplicate_edges(valid_edges(spark, tables_dir)), path, mode="overwrite")
    return spark.read.parquet(path)


def deduplicated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, weight, n_lines), one row per (src, dst)."""
    return G.deduplicate_edges(valid_edges(spark, tables_dir))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.graph_nodes(valid_edges(spark, tables_dir))


def graph_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_count(valid_edges(spark, tables_dir))


def approx_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.approx_node_count(valid_edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency_lists(deduplicated_edges(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_degrees(valid_edges(spark, tables_dir))


def single_source_shortest_paths(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                                 cap: int | None = CAP) -> DataFrame:
    """(node, reachable, distance, hops, path) for every node except the source."""
    work = scratch_path(spark, "shortest_paths")
    return G.single_source_routes(spark, staged_edges(spark, tables_dir, work), source,
                                  f"{work}/rounds", cap, resume=False)


def shortest_paths_report(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                          cap: int | None = CAP) -> DataFrame:
    """(node, distance, path, line) with -1 and '' for unreachable nodes."""
    routes = single_source_shortest_paths(spark, tables_dir, source, cap)
    return G.route_report(routes).drop("reachable")


def shortest_path_tree(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                       cap: int | None = CAP) -> DataFrame:
    """(node, parent, weight): the last edge of every reached node's route."""
    work = scratch_path(spark, "shortest_path_tree")
    dedup = staged_edges(spark, tables_dir, work)
    routes = G.shortest_paths(spark, dedup, [source], f"{work}/rounds", cap, resume=False)
    return G.parent_edges(routes.where(F.col("node") != source), dedup)


def shortest_paths_within_hops(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                               k: int = HOP_LIMIT, cap: int | None = CAP) -> DataFrame:
    """(node, distance, hops, path) over routes of at most k edges."""
    work = scratch_path(spark, "shortest_paths_within_hops")
    dedup = staged_edges(spark, tables_dir, work)
    routes = G.paths_within_hops(spark, dedup, [source], k, f"{work}/rounds", cap)
    return routes.where(F.col("node") != source).select("node", "distance", "hops", "path")


def route_report_by_hops(spark: SparkSession, tables_dir: str, source: str = SOURCE,
                         cap: int | None = CAP) -> DataFrame:
    """(node, hops, distance, path): a node's best route for each number of edges that allows a shorter one.

    A node's row with the most hops up to k is its best route of at most k edges.
    Nodes without a route have one row, with -1, -1 and ''. The rows are also written
    as a text report, ordered by node and hops, under the checkpoint folder.
    """
    work = scratch_path(spark, "route_report_by_hops")
    dedup = staged_edges(spark, tables_dir, work)
    routes = G.best_routes_by_hops(spark, dedup, source, work, cap)
    nodes = G.graph_nodes(dedup).select("node").where(F.col("node") != source)
    none = F.lit(-1)
    rows = stage(nodes.join(routes, "node", "left").select(
        "node", F.coalesce("hops", none).alias("hops"), F.coalesce("distance", none.cast("bigint")).alias("distance"),
        F.coalesce(F.array_join("path", "-"), F.lit("")).alias("path")), "routes-by-hops")
    write_text_report(rows, F.concat_ws(",", *rows.columns), ["node", "hops"], f"{work}/report")
    return rows


def multi_source_shortest_paths(spark: SparkSession, tables_dir: str,
                                sources: tuple[str, ...] = HUB_SOURCES,
                                cap: int | None = CAP) -> DataFrame:
    """(source, node, distance, hops, path) for each source and each node it reaches."""
    work = scratch_path(spark, "multi_source_shortest_paths")
    dedup = staged_edges(spark, tables_dir, work)
    routes = G.shortest_paths(spark, dedup, list(sources), f"{work}/rounds", cap,
                              resume=False)
    return routes.where(F.col("node") != F.col("source"))


def bfs_hop_distances(spark: SparkSession, tables_dir: str, source: str = SOURCE) -> DataFrame:
    """(node, hops): least number of edges from the source, weights ignored."""
    edges = stage(valid_edges(spark, tables_dir).select("src", "dst").distinct(), "links")
    return G.bfs_hops(spark, edges, source,
                      scratch_path(spark, "bfs_hop_distances"), resume=False)


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, component) with the least node id of each undirected component."""
    return connected_components(valid_edges(spark, tables_dir).select("src", "dst"))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, component): nodes that can reach each other, named for the least of them."""
    return strong_components(spark, valid_edges(spark, tables_dir).select("src", "dst"))


def node_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, rank): how important a node is by the importance of those that link to it."""
    return page_rank(valid_edges(spark, tables_dir))


def shortest_paths_job(spark: SparkSession, edge_raw: DataFrame, output_dir: str,
                       source: str = SOURCE, cap: int | None = CAP) -> None:
    """Edge lines to the ordered route report, as one text file.

    ``output_dir`` receives ``quarantine`` (malformed lines), ``report``, and a
    work folder with the edges and the state of each round. The work folder is
    named for the input's content, the source and the cap: a run that was
    stopped goes on from its last finished round, and any other run starts anew.
    """
    out = output_dir.rstrip("/")
    work = f"{out}/work-{content_mark(edge_raw, source, cap)}"
    write_table(malformed_rows(edge_raw, EDGES), f"{out}/quarantine", mode="overwrite")
    if not is_complete(spark, f"{work}/edges"):
        write_table(G.deduplicate_edges(typed_rows(edge_raw, EDGES)), f"{work}/edges",
                    mode="overwrite")
    dedup = spark.read.parquet(f"{work}/edges")
    routes = G.single_source_routes(spark, dedup, source, f"{work}/rounds", cap)
    write_text_report(G.route_report(routes), "line", G.report_order(), f"{out}/report",
                      mode="overwrite", single_file=True)


_E = f"(SELECT src, dst, weight, line_id FROM ({VALID_EDGES_SQL}))"
_DEDUP = f"SELECT src, dst, arg_max(weight, line_id) AS weight FROM {_E} GROUP BY src, dst"
_NODES = f"SELECT src AS node FROM {_E} UNION SELECT dst FROM {_E}"
# Enough rounds for the longest best route of the sample tables, chains included;
# each round keeps the best (distance, hops, path) per node.
_ROUNDS = 200


def _routes_sql(sources: str, rounds: int = _ROUNDS, cap: int = CAP) -> str:
    return f"""
WITH RECURSIVE
e AS ({_DEDUP}),
v AS ({_NODES}),
moves AS (SELECT src, dst, weight::BIGINT AS weight, [dst] AS step FROM e
          UNION ALL SELECT node, node, 0, []::VARCHAR[] FROM v),
st(r, source, node, b) AS (
  SELECT 0, s, s, {{'d': 0::BIGINT, 'h': 0::BIGINT, 'p': [s]}} FROM (SELECT unnest({sources}) AS s)
  UNION ALL
  SELECT r + 1, source, dst, min({{'d': b.d + weight, 'h': b.h + len(step), 'p': b.p || step}})
  FROM st JOIN moves ON node = src
  WHERE r < {rounds} AND b.d + weight < {cap}
  GROUP BY r, source, dst)
SELECT source, node, b.d AS distance, CAST(b.h AS INTEGER) AS hops, b.p AS path
FROM st WHERE r = {rounds}
"""


_SSSP = _routes_sql(f"['{SOURCE}']")

DEDUPLICATED_EDGES_SQL = (f"SELECT src, dst, arg_max(weight, line_id) AS weight, "
                          f"count(*)::BIGINT AS n_lines FROM {_E} GROUP BY src, dst")

GRAPH_NODES_SQL = f"""
SELECT node, bool_or(o) AS has_out_edges
FROM (SELECT src AS node, true AS o FROM {_E} UNION ALL SELECT dst, false FROM {_E})
GROUP BY node
"""

GRAPH_NODE_COUNT_SQL = f"SELECT count(*)::BIGINT AS n_nodes FROM ({_NODES})"

ADJACENCY_LISTS_SQL = f"""
SELECT src, map_from_entries(list(struct_pack(k := dst, v := weight))) AS neighbors,
       count(*)::INTEGER AS out_degree
FROM ({_DEDUP}) GROUP BY src
"""

NODE_DEGREES_SQL = f"""
WITH d AS (SELECT DISTINCT src, dst FROM {_E})
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
FROM (SELECT src AS node, 1 AS o, 0 AS i FROM d UNION ALL SELECT dst, 0, 1 FROM d)
GROUP BY node
"""

SINGLE_SOURCE_SHORTEST_PATHS_SQL = f"""
WITH r AS ({_SSSP})
SELECT v.node, r.node IS NOT NULL AS reachable, r.distance, r.hops,
       coalesce(r.path, []::VARCHAR[]) AS path
FROM ({_NODES}) v LEFT JOIN r ON v.node = r.node WHERE v.node <> '{SOURCE}'
"""

SHORTEST_PATHS_REPORT_SQL = f"""
SELECT node, coalesce(distance, -1)::BIGINT AS distance, array_to_string(path, '-') AS path,
       CASE WHEN reachable THEN node || ',' || distance || ',' || array_to_string(path, '-')
            ELSE node || ',-1' END AS line
FROM ({SINGLE_SOURCE_SHORTEST_PATHS_SQL})
"""

SHORTEST_PATH_TREE_SQL = f"""
SELECT r.node, r.path[len(r.path) - 1] AS parent, e.weight
FROM ({_SSSP}) r JOIN ({_DEDUP}) e ON e.src = r.path[len(r.path) - 1] AND e.dst = r.node
WHERE r.node <> '{SOURCE}'
"""

SHORTEST_PATHS_WITHIN_HOPS_SQL = f"""
SELECT node, distance, hops, path FROM ({_routes_sql(f"['{SOURCE}']", HOP_LIMIT)})
WHERE node <> '{SOURCE}'
"""

# Round r holds the best route of exactly r edges to each node.
ROUTE_REPORT_BY_HOPS_SQL = f"""
WITH RECURSIVE
e AS ({_DEDUP}),
st(r, node, b) AS (
  SELECT 0, '{SOURCE}', {{'d': 0::BIGINT, 'p': ['{SOURCE}']}}
  UNION ALL
  SELECT r + 1, dst, min({{'d': b.d + weight, 'p': b.p || [dst]}})
  FROM st JOIN e ON node = src WHERE r < {_ROUNDS} AND b.d + weight < {CAP} GROUP BY r, dst),
f AS (SELECT *, min(b.d) OVER (PARTITION BY node ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM st)
SELECT v.node, coalesce(r, -1)::INTEGER AS hops, coalesce(b.d, -1)::BIGINT AS distance,
       coalesce(array_to_string(b.p, '-'), '') AS path
FROM ({_NODES}) v LEFT JOIN (SELECT * FROM f WHERE before IS NULL OR b.d < before) f ON v.node = f.node
WHERE v.node <> '{SOURCE}'
"""

MULTI_SOURCE_SHORTEST_PATHS_SQL = f"""
SELECT * FROM ({_routes_sql("[" + ", ".join(f"'{s}'" for s in HUB_SOURCES) + "]")})
WHERE node <> source
"""

BFS_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst FROM {_E}),
b(node, hops) AS (SELECT '{SOURCE}', 0
                  UNION SELECT dst, hops + 1 FROM b JOIN e ON node = src WHERE hops < {_ROUNDS})
SELECT node, min(hops)::INTEGER AS hops FROM b WHERE node <> '{SOURCE}' GROUP BY node
"""
