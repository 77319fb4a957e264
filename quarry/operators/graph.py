"""Operators over directed weighted edge lists (src, dst, weight).

Shortest paths are a frontier Bellman-Ford: only rows that improved in the
last round are expanded, candidates are reduced to the best one per node
before they meet the state, and every round is written out by
``iterate_to_fixpoint``. Chains are crossed in one step, and a round knows
distances and edge counts only; routes are rebuilt from them at the end. A route
is ranked by (distance, hops, node list), so ties between equal-weight routes are
broken the same way on every run, and zero-weight cycles never win. A candidate
survives only while its weight is below the cap, so every prefix of a reported
route is below the cap too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.chains import contract_chains
from quarry.operators.iterate import iterate_to_fixpoint
from quarry.operators.routes import best_routes
from quarry.session import stage

# A frontier of at most this many bytes is broadcast to the edge join; the size
# was measured in the previous round.
BROADCAST_FRONTIER_BYTES = 32 << 20


class SessionViews:
    """Session views for a loop's cached inputs and its current state.

    ``spark.sql`` with DataFrame arguments drops its temporary views after each
    statement, and dropping a view uncaches the plan behind it; a loop that
    relies on cached edges therefore registers them once under its own name
    and drops the names only after unpersisting.
    """

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        import uuid
        self.spark = spark
        tag = uuid.uuid4().hex[:10]
        self.names = {key: f"quarry_{key}_{tag}" for key in [*frames, "state"]}
        for key, df in frames.items():
            df.createOrReplaceTempView(self.names[key])

    def __getitem__(self, key: str) -> str:
        return self.names[key]

    def bind_state(self, state: DataFrame) -> str:
        state.createOrReplaceTempView(self.names["state"])
        return self.names["state"]

    def drop(self) -> None:
        for name in self.names.values():
            self.spark.catalog.dropTempView(name)


def join_hint(changed_bytes: int) -> str:
    """Broadcasts the frontier, named f in the query, if it is small."""
    return "/*+ BROADCAST(f) */" if changed_bytes <= BROADCAST_FRONTIER_BYTES else ""


class NegativeCycleError(RuntimeError):
    """A route from a source can be made ever cheaper by going round a cycle."""


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, weight, n_lines): one edge per (src, dst), the weight of the
    line with the greatest line_id, and how many valid lines named it."""
    last = F.max_by(F.col("weight"), F.col("line_id")).alias("weight")
    return edges.groupBy("src", "dst").agg(last, F.count(F.lit(1)).alias("n_lines"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """(node, has_out_edges) for every endpoint."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("out")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("out")))).alias("e"))
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.max("e.out").alias("has_out_edges"))


def node_count(edges: DataFrame) -> DataFrame:
    """(n_nodes): exact number of distinct endpoints."""
    return graph_nodes(edges).agg(F.count(F.lit(1)).alias("n_nodes"))


def approx_node_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n_nodes_est): HyperLogLog++ estimate of distinct endpoints in fixed memory."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(F.approx_count_distinct("node", rsd).cast("bigint").alias("n_nodes_est"))


def adjacency_lists(dedup: DataFrame) -> DataFrame:
    """(src, neighbors MAP<dst, weight>, out_degree) from de-duplicated edges."""
    grouped = dedup.groupBy("src").agg(
        F.map_from_entries(F.collect_list(F.struct("dst", "weight"))).alias("neighbors"))
    return grouped.select("src", "neighbors", F.size("neighbors").cast("int").alias("out_degree"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """(node, out_degree, in_degree) over distinct (src, dst) pairs, with one shuffle
    for the distinct pairs and one for the per-node sums."""
    distinct = edges.select("src", "dst").distinct()
    ends = distinct.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"))


#: Edges of one node that stay together. A node with more is split over several keys.
HUB_EDGES = 100_000
#: Rounds after which a search first looks for a cycle among its steps, and again at
#: each doubling.
CYCLE_CHECK_ROUNDS = 64


def split_hubs(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges with ``salt``, nodes with ``salts``), to be joined on (src, salt).

    The edges of a node are dealt to one salt for every HUB_EDGES of them, so that
    a hub's edges lie in several partitions and are joined by several tasks.
    """
    hubs = stage(edges.groupBy("src").agg(F.ceil(F.count("*") / HUB_EDGES).cast("int").alias("salts"))
                 .where("salts > 1"), "hubs")
    salts = F.coalesce("salts", F.lit(1))
    dealt = edges.join(hubs, "src", "left").withColumn("salt", F.pmod(F.xxhash64("dst"), salts).cast("int"))
    return dealt.drop("salts"), nodes.join(hubs.withColumnRenamed("src", "node"), "node", "left") \
        .withColumn("salts", salts)


def _relax(spark: SparkSession, views: "SessionViews", cap: int | None):
    """One round: go one edge on from the changed rows, keep the best candidate per
    (source, node), and take it where it beats the state.

    Candidates rank by (distance, hops). The round is one SQL statement so that
    planning it costs a single analysis.
    """
    below_cap = "" if cap is None else f"WHERE f.distance + e.reach < {int(cap)}"
    rounds = 0

    def step(state: DataFrame, changed_bytes: int) -> DataFrame:
        nonlocal rounds
        rounds += 1
        if rounds >= CYCLE_CHECK_ROUNDS and rounds & (rounds - 1) == 0:
            _fail_on_circular_steps(state)
        state_view, edges_view = views.bind_state(state), views["edges"]
        return spark.sql(f"""
            WITH front AS (
              SELECT source, node, distance, hops, explode(sequence(0, salts - 1)) AS salt
              FROM {state_view} WHERE changed),
            best AS (
              SELECT source, node, min(named_struct('distance', distance, 'hops', hops, 'parent', parent)) AS c
              FROM (SELECT {join_hint(changed_bytes)} f.source, e.dst AS node, f.node AS parent,
                           f.distance + e.weight AS distance, f.hops + e.hops AS hops
                    FROM front f JOIN {edges_view} e ON f.node = e.src AND f.salt = e.salt {below_cap})
              GROUP BY source, node),
            merged AS (
              SELECT s.*, b.c, b.c IS NOT NULL AND (s.distance IS NULL OR b.c.distance < s.distance
                     OR (b.c.distance = s.distance AND b.c.hops < s.hops)) AS better
              FROM {state_view} s LEFT JOIN best b ON s.source = b.source AND s.node = b.node)
            SELECT source, node, salts, IF(better, c.distance, distance) AS distance,
                   IF(better, c.hops, hops) AS hops, IF(better, c.parent, parent) AS parent, better AS changed
            FROM merged""")
    return step


def _fail_on_circular_steps(state: DataFrame) -> None:
    """Raise if steps back to the parent never reach a source, which takes a negative cycle.

    A round doubles the steps, and rows that reach a source drop out. Once none
    does, the rest goes round in circles.
    """
    back = stage(state.where("parent IS NOT NULL").select("source", "node", "parent"), "steps-back")
    left, before = back.count(), None
    while left:
        if left == before:
            _fail_on_cycle({"cycle_source": back.first()["source"]})
        a, b = back.alias("a"), back.alias("b")
        back = stage(a.join(b, (F.col("a.source") == F.col("b.source")) & (F.col("a.parent") == F.col("b.node")))
                     .select("a.source", "a.node", "b.parent"), "steps-back")
        left, before = back.count(), left


def _long_route_metric(n_nodes: int):
    """Observed each round: a source with a changed route of at least as many edges as
    there are nodes, which only a negative cycle allows."""
    return F.max(F.when(F.col("changed") & (F.col("hops") >= n_nodes), F.col("source"))).alias("cycle_source")


def _fail_on_cycle(values: dict) -> None:
    if values["cycle_source"] is not None:
        raise NegativeCycleError(
            f"a negative cycle is reachable from source {values['cycle_source']!r}")


def least_distances(spark: SparkSession, dedup: DataFrame, sources: Sequence[str], work_dir: str,
                    cap: int | None = 5000, resume: bool = True, warm_start: DataFrame | None = None,
                    touched: DataFrame | None = None) -> DataFrame:
    """(source, node, distance, hops) for every node reached from each source.

    The parameters are those of ``shortest_paths``. The loop runs on the graph with
    contracted chains; their inner nodes are filled in at the end.
    """
    outer, inner = contract_chains(dedup.select("src", "dst", "weight"), sources)
    nodes = graph_nodes(dedup).select("node")
    n_nodes = nodes.count()
    ends = nodes.join(inner, "node", "left_anti").unionByName(
        spark.createDataFrame([(s,) for s in sources], "node string")).distinct()
    salted, ends = split_hubs(outer, ends)
    seeds = ends.select(F.explode(F.array(*map(F.lit, sources))).alias("source"), "node", "salts")
    start = F.col("source") == F.col("node")
    first = F.when(start, F.lit(0))
    if warm_start is None:
        distance, hops, changed = first, first, start
    else:
        heads = touched.join(inner, "node", "left").select(F.coalesce("head", "node").alias("node"))
        seeds = seeds.join(warm_start.select("source", "node", "distance", "hops"), ["source", "node"], "left").join(
            heads.distinct().withColumn("dirty", F.lit(True)), "node", "left")
        distance, hops = first.otherwise(F.col("distance")), first.otherwise(F.col("hops"))
        changed = start | (F.col("distance").isNotNull() & F.coalesce("dirty", F.lit(False)))
    initial = seeds.select("source", "node", "salts", distance.cast("bigint").alias("distance"),
                           hops.cast("int").alias("hops"), F.lit(None).cast("string").alias("parent"),
                           changed.alias("changed"))
    edges = salted.repartition("src", "salt").persist()
    views = SessionViews(spark, edges=edges)
    row_bytes = F.octet_length("source") + F.octet_length("node") + 100
    try:
        state, _ = iterate_to_fixpoint(spark, initial, _relax(spark, views, cap), ["source", "node"], row_bytes,
                                       work_dir, metrics=[_long_route_metric(n_nodes)], check=_fail_on_cycle,
                                       resume=resume)
    finally:
        edges.unpersist()
        views.drop()
    outside = state.where("distance IS NOT NULL").select("source", "node", "distance", "hops")
    o, i = outside.alias("o"), inner.alias("i")
    on_way = F.col("o.node") == F.col("i.head")
    if cap is not None:
        on_way &= F.col("o.distance") + F.col("i.reach") < cap
    inside = o.join(i, on_way).select("o.source", "i.node", (F.col("o.distance") + F.col("i.weight")).alias("distance"),
                                      (F.col("o.hops") + F.col("i.hops")).alias("hops"))
    return outside.unionByName(inside)


def shortest_paths(spark: SparkSession, dedup: DataFrame, sources: Sequence[str],
                   work_dir: str, cap: int | None = 5000, resume: bool = True,
                   warm_start: DataFrame | None = None,
                   touched: DataFrame | None = None) -> DataFrame:
    """(source, node, distance, hops, path) for every node reached from each source.

    ``dedup`` has one (src, dst, weight) per edge; pass a table or a staged result,
    since it is read several times. A source is reported with distance 0 and the
    route [source]. Raises ``NegativeCycleError`` when a reachable cycle keeps
    lowering a distance. Calling again with the same ``work_dir`` and ``resume``
    continues from the last written round.

    ``warm_start`` is the result of an earlier run on a graph that has since
    only gained edges or lowered weights; ``touched`` holds the nodes (column
    ``node``) whose out-edges changed. Relaxation then starts from those nodes
    only, since no distance can have grown.
    """
    reached = stage(least_distances(spark, dedup, sources, work_dir, cap, resume, warm_start, touched), "distances")
    return best_routes(reached, dedup)


def paths_within_hops(spark: SparkSession, dedup: DataFrame, sources: Sequence[str], max_hops: int,
                      work_dir: str, cap: int | None = 5000) -> DataFrame:
    """``shortest_paths`` over routes of at most ``max_hops`` edges.

    Round k holds the best routes of up to k edges. The best route to a node need not
    go on from the best one to the node before, which may have too many edges, so
    every row keeps its own route, of ``max_hops`` edges at most.
    """
    edges = dedup.select("src", "dst", F.col("weight").cast("bigint").alias("weight")).repartition("src").persist()
    nodes = graph_nodes(dedup).select("node").unionByName(
        spark.createDataFrame([(s,) for s in sources], "node string")).distinct()
    start = F.col("source") == F.col("node")
    initial = nodes.select(F.explode(F.array(*map(F.lit, sources))).alias("source"), "node").select(
        "source", "node", F.when(start, F.lit(0)).cast("bigint").alias("distance"),
        F.when(start, F.lit(0)).alias("hops"), F.when(start, F.array("node")).alias("path"), start.alias("changed"))
    views = SessionViews(spark, edges=edges)
    below_cap = "" if cap is None else f"WHERE f.distance + e.weight < {int(cap)}"

    def step(state: DataFrame, changed_bytes: int) -> DataFrame:
        view = views.bind_state(state)
        return spark.sql(f"""
            WITH best AS (
              SELECT source, node, min(named_struct('distance', distance, 'hops', hops, 'path', path)) AS c
              FROM (SELECT {join_hint(changed_bytes)} f.source, e.dst AS node, f.distance + e.weight AS distance,
                           f.hops + 1 AS hops, array_append(f.path, e.dst) AS path
                    FROM (SELECT * FROM {view} WHERE changed) f JOIN {views["edges"]} e ON f.node = e.src {below_cap})
              GROUP BY source, node),
            merged AS (
              SELECT s.*, b.c, b.c IS NOT NULL AND (s.distance IS NULL OR
                     b.c < named_struct('distance', s.distance, 'hops', s.hops, 'path', s.path)) AS better
              FROM {view} s LEFT JOIN best b ON s.source = b.source AND s.node = b.node)
            SELECT source, node, IF(better, c.distance, distance) AS distance, IF(better, c.hops, hops) AS hops,
                   IF(better, c.path, path) AS path, better AS changed
            FROM merged""")

    row_bytes = F.octet_length(F.array_join("path", "")).cast("bigint") + 16 * F.size("path") + 100
    try:
        state, _ = iterate_to_fixpoint(spark, initial, step, ["source", "node"], row_bytes, work_dir,
                                       max_rounds=max_hops, resume=False)
    finally:
        edges.unpersist()
        views.drop()
    return state.where(F.col("distance").isNotNull()).drop("changed")


def best_routes_by_hops(spark: SparkSession, dedup: DataFrame, source: str, work_dir: str,
                        cap: int | None = 5000) -> DataFrame:
    """(node, hops, distance, path): the best route for each number of edges that allows a shorter one.

    A row's route is shorter than all routes to its node with fewer edges; of
    equally long ones with as many edges it is the least node list. Only such routes
    can be parts of others, so round k goes on from the rows that round k - 1 found.
    The state keeps distances; routes are written once, by the round that finds them.
    """
    edges = dedup.select("src", "dst", F.col("weight").cast("bigint").alias("weight"))
    salted, nodes = split_hubs(edges, graph_nodes(dedup).select("node").unionByName(
        spark.createDataFrame([(source,)], "node string")).distinct())
    salted = salted.repartition("src", "salt").persist()
    start = F.col("node") == source
    initial = nodes.select("node", "salts", F.when(start, F.lit(0)).cast("bigint").alias("distance"),
                           F.when(start, F.array("node")).alias("path"), start.alias("changed"))
    views = SessionViews(spark, edges=salted)
    below_cap = "" if cap is None else f"WHERE f.distance + e.weight < {int(cap)}"
    found, rounds = f"{work_dir.rstrip('/')}/found", 0

    def keep(state: DataFrame) -> None:
        state.where("changed").select("node", F.lit(rounds).alias("hops"), "distance", "path") \
            .write.parquet(f"{found}/round={rounds}")

    def step(state: DataFrame, changed_bytes: int) -> DataFrame:
        nonlocal rounds
        keep(state)
        rounds += 1
        view = views.bind_state(state)
        return spark.sql(f"""
            WITH front AS (
              SELECT node, distance, path, explode(sequence(0, salts - 1)) AS salt FROM {view} WHERE changed),
            best AS (
              SELECT node, min(named_struct('distance', distance, 'path', path)) AS c
              FROM (SELECT {join_hint(changed_bytes)} e.dst AS node, f.distance + e.weight AS distance,
                           array_append(f.path, e.dst) AS path
                    FROM front f JOIN {views["edges"]} e ON f.node = e.src AND f.salt = e.salt {below_cap})
              GROUP BY node),
            merged AS (
              SELECT s.*, b.c, b.c IS NOT NULL AND (s.distance IS NULL OR b.c.distance < s.distance) AS better
              FROM {view} s LEFT JOIN best b ON s.node = b.node)
            SELECT node, salts, IF(better, c.distance, distance) AS distance, IF(better, c.path, NULL) AS path,
                   better AS changed
            FROM merged""")

    # A route that comes back to a node with less weight than before went round a negative cycle.
    back = F.array_contains(F.slice("path", F.lit(1), F.size("path") - 1), F.col("node"))
    circular = F.max(F.when(F.col("changed") & back, F.lit(source))).alias("cycle_source")
    row_bytes = F.octet_length(F.array_join("path", "")).cast("bigint") + 16 * F.size("path") + 100
    try:
        iterate_to_fixpoint(spark, initial, step, ["node"], row_bytes, work_dir, metrics=[circular],
                            check=_fail_on_cycle, resume=False)
    finally:
        salted.unpersist()
        views.drop()
    return spark.read.schema("node string, hops int, distance bigint, path array<string>").option(
        "recursiveFileLookup", True).parquet(found)


def single_source_routes(spark: SparkSession, dedup: DataFrame, source: str, work_dir: str,
                         cap: int | None = 5000, resume: bool = True,
                         warm_start: DataFrame | None = None,
                         touched: DataFrame | None = None) -> DataFrame:
    """(node, reachable, distance, hops, path) for every endpoint except ``source``;
    unreachable nodes have NULL distance and hops and an empty path."""
    prior = None
    if warm_start is not None:
        prior = warm_start.where(F.col("reachable")).select(
            F.lit(source).alias("source"), "node", "distance", "hops", "path")
    reached = shortest_paths(spark, dedup, [source], work_dir, cap, resume=resume,
                             warm_start=prior, touched=touched).drop("source")
    nodes = graph_nodes(dedup).select("node").where(F.col("node") != source)
    joined = nodes.join(reached, "node", "left")
    return joined.select(
        "node", F.col("distance").isNotNull().alias("reachable"), "distance", "hops",
        F.coalesce(F.col("path"), F.array().cast("array<string>")).alias("path"))


def route_report(routes: DataFrame) -> DataFrame:
    """(node, distance, path, line) with -1 and '' for unreachable nodes;
    line is 'node,distance,a-b-c' or 'node,-1'."""
    path = F.array_join("path", "-")
    distance = F.coalesce(F.col("distance"), F.lit(-1).cast("bigint"))
    line = F.when(F.col("reachable"), F.concat_ws(",", "node", distance.cast("string"), path)) \
        .otherwise(F.concat_ws(",", "node", F.lit("-1")))
    return routes.select("node", distance.alias("distance"), path.alias("path"), line.alias("line"),
                         F.col("reachable"))


def report_order():
    """Reachable nodes by distance then node, unreachable nodes last."""
    return [F.col("reachable").desc(), F.col("distance"), F.col("node")]


def parent_edges(routes: DataFrame, dedup: DataFrame) -> DataFrame:
    """(node, parent, weight): the last edge of each reached node's route."""
    with_parent = routes.where(F.col("hops") >= 1).select(
        "node", F.element_at("path", -2).alias("parent"))
    e = dedup.select(F.col("src").alias("parent"), F.col("dst").alias("node"), "weight")
    return with_parent.join(e, ["parent", "node"]).select("node", "parent", "weight")


def bfs_hops(spark: SparkSession, edges: DataFrame, source: str, work_dir: str,
             resume: bool = True) -> DataFrame:
    """(node, hops): least number of edges from ``source`` to each reachable node."""
    links = edges.select("src", "dst").distinct().withColumn("weight", F.lit(0))
    reached = least_distances(spark, links, [source], work_dir, None, resume)
    return reached.where(F.col("node") != source).select("node", "hops")
