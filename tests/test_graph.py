# Edge lines below are made up for these tests.
import heapq
import itertools

import pytest
from pyspark.sql import functions as F

from support import raw_lines
from quarry.operators import graph as G
from quarry.operators.ranking import page_rank
from quarry.operators.strong import strong_components
from quarry.operators.components import connected_components
from quarry.sources.layouts import EDGES, typed_rows


def dedup(spark, lines):
    return G.deduplicate_edges(typed_rows(raw_lines(spark, lines), EDGES))


def report(spark, tmp_path, lines, source="N0", cap=5000):
    routes = G.single_source_routes(spark, dedup(spark, lines), source,
                                    str(tmp_path / "w"), cap, resume=False)
    return [r.line for r in G.route_report(routes).orderBy(*G.report_order()).collect()]


CASES = [
    (["N0,N1,4", "N0,N2,1", "N2,N1,2", "N1,N3,5", "N4,N0,1"],
     ["N2,1,N0-N2", "N1,3,N0-N2-N1", "N3,8,N0-N2-N1-N3", "N4,-1"]),
    (["N0,A,4999", "A,B,1"], ["A,4999,N0-A", "B,-1"]),
    (["N0,A,1", "N0,A,9"], ["A,9,N0-A"]),
    (["N0,A,1", "N0,B,1", "A,C,1", "B,C,1"], ["A,1,N0-A", "B,1,N0-B", "C,2,N0-A-C"]),
    (["A,N0,1", "A,B,1"], ["A,-1", "B,-1"]),
    (["N0,A,1", "A,B,0", "B,A,0"], ["A,1,N0-A", "B,1,N0-A-B"]),
    (["N0,A,2", "N0,B,5", "B,A,-4"], ["A,1,N0-B-A", "B,5,N0-B"]),
    (["N0,A,1", "X,Y,-3"], ["A,1,N0-A", "X,-1", "Y,-1"]),
]


@pytest.mark.parametrize("lines,expected", CASES)
def test_route_report_cases(spark, tmp_path, lines, expected):
    assert report(spark, tmp_path, lines) == expected


def test_negative_cycle_fails(spark, tmp_path):
    with pytest.raises(G.NegativeCycleError):
        report(spark, tmp_path, ["N0,A,1", "A,B,-2", "B,A,1"])


def dijkstra(edges, source, cap):
    """Reference: least (distance, hops, path) per node for non-negative weights."""
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    best = {source: (0, 0, [source])}
    heap = [(0, 0, [source])]
    while heap:
        d, h, p = heapq.heappop(heap)
        if best.get(p[-1]) != (d, h, p):
            continue
        for n, w in adj.get(p[-1], []):
            cand = (d + w, h + 1, p + [n])
            if cand[0] < cap and (n not in best or cand < best[n]):
                best[n] = cand
                heapq.heappush(heap, cand)
    return best


def test_routes_match_dijkstra_on_random_graph(spark, tmp_path):
    import random
    rng = random.Random(7)
    nodes = [f"N{i}" for i in range(25)]
    edges = {(rng.choice(nodes), rng.choice(nodes)): rng.randint(0, 40) for _ in range(70)}
    lines = [f"{s},{d},{w}" for (s, d), w in edges.items()]
    expected = dijkstra([(s, d, w) for (s, d), w in edges.items()], "N0", 60)
    routes = G.shortest_paths(spark, dedup(spark, lines), ["N0"], str(tmp_path / "w"), 60,
                              resume=False)
    got = {r.node: (r.distance, r.hops, list(r.path)) for r in routes.collect()}
    assert got == {k: (d, h, p) for k, (d, h, p) in expected.items()}


def test_multi_source_matches_single_source(spark, tmp_path):
    lines = ["A,B,1", "B,C,2", "C,A,1", "D,A,5", "B,D,1"]
    d = dedup(spark, lines)
    multi = {(r.source, r.node): r.distance for r in
             G.shortest_paths(spark, d, ["A", "D"], str(tmp_path / "m"), resume=False).collect()}
    for src in ["A", "D"]:
        single = G.shortest_paths(spark, d, [src], str(tmp_path / f"s{src}"), resume=False)
        assert {r.node: r.distance for r in single.collect()} == {
            n: v for (s, n), v in multi.items() if s == src}


def test_hop_limit(spark, tmp_path):
    lines = ["N0,A,10", "N0,B,1", "B,C,1", "C,A,1"]
    routes = G.paths_within_hops(spark, dedup(spark, lines), ["N0"], 2, str(tmp_path / "w"))
    got = {r.node: (r.distance, r.hops) for r in routes.collect()}
    assert got == {"N0": (0, 0), "A": (10, 1), "B": (1, 1), "C": (2, 2)}


def test_hop_limit_keeps_routes_beside_chains(spark, tmp_path):
    """A dearer route with fewer edges leads on where the cheapest one is too long."""
    lines = ["N0,u,10", "N0,a,1", "a,u,1", "u,x,1", "x,y,1"]
    routes = G.paths_within_hops(spark, dedup(spark, lines), ["N0"], 3, str(tmp_path / "w"))
    got = {r.node: (r.distance, r.hops) for r in routes.collect()}
    assert got == {"N0": (0, 0), "u": (2, 2), "a": (1, 1), "x": (3, 3), "y": (12, 3)}


@pytest.mark.parametrize("k", [1, 2, 4])
def test_hop_limit_matches_brute_force_with_negative_cycles(spark, tmp_path, k):
    import random
    rng = random.Random(k)
    nodes = [f"N{i}" for i in range(7)]
    weights = {(a, b): rng.randint(-3, 9) for a in nodes for b in nodes if a != b and rng.random() < 0.4}
    walks, best = {("N0",): 0}, {}
    for _ in range(k):
        walks = {(*w, b): d + x for w, d in walks.items() for (a, b), x in weights.items() if w[-1] == a}
        for w, d in walks.items():
            best[w[-1]] = min(best.get(w[-1], (d, len(w) - 1, w)), (d, len(w) - 1, w))
    best.pop("N0", None)
    routes = G.paths_within_hops(spark, dedup(spark, [f"{a},{b},{x}" for (a, b), x in weights.items()]),
                                 ["N0"], k, str(tmp_path / "w"))
    got = {r.node: (r.distance, r.hops, tuple(r.path)) for r in routes.collect() if r.node != "N0"}
    assert got == best


def test_bfs_and_components_match_brute_force(spark, tmp_path):
    import random
    rng = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(30)]
    pairs = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(35)}
    lines = [f"{a},{b},{rng.randint(-5, 5)}" for a, b in pairs]
    edges = typed_rows(raw_lines(spark, lines), EDGES)
    src = sorted(pairs)[0][0]
    hops = {r.node: r.hops for r in G.bfs_hops(spark, edges, src, str(tmp_path / "b"),
                                                 resume=False).collect()}
    frontier, seen, expect = {src}, {src}, {}
    for depth in itertools.count(1):
        frontier = {b for a, b in pairs if a in frontier} - seen
        if not frontier:
            break
        seen |= frontier
        expect.update({n: depth for n in frontier})
    assert hops == expect
    comps = {r.node: r.component for r in
             connected_components(edges.select("src", "dst")).collect()}
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    ends = {n for p in pairs for n in p}
    assert comps == {n: find(n) for n in ends}


def test_equal_routes_nested_in_each_other(spark, tmp_path):
    """Every layer offers two nodes, and names are such that the first choices are wrong."""
    layers = [["N0"], ["b", "c"], ["z1", "a1"], ["y2", "x2"], ["k3", "j3"], ["T"]]
    edges = [(a, b, 1) for one, two in zip(layers, layers[1:]) for a in one for b in two
             if (a, b) not in {("b", "a1"), ("z1", "x2"), ("y2", "j3")}]
    routes = G.shortest_paths(spark, dedup(spark, [f"{a},{b},{w}" for a, b, w in edges]), ["N0"],
                              str(tmp_path / "w"), resume=False)
    expected = dijkstra(edges, "N0", 5000)
    assert {r.node: (r.distance, r.hops, list(r.path)) for r in routes.collect()} == expected


def test_edges_of_a_hub_are_joined_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(G, "HUB_EDGES", 10)
    monkeypatch.setattr(G, "BROADCAST_FRONTIER_BYTES", 0)
    lines = [f"N0,n{i},{i}" for i in range(95)] + ["n1,x,1", "n2,x,1"]
    d = dedup(spark, lines)
    edges, nodes = G.split_hubs(d.select("src", "dst", "weight"), G.graph_nodes(d).select("node"))
    assert nodes.where("node = 'N0'").first().salts == 10 and nodes.where("salts > 1").count() == 1
    tasks = edges.where("src = 'N0'").repartition(4, "src", "salt").select(F.spark_partition_id()).distinct()
    assert tasks.count() > 1
    routes = G.shortest_paths(spark, d, ["N0"], str(tmp_path / "w"), resume=False)
    assert {r.node: r.distance for r in routes.collect()} == {
        "N0": 0, "x": 2, **{f"n{i}": i for i in range(95)}}


def test_cycle_is_found_long_before_routes_fill_the_graph(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(G, "CYCLE_CHECK_ROUNDS", 4)
    spokes = [f"A,n{i},5000" for i in range(500)]
    with pytest.raises(G.NegativeCycleError, match="N0"):
        report(spark, tmp_path, ["N0,A,1", "A,B,-2", "B,A,1", "B,C,1", "C,D,1", *spokes])


def test_degrees_and_adjacency(spark):
    lines = ["A,B,1", "A,B,7", "A,A,2", "B,C,3"]
    deg = {r.node: (r.out_degree, r.in_degree) for r in
           G.node_degrees(typed_rows(raw_lines(spark, lines), EDGES)).collect()}
    assert deg == {"A": (2, 1), "B": (1, 1), "C": (0, 1)}
    adj = {r.src: dict(r.neighbors) for r in G.adjacency_lists(dedup(spark, lines)).collect()}
    assert adj == {"A": {"B": 7, "A": 2}, "B": {"C": 3}}


def reachable(pairs, start):
    seen, front = {start}, {start}
    while front:
        front = {b for a, b in pairs if a in front} - seen
        seen |= front
    return seen


def test_strong_components_match_mutual_reachability(spark):
    import random
    rng = random.Random(11)
    groups = [[f"n{i:02d}" for i in range(g, 36, 4)] for g in range(4)]
    pairs = {(rng.choice(group), rng.choice(group)) for group in groups for _ in range(16)}
    pairs |= {(rng.choice(groups[g]), rng.choice(groups[g + 1])) for g in range(3) for _ in range(3)}
    # A ring without a way in, and a long way round that starts and ends at one node.
    pairs |= {("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("n00", "a9"), ("a9", "a8"), ("a8", "n00"), ("s", "s")}
    reach = {n: reachable(pairs, n) for pair in pairs for n in pair}
    expected = {n: min(m for m in reach if m in reach[n] and n in reach[m]) for n in reach}
    assert len(set(expected.values())) < len(expected) - 5
    edges = spark.createDataFrame(sorted(pairs) * 2, "src string, dst string")
    assert {r.node: r.component for r in strong_components(spark, edges).collect()} == expected


def test_page_rank_matches_the_exact_solution(spark):
    import random
    import numpy as np
    rng = random.Random(5)
    nodes = [f"n{i:02d}" for i in range(30)]
    pairs = sorted({(rng.choice(nodes[:20]), rng.choice(nodes)) for _ in range(60)} | {("x", "y"), ("y", "x"), ("n00", "n00")})
    names = sorted({n for pair in pairs for n in pair})
    n, at = len(names), {name: i for i, name in enumerate(names)}
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[at[b], at[a]] = 1 / sum(src == a for src, _ in pairs)
    passed[:, passed.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    ranks = {r.node: r["rank"] for r in page_rank(spark.createDataFrame(pairs * 2, "src string, dst string")).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert all(abs(ranks[name] / exact[at[name]] - 1) < 1e-3 for name in names) and len(ranks) == n


def test_best_routes_for_each_number_of_edges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(G, "HUB_EDGES", 2)
    lines = ["N0,A,9", "N0,B,1", "B,A,1", "B,C,3", "N0,C,4", "N0,D,2", "D,C,2", "C,E,1", "A,E,1", "E,N0,1"]
    found = G.best_routes_by_hops(spark, dedup(spark, lines), "N0", str(tmp_path / "w")).collect()
    assert {(r.node, r.hops, r.distance, "".join(r.path[1:])) for r in found if r.node != "N0"} == {
        ("A", 1, 9, "A"), ("A", 2, 2, "BA"), ("B", 1, 1, "B"), ("C", 1, 4, "C"), ("D", 1, 2, "D"),
        ("E", 2, 5, "CE"), ("E", 3, 3, "BAE")}
    with pytest.raises(G.NegativeCycleError):
        G.best_routes_by_hops(spark, dedup(spark, ["N0,A,1", "A,B,-2", "B,A,1"]), "N0", str(tmp_path / "v"))
