"""Graph operators against plain-Python versions."""

import heapq
import random

import pytest

from filing_analytics.operators import graph as GR


def dijkstra(n, edges, source):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist.get(u, float("inf")):
            continue
        for v, w in adj.get(u, []):
            if du + w < dist.get(v, float("inf")):
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    return {v: dist.get(v, float("inf")) for v in range(n)}


def test_shortest_paths_match_dijkstra(spark):
    rnd = random.Random(3)
    n = 40
    edges = [(rnd.randrange(n), rnd.randrange(n), float(rnd.randint(1, 9))) for _ in range(120)]
    edges += [(0, 1, 5.0), (0, 2, 1.0), (2, 1, 1.0), (1, 1, 1.0), (0, 2, 0.5)]
    v = spark.createDataFrame([(i, float(i)) for i in range(n)], "id bigint, attr double")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.id: r.distance for r in GR.shortest_paths(v, e, source=0).collect()}
    assert got == dijkstra(n, edges, 0)


def test_shortest_paths_rejects_negative_and_cap(spark):
    v = spark.createDataFrame([(0, 1.0), (1, 1.0), (2, 1.0)], "id bigint, attr double")
    e = spark.createDataFrame([(0, 1, -1.0)], "src bigint, dst bigint, weight double")
    with pytest.raises(ValueError):
        GR.shortest_paths(v, e)
    chain = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0)], "src bigint, dst bigint, weight double")
    with pytest.raises(RuntimeError):
        GR.shortest_paths(v, chain, max_iterations=1)


def test_degrees_and_neighbours(spark):
    v = spark.createDataFrame([(1, 30.0), (2, 20.0), (3, float("nan")), (4, None), (5, 1.0)], "id bigint, attr double")
    e = spark.createDataFrame([(1, 2, 1.0), (1, 2, 2.0), (2, 2, 1.0), (3, 2, 1.0), (4, 2, 1.0), (1, 9, 1.0)],
                              "src bigint, dst bigint, weight double")
    deg = {r.id: (r.in_degree, r.out_degree, r.degree) for r in GR.degrees(e).collect()}
    assert deg == {1: (0, 3, 3), 2: (5, 1, 6), 3: (0, 1, 1), 4: (0, 1, 1), 9: (1, 0, 1)}
    mx = {r.kind: (r.id, r.degree) for r in GR.max_degrees(GR.degrees(e)).collect()}
    assert mx == {"in": (2, 5), "out": (1, 3), "total": (2, 6)}
    nb = {r.id: r.neighbors for r in GR.neighbor_ids(v, e).collect()}
    assert nb[1] == [2, 2, 9] and nb[2] == [2] and nb[5] == []
    na = {r.id: [(x.id, x.attr) for x in r.neighbors] for r in GR.neighbor_attributes(v, e).collect()}
    assert na[1] == [(2, 20.0), (2, 20.0), (9, None)]
    older = {r.dst: (r.n, r.total, r.mean) for r in GR.older_followers(v, e).collect()}
    assert older == {2: (2, 60.0, 30.0)}


def test_shortest_paths_on_tables_match_dijkstra(spark, data_root):
    d = f"{data_root}/sf0.01"
    from filing_analytics.plans import graph as plans

    got = {r.id: r.distance for r in plans.shortest_path_distances(spark, d).collect()}
    vertices = [r.id for r in spark.read.parquet(f"{d}/graph_vertices.parquet").collect()]
    edges = [(r.src, r.dst, r.weight) for r in spark.read.parquet(f"{d}/graph_edges.parquet").collect()]
    source = min(vertices)
    index = {v: i for i, v in enumerate(sorted(set(vertices) | {s for s, _, _ in edges} | {t for _, t, _ in edges}))}
    dist = dijkstra(len(index), [(index[s], index[t], w) for s, t, w in edges], index[source])
    want = {v: dist[index[v]] for v in vertices}
    assert got.keys() == want.keys()
    for v, w in want.items():
        assert got[v] == pytest.approx(w, rel=1e-12) if w != float("inf") else got[v] == w

    # From a source with many out-edges most of the graph is reachable.
    hub = max(index, key=lambda v: sum(1 for s, _, _ in edges if s == v))
    v_df = spark.read.parquet(f"{d}/graph_vertices.parquet")
    e_df = spark.read.parquet(f"{d}/graph_edges.parquet")
    got = {r.id: r.distance for r in GR.shortest_paths(v_df, e_df, source=hub).collect()}
    dist = dijkstra(len(index), [(index[s], index[t], w) for s, t, w in edges], index[hub])
    want = {v: dist[index[v]] for v in vertices}
    assert sum(1 for w in want.values() if w != float("inf")) > len(vertices) // 2
    for v, w in want.items():
        assert got[v] == pytest.approx(w, rel=1e-12) if w != float("inf") else got[v] == w
