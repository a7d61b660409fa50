"""Graph, approximate and sampled jobs against brute-force computations."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest

from dockflow.operators.graph import connected_components, hop_distances, pagerank, shortest_paths
from dockflow.plans import network, sketches


def _trip_pairs(spark, tables_dir):
    t = spark.read.parquet(f"{tables_dir}/trip_data.parquet")
    return t.select("start_terminal", "end_terminal", "duration", "bike_number", "zip_code").toPandas()


def test_pagerank_matches_power_iteration_with_dangling_node(spark):
    # A small made-up graph with a dangling node (4) and an isolated node (5).
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.id: r.rank for r in pagerank(nodes, e, tol=1e-13).collect()}
    n, d = 5, 0.85
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a - 1, b - 1] = x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = (1 - d) / n + d * (r @ p + dangling / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for i in range(n):
        assert got[i + 1] == pytest.approx(r[i], abs=1e-9)


def test_station_pagerank_matches_power_iteration(spark, sf01):
    pdf = _trip_pairs(spark, sf01)
    got = {r.station_id: r.rank for r in network.station_pagerank(spark, sf01).collect()}
    ids = sorted(set(pdf.start_terminal) | set(pdf.end_terminal))
    idx = {s: i for i, s in enumerate(ids)}
    n, d = len(ids), 0.85
    w = np.zeros((n, n))
    for (a, b), c in pdf[pdf.start_terminal != pdf.end_terminal].groupby(["start_terminal", "end_terminal"]).size().items():
        w[idx[a], idx[b]] = c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
    for s in ids:
        assert got[s] == pytest.approx(r[idx[s]], abs=1e-8)


def test_components_hops_and_paths_on_a_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6]], "id long")
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
    comp = {r.id: r.component for r in connected_components(nodes, links).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    e = spark.createDataFrame([(1, 2, 5.0), (2, 3, 1.0), (1, 3, 10.0), (3, 4, 1.0), (5, 1, 1.0)], "src long, dst long, weight double")
    hops = {r.id: r.hops for r in hop_distances(e.select("src", "dst"), 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 1, 4: 2}
    dist = {r.id: r.distance for r in shortest_paths(e, 1).collect()}
    assert dist == {1: 0.0, 2: 5.0, 3: 6.0, 4: 7.0}


def test_fastest_station_paths_matches_dijkstra(spark, sf01):
    pdf = _trip_pairs(spark, sf01)
    counts = pdf.groupby("start_terminal").size()
    source = min(counts[counts == counts.max()].index)
    ok = pdf[(pdf.duration >= 0) & (pdf.start_terminal != pdf.end_terminal)]
    weights = ok.groupby(["start_terminal", "end_terminal"]).duration.median()
    graph = defaultdict(list)
    for (a, b), w in weights.items():
        graph[a].append((b, float(w)))
    best = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        dist, node = heapq.heappop(heap)
        if dist > best.get(node, math.inf):
            continue
        for nxt, w in graph[node]:
            if dist + w < best.get(nxt, math.inf):
                best[nxt] = dist + w
                heapq.heappush(heap, (dist + w, nxt))
    got = {r.station_id: r.total_seconds for r in network.fastest_station_paths(spark, sf01).collect()}
    assert got.keys() == best.keys()
    for k, v in best.items():
        assert got[k] == pytest.approx(v)


def test_distinct_estimates_within_tolerance(spark, sf01):
    pdf = _trip_pairs(spark, sf01)
    bikes = pdf.groupby("start_terminal").bike_number.nunique()
    zips = pdf.groupby("start_terminal").zip_code.nunique()
    est_b = {r.station_id: r for r in sketches.approx_distinct_bikes_per_station(spark, sf01).collect()}
    est_z = {r.station_id: r.est_distinct_zips for r in sketches.approx_distinct_zip_codes_per_station(spark, sf01).collect()}
    errors_b = [abs(est_b[s].est_distinct_bikes - bikes[s]) / bikes[s] for s in bikes.index]
    errors_z = [abs(est_z[s] - zips[s]) / zips[s] for s in zips.index]
    assert max(errors_b) <= 0.10 and sum(errors_b) / len(errors_b) <= 0.03
    assert max(errors_z) <= 0.10 and sum(errors_z) / len(errors_z) <= 0.03
    assert sum(r.trips for r in est_b.values()) == len(pdf)


def test_duration_quantiles_rank_error(spark, sf01):
    pdf = _trip_pairs(spark, sf01)
    ok = pdf[pdf.duration >= 0]
    groups = {k: np.sort(g.duration.to_numpy()) for k, g in ok.groupby(["start_terminal", "end_terminal"])}
    for r in sketches.approx_duration_quantiles_per_route(spark, sf01).collect():
        values = groups[(r.start_terminal, r.end_terminal)]
        n = len(values)
        assert r.durations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_heavy_routes_and_sample(spark, sf01):
    pdf = _trip_pairs(spark, sf01)
    n = len(pdf)
    exact = pdf.groupby(["start_terminal", "end_terminal"]).size()
    heavy = {(r.start_terminal, r.end_terminal): r.est_trips for r in sketches.approx_heavy_routes(spark, sf01).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(heavy)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in heavy.items())
    a = sorted(tuple(r) for r in sketches.sampled_route_summary(spark, sf01, seed=3).collect())
    b = sorted(tuple(r) for r in sketches.sampled_route_summary(spark, sf01, seed=3).collect())
    assert a == b
    assert sum(x[2] for x in a) == pytest.approx(n, rel=0.05)
