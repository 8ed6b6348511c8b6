"""Reply-graph jobs against direct computations on small made-up graphs."""

from __future__ import annotations

import numpy as np

from forumpulse.plans.graph import comment_depths, connected_components, pagerank


def test_comment_depths_with_missing_parents_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 1)]
    df = spark.createDataFrame(rows, "comment_id long, parent_id long")
    got = {r.comment_id: (r.depth, r.root_id) for r in comment_depths(df).collect()}
    assert got == {1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 1), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (2, 1)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3), ("e", "d", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.author: r.rank for r in pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(500):
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_connected_components_smallest_name(spark):
    edges = [("b", "c"), ("c", "d"), ("x", "y"), ("e", "b")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "e": "b", "x": "x", "y": "x"}
