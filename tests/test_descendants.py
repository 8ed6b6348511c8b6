"""Descendant counts against a direct walk of every chain, including loops and orphans."""

from __future__ import annotations

import random

from forumpulse.plans import graph
from forumpulse.plans.graph import descendant_counts


def brute_force(parents: dict[int, int | None]) -> dict[int, tuple[int, int]]:
    counts = {c: 0 for c in parents}
    levels = {c: 0 for c in parents}
    for start in parents:
        chain, seen, node, steps = [], {start}, parents[start], 1
        first_steps = {}
        while node is not None and node in parents and node not in seen:
            first_steps[node] = steps
            seen.add(node)
            node, steps = parents[node], steps + 1
        looped = node is not None and node in parents and node in seen
        loop_nodes = set()
        if looped:
            # the loop is the part of the walk from `node` onwards
            n = node
            while True:
                loop_nodes.add(n)
                n = parents[n]
                if n == node:
                    break
        for anc, d in first_steps.items():
            if start in loop_nodes and anc in loop_nodes:
                continue
            counts[anc] += 1
            levels[anc] = max(levels[anc], d)
        del chain
    return {c: (counts[c], levels[c]) for c in parents}


def test_descendants_match_brute_force(spark):
    rnd = random.Random(11)
    parents: dict[int, int | None] = {}
    for i in range(1, 120):
        parents[i] = None if i % 17 == 1 else rnd.randrange(1, i)
    parents.update({200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 201})  # a loop with trees on it
    parents.update({300: 999, 301: 300, 302: 301})                                 # orphan chain
    parents.update({400: 400, 401: 400})                                            # self loop
    df = spark.createDataFrame(list(parents.items()), "comment_id long, parent_id long")
    got = {r.comment_id: (r.descendants, r.levels_below) for r in descendant_counts(df).collect()}
    assert got == brute_force(parents)


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    written = []
    store = graph.stored
    monkeypatch.setattr(graph, "stored", lambda frame: written.append(1) or store(frame))
    chain = spark.range(10_000).selectExpr("id AS comment_id", "nullif(id - 1, -1) AS parent_id")
    got = descendant_counts(chain).where("descendants != 9999 - comment_id OR levels_below != 9999 - comment_id")
    assert got.count() == 0
    assert len(written) < 2 * 20
