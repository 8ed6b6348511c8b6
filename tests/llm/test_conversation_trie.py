"""The prefix tree against dictionaries of all beginnings, with shards of any size.

The turns are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from forumpulse.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_turns() -> list[tuple]:
    """Conversations over few texts, so that many begin alike; some are copies and one is long."""
    draw, rows = random.Random(5), []
    for conversation in range(150):
        texts = ["same", "opening"] if conversation % 3 == 0 else [draw.choice(["a b", "c", ""]) for _ in range(draw.randint(1, 6))]
        rows += [(conversation, turn, "user" if turn % 2 == 0 else None, text, "clash") for turn, text in enumerate(texts)]
    rows += [(200, turn, "user", f"turn {turn}", "clash") for turn in range(300)]
    rows += [(201, None, "user", None, "clash"), (201, 0, "user", "a b", "clash"), (201, 0, "user", "a b", "clash"),
             (None, 0, "user", "lost", "clash")]
    return rows


def expected(turns: list[tuple]) -> set[tuple]:
    lists = defaultdict(list)
    for conversation, turn, role, text, _ in turns:
        if conversation is not None:
            lists[conversation].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conversation, own in sorted(lists.items()):
        path = tuple(turn[1:] for turn in sorted(own))
        ends[path].append(conversation)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conversation)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own_words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * own_words
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
             sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, ids in members.items()}


@pytest.mark.parametrize("shard_turns", [10, 60, 100_000])
def test_nodes_equal_those_of_a_plain_tree(spark, shard_turns):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = trie.prefix_tree(trie.turn_lists(turns), shard_turns).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == expected(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    none = spark.createDataFrame([(4, []), (2, []), (3, [])], schema)
    assert [tuple(row)[:7] for row in trie.prefix_tree(none).collect()] == [(2, 0, None, 3, 0, 1, 0)]
    assert trie.prefix_tree(none.where("false")).count() == 0


def test_closing_parentheses_are_found_over_many_blocks():
    draw, opens, depth = random.Random(3), [True], 1
    while depth:
        opens.append(draw.random() < (0.55 if len(opens) < 3000 else 0.2))
        depth += 1 if opens[-1] else -1
    stack, match = [], {}
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            match[stack.pop()] = at
    tree = trie.Parentheses(np.array(opens))
    assert {at: tree.find_close(at) for at in match} == match
