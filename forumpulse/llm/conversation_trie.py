"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards of neighbours, so
that a beginning which many share spreads over many tasks.  Each shard's tree
is written as balanced parentheses, from which the size, the leaves and the
savings of every subtree are read.  Nodes on the border between shards, their
spines, are counted in parts and merged.
"""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach, stored

WORD = r"[^ \t\n\x0B\f\r]+"
TURN_BYTES = 16
BLOCK = 256

NODES = ("shard int, key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, member_words long, node_words long, ends string")


class Parentheses:
    """A tree as balanced parentheses, True for an opening one, with the least excess of each block."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opens), BLOCK))

    def find_close(self, at: int) -> int:
        """Where the parenthesis that opens at ``at`` closes."""
        below = self.excess[at] - 1
        block = at // BLOCK
        here = self.excess[at + 1:(block + 1) * BLOCK] == below
        if here.any():
            return at + 1 + int(here.argmax())
        block += 1 + int((self.least[block + 1:] <= below).argmax())
        return block * BLOCK + int((self.excess[block * BLOCK:(block + 1) * BLOCK] == below).argmax())

    @cached_property
    def closes(self) -> np.ndarray:
        """The closing position of every node, in order of their opening."""
        return np.array([self.find_close(at) for at in np.flatnonzero(self.opens)])

    @cached_property
    def leaves(self) -> np.ndarray:
        """For every node, whether it closes right after it opens."""
        return ~np.append(self.opens, False)[np.flatnonzero(self.opens) + 1]


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """The number of turns with which both paths begin; -1 if one is missing."""
    if a is None or b is None:
        return -1
    turns, most = 0, min(len(a), len(b)) // TURN_BYTES
    while turns < most and a[turns * TURN_BYTES:(turns + 1) * TURN_BYTES] == b[turns * TURN_BYTES:(turns + 1) * TURN_BYTES]:
        turns += 1
    return turns


def sums(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of each range of ``values``, from their running total."""
    total = np.append(0, np.cumsum(values))
    return total[end] - total[first]


def shard_nodes(paths: list[bytes], ids: np.ndarray, words: list[np.ndarray], before: bytes | None,
                after: bytes | None) -> pd.DataFrame:
    """The nodes of one shard, whose conversations are sorted by path and id.

    ``before`` and ``after`` are the paths next to the shard, None at either
    end.  A node on the border belongs to the first shard that has it, and as
    a leaf to the last, so that sums over shards count it once.
    """
    opens, rows = [True], [0]  # one entry per parenthesis: kind, conversations begun before it
    parent, depth, weight, last_node = [-1], [0], [0], []
    open_nodes, previous = [0], b""
    for row, path in enumerate(paths):
        common = shared_turns(previous, path)
        closed = len(open_nodes) - 1 - common
        del open_nodes[common + 1:]
        added = len(path) // TURN_BYTES - common
        opens += [False] * closed + [True] * added
        rows += [row] * (closed + added)
        for turn in range(common, common + added):
            parent.append(open_nodes[-1])
            depth.append(turn + 1)
            weight.append(int(words[row][turn]))
            open_nodes.append(len(parent) - 1)
        last_node.append(open_nodes[-1])
        previous = path
    opens += [False] * len(open_nodes)
    rows += [len(paths)] * len(open_nodes)

    tree, rows = Parentheses(np.array(opens)), np.array(rows)
    parent, depth, weight = map(np.array, (parent, depth, weight))
    at, nodes = np.flatnonzero(tree.opens), np.arange(len(parent))
    first, end = rows[at], rows[tree.closes]
    subtree_end = nodes + (tree.closes - at + 1) // 2

    on_first = nodes < 1 + len(paths[0]) // TURN_BYTES
    on_last = np.isin(nodes, open_nodes)
    known = on_first & (depth <= shared_turns(before, paths[0]))
    shared = known | (on_last & (depth <= shared_turns(paths[-1], after)))
    leaves = tree.leaves.copy()
    if after is not None and after.startswith(paths[-1]):
        leaves[open_nodes[-1]] = False

    ending = np.bincount(last_node, minlength=len(nodes))
    members = end - first
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.column_stack([first, end]).ravel())[::2]
    keys = np.full(len(nodes), None, dtype=object)
    for node in np.flatnonzero(shared):
        keys[node] = sha256(paths[first[node]][:depth[node] * TURN_BYTES]).hexdigest()
    has_parent = parent >= 0
    return pd.DataFrame({
        "key": keys,
        "parent_key": np.where(has_parent, keys[parent], None),
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pd.array(smallest[parent], dtype="Int64").copy(),
        "n_convs": members,
        "n_children": np.bincount(parent[has_parent], weights=~known[has_parent], minlength=len(nodes)).astype(np.int64),
        "n_leaves": sums(leaves, nodes, subtree_end),
        "member_words": sums(members * weight, nodes, subtree_end),
        "node_words": sums(np.where(known, 0, weight), nodes, subtree_end),
        "ends": [",".join(map(str, ids[start:start + n])) if n else "" for start, n in zip(first, ending)],
    }).assign(parent_conv_id=lambda t: t["parent_conv_id"].where(has_parent))


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation, by number (null first), then role and text.

    A null role or text counts as empty; rows without a conversation belong to none.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns"))


def prefix_tree(conversations: DataFrame, shard_turns: int = 20_000) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one to whole conversations.

    ``conversations`` has ``conv_id``, once each, and ``turns``, an array of
    (role, text).  A node is named by its depth and its smallest member.  Per
    node: its parent's smallest member, the numbers of members, children and
    leaves below, the words that its subtree's shared turns save when kept
    once (``saved_tokens``), and the SHA-256 of the ids of the conversations
    that end there.  Other columns are ignored; an empty table gives no rows.
    A shard holds about ``shard_turns`` turns.
    """
    marked = F.transform("turns", lambda t: F.left(F.sha2(F.concat(
        F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"), 256), F.lit(2 * TURN_BYTES)))
    paths = stored(conversations.select(
        "conv_id", F.unhex(F.array_join(marked, "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long")).alias("words")))
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = stored(paths.repartitionByRange(1 + turns // shard_turns, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    in_order = Window.orderBy("shard")  # one row per shard
    borders = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))

    def index(rows: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["path", "conv_id"])
        nodes = shard_nodes(rows["path"].tolist(), rows["conv_id"].to_numpy(), rows["words"].tolist(),
                            border["before"].iloc[0], border["after"].iloc[0])
        return nodes.assign(shard=border["shard"].iloc[0])

    nodes = stored(shards.groupBy("shard").cogroup(borders.groupBy("shard")).applyInPandas(index, NODES))
    totals = ["n_convs", "n_children", "n_leaves", "member_words", "node_words"]
    ends = F.sort_array(F.collect_list(F.when(F.col("ends") != "", F.struct("shard", "ends"))))
    spines = stored(nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in totals),
        F.array_join(F.transform(ends, lambda part: part["ends"]), ",").alias("ends")))
    merged = nodes.where("key IS NULL").drop("shard").unionByName(spines, allowMissingColumns=True).withColumn(
        "ends_sha256", F.sha2(F.col("ends").cast("binary"), 256)).drop("ends")
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return attach(merged, parents, "parent_key").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("member_words") - F.col("node_words")).alias("saved_tokens"), "ends_sha256")
