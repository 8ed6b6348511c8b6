"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row becomes a leaf.  The leaves of a source, in order of their ids, are
folded three by three into the source's digest, and the sources' digests
likewise into the root.  A tree is cut into superblocks of 3^7 consecutive
nodes, which are folded apart from each other; each superblock then meets the
nodes that its proofs need from outside, and finishes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach, stored
from forumpulse.operators.ranking import global_index

ARITY = 3
BLOCK_LEVELS = 7
BLOCK = ARITY ** BLOCK_LEVELS

NODE = "tree string, position long, size long, digest string"
# What a proof needs from outside: the digests left and right of each further ancestor up to the root.
OUTER = "tree string, position long, subroot string, root string, path array<struct<left: string, right: string>>"
RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")

Path = list[tuple[str, str]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(digests: list[str], whole_tree: bool) -> Iterator[list[str]]:
    """The levels of a superblock from its nodes to its top.

    A tree that fits into one superblock ends as soon as one node remains; a
    superblock of a larger tree always has the same number of levels.
    """
    yield digests
    for _ in range(BLOCK_LEVELS):
        if whole_tree and len(digests) == 1:
            return
        digests = [digest("".join(digests[i:i + ARITY])) for i in range(0, len(digests), ARITY)]
        yield digests


def siblings(steps: list[list[str]], position: int) -> Path:
    """The digests left and right of a node's ancestors within its superblock."""
    path = []
    for level in steps[:-1]:
        run = position - position % ARITY
        path.append(("".join(level[run:position]), "".join(level[position + 1:run + ARITY])))
        position //= ARITY
    return path


def folded(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def _superblock() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("superblock")


def _fold_superblocks(nodes: DataFrame) -> DataFrame:
    """One node per superblock; a tree's only node stays as it is."""

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size = int(rows["size"].iloc[0])
        *_, top = levels(rows["digest"].tolist(), size <= BLOCK)
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "position": int(rows["position"].iloc[0]) // BLOCK,
                             "size": -(-size // BLOCK), "digest": top})

    return nodes.select("tree", "position", "size", "digest").groupBy("tree", _superblock()).applyInPandas(fold, NODE)


def _exchange(nodes: DataFrame, outer: DataFrame, finish: Callable[[pd.DataFrame, list[Path], pd.Series], pd.DataFrame],
              schema: str) -> DataFrame:
    """Bring each superblock together with the outer nodes of its proofs.

    ``finish`` gets the superblock's rows, the whole path of each, and the row of ``outer``.
    """

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position", ignore_index=True)
        steps = list(levels(rows["digest"].tolist(), int(rows["size"].iloc[0]) <= BLOCK))
        above = above.iloc[0]
        rest = [(step["left"], step["right"]) for step in above["path"]]
        return finish(rows, [siblings(steps, i) + rest for i in range(len(rows))], above)

    return nodes.groupBy("tree", _superblock()).cogroup(
        outer.groupBy("tree", F.col("position").alias("superblock"))).applyInPandas(join, schema)


def _pass_on(rows: pd.DataFrame, paths: list[Path], above: pd.Series) -> pd.DataFrame:
    return rows[["tree", "position"]].assign(subroot=above["subroot"], root=above["root"], path=_structs(paths))


def _structs(paths: list[Path]) -> list[list[dict]]:
    return [[{"left": left, "right": right} for left, right in path] for path in paths]


def _outer_nodes(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each superblock of ``nodes``, what its proofs need from outside.

    ``above`` gives the same for the tops of the trees, which it gets.
    """
    tiers, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or largest > 1:
        nodes = stored(_fold_superblocks(nodes))
        tiers.append(nodes)
        largest = -(-largest // BLOCK)
    outer = above(tiers.pop())
    while tiers:
        outer = stored(_exchange(tiers.pop(), outer, _pass_on, OUTER))
    return outer


def _above_sources(tops: DataFrame) -> DataFrame:
    """The outer nodes of each source's digest, from the tree over all sources."""
    ranked = global_index(tops.select(F.col("tree").alias("source"), "digest"), [F.col("source")], "position")
    nodes = stored(ranked.select(F.lit("").alias("tree"), "position", F.lit(tops.count()).cast("long").alias("size"),
                                 "digest", "source"))

    def name(rows: pd.DataFrame, paths: list[Path], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": rows["source"], "position": 0, "subroot": rows["digest"], "root": above["root"],
                             "path": _structs(paths)})

    def root(top: DataFrame) -> DataFrame:
        return top.selectExpr("tree", "position", "digest AS subroot", "digest AS root",
                              "CAST(array() AS array<struct<left: string, right: string>>) AS path")

    return _exchange(nodes, _outer_nodes(nodes, root), name, OUTER)


def _leaf(values: Iterable[Column]) -> Column:
    """The digest of a row: each value as ``<bytes>:<value>``, null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def prove_rows(table: DataFrame, received: dict[str, str] | None = None, id_column: str = "doc_id",
               group_column: str = "source", columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """One row per row of ``table``: its digest, its proof, and whether a received copy of it passes.

    ``columns`` go into the digests.  ``received`` maps those that may have
    changed on the way to columns that hold what arrived; without it the table
    itself is checked.  ``subroot`` and ``root`` are the digests of the row's
    source and of the whole table, ``proof_sha256`` that of the digests beside
    the row's path to the root.  ``folded_root`` is the root that follows from
    the received row and that proof, and ``verified`` tells whether it is the
    true one.

    Null values differ from empty ones.  Rows without a source form one source,
    which comes first; rows that lack an id come first in theirs, and rows that
    repeat one follow each other by digest.  Other columns are ignored; an
    empty table gives no rows.
    """
    arrived = {name: (received or {}).get(name, name) for name in columns}
    leaves = table.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),  # null sorts first
        _leaf(F.col(c) for c in columns).alias("digest"), _leaf(F.col(c) for c in arrived.values()).alias("received"))
    ranked = stored(global_index(leaves, [F.col("tree"), F.col("doc_id"), F.col("digest")], "rank"))
    sources = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    nodes = stored(attach(ranked, sources, "tree").withColumn("position", F.col("rank") - F.col("first")).drop("rank", "first"))

    def verify(rows: pd.DataFrame, paths: list[Path], above: pd.Series) -> pd.DataFrame:
        roots = [folded(leaf, path) for leaf, path in zip(rows["received"], paths)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [digest("".join(left + right for left, right in path)) for path in paths],
            "folded_root": roots, "verified": [root == above["root"] for root in roots]})

    return _exchange(nodes, _outer_nodes(nodes, _above_sources), verify, RESULT)
