"""Connected components in a number of rounds that grows with the logarithm of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest member of each node's component.

    ``edges`` has src and dst (undirected); loops on one node and null ends
    are ignored, but the nodes of loops are kept.  Each round first ties every
    node's larger neighbours, then its smaller ones, to the smallest node
    around it.  Components become stars around their smallest member, and the
    loop ends with the round that changes no edge.
    """
    ends = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    nodes = ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    pairs = stored(ends.where("src != dst").select(F.greatest("src", "dst").alias("high"),
                                                   F.least("src", "dst").alias("low")).distinct())
    state = None
    while (now := _fingerprint(pairs)) != state:
        state = now
        both = pairs.union(pairs.select("low", "high"))
        around = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        ties = attach(pairs.select(F.col("low").alias("node"), "high"), around, "node", salts=8, how="inner")
        pairs = stored(ties.select("high", F.col("least").alias("low")).distinct())
        below = pairs.groupBy("high").agg(F.min("low").alias("least"))
        ties = attach(pairs, below, "high", salts=8, how="inner")
        pairs = stored(ties.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                       .where("high != low").distinct())
    labels = pairs.select(F.col("high").alias("node"), F.col("low").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
