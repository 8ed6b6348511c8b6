"""Reply graphs: comment depth, author PageRank and author communities.

All three are iterative DataFrame jobs.  Each round is a join plus an
aggregation over the current state; the state is checkpointed every round
(to the session's checkpoint folder) so lineage stays short and a lost
executor only repeats one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.operators import posts as post_ops
from forumpulse.operators.components import connected_components
from forumpulse.session import checkpoint_root
from forumpulse.sources.tables import Tables


def _current_comments(t: Tables, columns) -> DataFrame:
    return post_ops.current_posts(None, t.comments, ["kind", "post_id", *columns]) \
        .withColumnRenamed("post_id", "comment_id").drop("kind")


def comment_depths(comments: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Depth and root of every comment by pointer jumping.

    ``comments`` has comment_id and parent_id (one row per comment).  Each
    unresolved comment keeps a pointer to an ancestor and the distance to
    it; a round replaces the pointer by the ancestor's own pointer, doubling
    the distance covered, so a chain of depth D resolves in about log2(D)
    rounds.  Chains that reach a missing parent, or a loop, end with null.
    """
    checkpoint_root(comments.sparkSession)
    ids = comments.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("_exists"))
    # Top-level comments share the null parent; they stay out of the join, where one task would get them all.
    top = comments.filter(F.col("parent_id").isNull()).select(
        "comment_id", F.col("comment_id").alias("ptr"), F.lit(1).alias("dist"), F.lit("done").alias("status"))
    replies = comments.filter(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left").select(
        "comment_id", F.col("parent_id").alias("ptr"), F.lit(1).alias("dist"),
        F.when(F.col("_exists").isNull(), F.lit("dead")).otherwise(F.lit("open")).alias("status"))
    state = top.unionByName(replies).checkpoint()
    open_count = state.filter(F.col("status") == "open").count()
    rounds = 0
    limit = max_rounds or (int(math.log2(max(open_count, 1))) + 3)
    while open_count > 0 and rounds < limit * 4:
        rounds += 1
        opened = state.filter(F.col("status") == "open")
        other = state.select(F.col("comment_id").alias("ptr"), F.col("ptr").alias("_p2"),
                             F.col("dist").alias("_d2"), F.col("status").alias("_s2"))
        step = opened.join(other, "ptr", "left").select(
            "comment_id",
            F.when(F.col("_s2") == "dead", F.col("ptr")).otherwise(F.col("_p2")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("_d2"), F.lit(0))).alias("dist"),
            F.coalesce(F.col("_s2"), F.lit("dead")).alias("status"))
        state = state.filter(F.col("status") != "open").unionByName(step).checkpoint()
        remaining = state.filter(F.col("status") == "open").count()
        if remaining == open_count:
            break
        open_count = remaining
    done = F.col("status") == "done"
    return state.select("comment_id", F.when(done, F.col("dist")).cast("int").alias("depth"),
                        F.when(done, F.col("ptr")).alias("root_id"))


def comment_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of every current comment in its reply tree and its top-level comment."""
    comments = _current_comments(Tables(spark, data_dir), ["sub_id", "parent_id"])
    depths = comment_depths(comments.select("comment_id", "parent_id"))
    return comments.select("comment_id", "sub_id").join(depths, "comment_id")


def reply_edges(comments: DataFrame) -> DataFrame:
    """Weighted author edges a -> b: comments by a answering a comment by b (valid, different)."""
    child = comments.select("comment_id", "parent_id", F.col("author").alias("src"))
    parent = comments.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("dst"))
    edges = child.join(parent, "parent_id").filter(
        post_ops.valid_author(F.col("src")) & post_ops.valid_author(F.col("dst")) & (F.col("src") != F.col("dst")))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    Iterates until the L1 change falls below ``tol``.  Each round is one
    join of the edge table with the ranks and one aggregation.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = edges.select(F.col("src").alias("author")).union(edges.select(F.col("dst").alias("author"))).distinct()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy("dst").agg(F.sum("weight").alias("in_weight"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "author string, rank double, out_weight bigint, in_weight bigint")
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
                  .checkpoint())
    has_out = out_w.select(F.col("src").alias("author"), F.lit(True).alias("_has_out"))
    ranks = nodes.select("author", F.lit(1.0 / n).alias("rank")).join(has_out, "author", "left").checkpoint()
    for _ in range(max_iter):
        dangling = ranks.filter(F.col("_has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (links.join(ranks.select(F.col("author").alias("src"), "rank"), "src")
                        .groupBy("dst").agg(F.sum(F.col("share") * F.col("rank")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "author"), "author", "left")
                    .select("author", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                            "_has_out", F.col("rank").alias("_old")).checkpoint())
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    out = ranks.join(out_w.withColumnRenamed("src", "author"), "author", "left") \
               .join(in_w.withColumnRenamed("dst", "author"), "author", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("author", "rank", F.coalesce("out_weight", zero).cast("bigint").alias("out_weight"),
                      F.coalesce("in_weight", zero).cast("bigint").alias("in_weight"))


def author_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors over the who-answers-whom graph."""
    comments = _current_comments(Tables(spark, data_dir), ["parent_id", "author"])
    return pagerank(reply_edges(comments))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the (undirected) author reply graph."""
    comments = _current_comments(Tables(spark, data_dir), ["parent_id", "author"])
    labels = connected_components(reply_edges(comments))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("author"), F.col("label").alias("community"), "size")


def _sizes_below(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((comment_id, descendants, levels_below), comments on loops) of a table (comment_id, parent).

    After k rounds each comment knows how many comments lie less than 2^k
    steps below it, and points 2^k steps up; the next round adds what lies below
    the comments that point at it.  The rounds grow with the logarithm of
    the deepest thread.  Pointers left after as many steps as there are comments
    run in loops; the counts then mean nothing.
    """
    jumps = stored(parents.where("parent IS NOT NULL").select("comment_id", F.col("parent").alias("above")))
    known = stored(parents.select("comment_id", F.lit(0).cast("bigint").alias("descendants"), F.lit(0).alias("levels_below")))
    comments, steps = known.count(), 1
    while steps <= comments and not jumps.isEmpty():
        gained = jumps.join(known, "comment_id").groupBy(F.col("above").alias("comment_id")).agg(
            F.sum(F.col("descendants") + 1).alias("_more"), (F.max("levels_below") + steps).alias("_deeper"))
        known = stored(known.join(gained, "comment_id", "left").select(
            "comment_id", (F.col("descendants") + F.coalesce("_more", F.lit(0))).alias("descendants"),
            F.greatest("levels_below", "_deeper").cast("int").alias("levels_below")))
        further = jumps.select(F.col("comment_id").alias("above"), F.col("above").alias("_next"))
        jumps = stored(jumps.join(further, "above").select("comment_id", F.col("_next").alias("above")))
        steps *= 2
    return known, jumps.select(F.col("above").alias("comment_id")).distinct()


def _loop_values(members: DataFrame, trees: DataFrame) -> DataFrame:
    """descendants and levels_below of comments on loops, from the trees that hang on their loop.

    What hangs on one member of a loop lies below all of its members; members
    do not count each other.  Each loop is cut before its smallest member,
    which gives every member a place; the way from one to another is then the
    difference of their places, or that plus the loop's length.
    """
    loops = connected_components(members.select(F.col("comment_id").alias("src"), F.col("parent").alias("dst")))
    members = members.join(loops.select(F.col("node").alias("comment_id"), F.col("label").alias("loop")), "comment_id")
    cut = members.select("comment_id", F.when(F.col("parent") != F.col("loop"), F.col("parent")).alias("parent"))
    places = _sizes_below(cut)[0].select("comment_id", F.col("descendants").cast("int").alias("place"))
    rows = members.join(places, "comment_id").join(trees, "comment_id")
    loop = Window.partitionBy("loop")
    depth = F.when(F.col("descendants") > 0, F.col("levels_below") - F.col("place"))
    before = F.max(depth).over(loop.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    after = F.max(depth).over(loop.orderBy("place").rowsBetween(1, Window.unboundedFollowing)) + F.count("*").over(loop)
    return rows.select("comment_id", F.sum("descendants").over(loop).alias("descendants"),
                       F.coalesce(F.greatest(before, after) + F.col("place"), F.lit(0)).cast("int").alias("levels_below"))


def descendant_counts(comments: DataFrame) -> DataFrame:
    """descendants and levels_below of every comment (comment_id, parent_id given).

    Chains end at a top-level comment or at a parent that is not a current
    comment.  Where replies run in a loop, the loop is cut out first and its
    members then combine the trees that hang on it.
    """
    ids = comments.select(F.col("comment_id").alias("parent"))
    replies = comments.where("parent_id IS NOT NULL").select("comment_id", F.col("parent_id").alias("parent"))
    links = replies.join(ids, "parent", "left_semi")  # top-level comments share the null parent: keep them out of the join
    parents = stored(comments.select("comment_id").join(links, "comment_id", "left"))
    counts, looped = _sizes_below(parents)
    if looped.isEmpty():
        return counts
    members = stored(parents.join(looped, "comment_id", "left_semi"))
    free = parents.join(members.select("comment_id"), "comment_id", "left_anti")
    trees, _ = _sizes_below(free.unionByName(members.withColumn("parent", F.lit(None).cast("bigint"))))
    others = trees.join(members, "comment_id", "left_anti")
    return others.unionByName(_loop_values(members, trees))


def thread_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and depth of the discussion below every current comment."""
    comments = _current_comments(Tables(spark, data_dir), ["parent_id"])
    return descendant_counts(comments.select("comment_id", "parent_id"))
