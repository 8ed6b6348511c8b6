"""Community activity: daily volumes, reply speed, trending threads, bursts and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators import posts as post_ops
from forumpulse.operators import search as search_ops
from forumpulse.operators.ranking import top_k_per_group
from forumpulse.sources.tables import Tables


def _current(t: Tables, columns, submissions=True, comments=True) -> DataFrame:
    return post_ops.current_posts(t.submissions if submissions else None, t.comments if comments else None,
                                  columns)


def _valid_author():
    return F.when(post_ops.valid_author(F.col("author")), F.col("author"))


def subreddit_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily submissions, comments, distinct authors and mean score per subreddit."""
    posts = _current(Tables(spark, data_dir), ["kind", "post_id", "subreddit", "author", "score", "created_ts"])
    return posts.groupBy("subreddit", F.to_date("created_ts").alias("day")).agg(
        F.count_if(F.col("kind") == "S").alias("submissions"),
        F.count_if(F.col("kind") == "C").alias("comments"),
        F.count_distinct(_valid_author()).alias("authors"),
        F.avg("score").alias("mean_score"))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per submission and seconds until the first one."""
    t = Tables(spark, data_dir)
    comments = _current(t, ["kind", "post_id", "sub_id", "created_ts"], submissions=False)
    firsts = comments.groupBy("sub_id").agg(F.count(F.lit(1)).alias("comments"),
                                            F.min("created_ts").alias("first_reply_ts"))
    subs = _current(t, ["kind", "post_id", "subreddit", "created_ts"], comments=False) \
        .select(F.col("post_id").alias("sub_id"), "subreddit", F.col("created_ts").alias("_sub_ts"))
    out = firsts.join(subs, "sub_id")
    latency = (F.unix_micros("first_reply_ts") - F.unix_micros("_sub_ts")) / F.lit(1_000_000.0)
    return out.select("sub_id", "subreddit", "comments", "first_reply_ts", latency.alias("latency_seconds"))


def trending_threads(spark: SparkSession, data_dir: str, as_of=None, lookback: str = "24h",
                     k: int = 10) -> DataFrame:
    """The ``k`` submissions per subreddit with the most comments in the last day."""
    t = Tables(spark, data_dir)
    comments = _current(t, ["kind", "post_id", "sub_id", "created_ts"], submissions=False)
    recent = comments.filter(search_ops.in_window(F.col("created_ts"), as_of, lookback))
    counts = recent.groupBy("sub_id").agg(F.count(F.lit(1)).alias("comments"))
    subs = _current(t, ["kind", "post_id", "subreddit", "text"], comments=False) \
        .select(F.col("post_id").alias("sub_id"), "subreddit", F.col("text").alias("title"))
    ranked = top_k_per_group(counts.join(subs, "sub_id"), ["subreddit"],
                             [F.col("comments").desc(), F.col("sub_id").asc()], k)
    return ranked.select("subreddit", F.col("rank").cast("int").alias("rank"), "sub_id", "title", "comments")


def author_bursts(spark: SparkSession, data_dir: str, min_posts: int = 10) -> DataFrame:
    """(author, hour) with at least ``min_posts`` posts: bot or brigade candidates."""
    posts = _current(Tables(spark, data_dir), ["kind", "post_id", "author", "subreddit", "created_ts"]) \
        .filter(post_ops.valid_author(F.col("author")))
    out = posts.groupBy("author", F.date_trunc("hour", "created_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("subreddit").alias("subreddits"))
    return out.filter(F.col("posts") >= min_posts)


def subreddit_author_overlap(spark: SparkSession, data_dir: str, min_shared: int = 5) -> DataFrame:
    """Pairs of subreddits sharing at least ``min_shared`` active authors, with their Jaccard."""
    posts = _current(Tables(spark, data_dir), ["kind", "post_id", "author", "subreddit"]) \
        .filter(post_ops.valid_author(F.col("author")))
    active = posts.select("subreddit", "author").distinct()
    sizes = active.groupBy("subreddit").agg(F.count(F.lit(1)).alias("_n"))
    a = active.select(F.col("subreddit").alias("subreddit_a"), "author")
    b = active.select(F.col("subreddit").alias("subreddit_b"), "author")
    shared = (a.join(b, "author").filter(F.col("subreddit_a") < F.col("subreddit_b"))
               .groupBy("subreddit_a", "subreddit_b").agg(F.count(F.lit(1)).alias("shared"))
               .filter(F.col("shared") >= min_shared))
    na = sizes.select(F.col("subreddit").alias("subreddit_a"), F.col("_n").alias("_na"))
    nb = sizes.select(F.col("subreddit").alias("subreddit_b"), F.col("_n").alias("_nb"))
    out = shared.join(na, "subreddit_a").join(nb, "subreddit_b")
    return out.select("subreddit_a", "subreddit_b", "shared",
                      (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"))
