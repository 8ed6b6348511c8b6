"""Posts: current versions of the submission and comment dumps.

The dumps hold every fetched version of a post; the current version is the
row with the latest ``retrieved_ts`` (rows tying on it are copies).  Picking
it is a ``groupBy`` on the post id with ``max(struct(retrieved_ts, ...))``:
Spark combines versions on the map side before the shuffle, so a post
fetched a million times still moves one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import is_blank

POST_COLUMNS = ["kind", "post_id", "sub_id", "parent_id", "subreddit", "author", "text", "score",
                "created_ts", "retrieved_ts"]


def submissions_as_posts(submissions: DataFrame) -> DataFrame:
    """Submission rows in the common post layout (kind S, text = title)."""
    return submissions.select(
        F.lit("S").alias("kind"), F.col("sub_id").alias("post_id"), F.col("sub_id"),
        F.lit(None).cast("bigint").alias("parent_id"), "subreddit", "author",
        F.col("title").alias("text"), "score", "created_ts", "retrieved_ts")


def comments_as_posts(comments: DataFrame) -> DataFrame:
    """Comment rows in the common post layout (kind C, text = body)."""
    return comments.select(
        F.lit("C").alias("kind"), F.col("comment_id").alias("post_id"), "sub_id", "parent_id",
        "subreddit", "author", F.col("body").alias("text"), "score", "created_ts", "retrieved_ts")


def post_versions(submissions: DataFrame | None, comments: DataFrame | None) -> DataFrame:
    """Every fetched row of both dumps, in the common post layout."""
    parts = []
    if submissions is not None:
        parts.append(submissions_as_posts(submissions))
    if comments is not None:
        parts.append(comments_as_posts(comments))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_versions(versions: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    count_versions: bool = False) -> DataFrame:
    """One row per key: the version with the greatest ``retrieved_ts``.

    ``columns`` are the value columns to keep (``retrieved_ts`` is always
    kept); selecting only what the caller needs keeps the shuffle narrow.
    With ``count_versions`` a ``versions`` column counts distinct
    ``retrieved_ts`` values of the key, on rows without the other columns.
    """
    value_cols = [c for c in columns if c not in keys and c != "retrieved_ts"]
    latest = F.max(F.struct(F.col("retrieved_ts"), *[F.col(c) for c in value_cols])).alias("_v")
    out = versions.groupBy(*keys).agg(latest)
    if count_versions:
        counts = versions.groupBy(*keys).agg(F.count_distinct("retrieved_ts").alias("versions"))
        same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        out = out.alias("a").join(counts.alias("b"), same).select("a.*", "b.versions")
    select = [F.col(k) for k in keys] + [F.col("_v." + c).alias(c) for c in value_cols]
    select.append(F.col("_v.retrieved_ts").alias("retrieved_ts"))
    if count_versions:
        select.append(F.col("versions"))
    return out.select(*select)


def current_posts(submissions: DataFrame | None, comments: DataFrame | None,
                  columns: Sequence[str] = tuple(POST_COLUMNS), count_versions: bool = False) -> DataFrame:
    """Current version of every post of both kinds, with the requested columns."""
    versions = post_versions(submissions, comments)
    wanted = [c for c in columns if c not in ("kind", "post_id")]
    if "retrieved_ts" not in wanted:
        wanted.append("retrieved_ts")
    versions = versions.select("kind", "post_id", *wanted)
    out = latest_versions(versions, ["kind", "post_id"], wanted, count_versions)
    keep = ["kind", "post_id", *[c for c in columns if c not in ("kind", "post_id")]]
    if count_versions:
        keep.append("versions")
    return out.select(*keep)


def posts_table(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """The posts table: current version of every post, with its version count."""
    return current_posts(submissions, comments, POST_COLUMNS, count_versions=True)


def write_posts_table(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write posts as parquet partitioned by kind and UTC day of ``created_ts`` (to a new path).

    Rows are range-partitioned on (kind, day, post_id) first: each task then
    writes into few day folders, and a busy day is split over as many tasks
    as its size needs instead of landing in one.
    """
    (posts.withColumn("day", F.to_date("created_ts"))
          .repartitionByRange("kind", "day", "post_id")
          .write.mode(mode).partitionBy("kind", "day").parquet(path))


def is_removed_text(text: Column) -> Column:
    """Text that, trimmed, is the ``[deleted]`` or ``[removed]`` marker (case-sensitive)."""
    trimmed = F.trim(text)
    return trimmed.isin("[deleted]", "[removed]")


def valid_author(author: Column) -> Column:
    """Authors that identify somebody: not null and not ``[deleted]``."""
    return author.isNotNull() & (author != "[deleted]")


def post_rejects(posts: DataFrame, submissions_current: DataFrame) -> DataFrame:
    """Quarantine rows (kind, post_id, reason) for current posts failing a check.

    ``submissions_current`` is (sub_id, created_ts) of the current
    submissions, used by the orphan and early-reply checks of comments.
    """
    subs = submissions_current.select(F.col("sub_id").alias("_sid"), F.col("created_ts").alias("_sub_ts"))
    comments = posts.filter(F.col("kind") == "C").select("kind", "post_id", "sub_id", "created_ts")
    linked = comments.join(subs, comments.sub_id == subs._sid, "left")
    thread_checks = linked.select(
        "kind", "post_id",
        F.array(
            F.when(F.col("_sid").isNull(), F.lit("orphan")),
            F.when(F.col("created_ts") < F.col("_sub_ts"), F.lit("early_reply")),
        ).alias("reasons"))
    text = F.col("text")
    row_checks = posts.select(
        "kind", "post_id",
        F.array(
            F.when(text.isNull(), F.lit("null_text")),
            F.when(text.isNotNull() & is_blank(text), F.lit("blank_text")),
            F.when(is_removed_text(text), F.lit("removed_text")),
            F.when(F.col("created_ts") > F.col("retrieved_ts"), F.lit("created_after_retrieval")),
        ).alias("reasons"))
    both = row_checks.unionByName(thread_checks)
    return (both.select("kind", "post_id", F.explode("reasons").alias("reason"))
                .filter(F.col("reason").isNotNull()))


def removal_rates(posts: DataFrame) -> DataFrame:
    """Share of deleted or removed posts per kind, subreddit and UTC day."""
    trimmed = F.trim(F.col("text"))
    return (posts.groupBy("kind", "subreddit", F.to_date("created_ts").alias("day"))
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.count_if(trimmed == "[deleted]").alias("deleted"),
                      F.count_if(trimmed == "[removed]").alias("removed"))
                 .withColumn("removed_share", (F.col("deleted") + F.col("removed")) / F.col("posts")))
