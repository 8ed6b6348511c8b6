"""Continuous jobs over landing folders of parquet files.

Every job reads its source with ``readStream`` and a declared schema and
writes through ``foreachBatch``.  Exactly-once output comes from two
pieces: the source offsets are kept in the query's checkpoint, and each
micro-batch writes into a folder named by its batch id in overwrite mode,
so a batch that is replayed after a failure replaces its own earlier
attempt instead of adding to it.  Tables that merge many batches (latest
version per id, earliest hit, counts) rewrite only the buckets that a batch
touches (``sources.merged``), so neither state nor work per batch grows with
the stream.  Only folders the job itself manages under its ``out_path`` are
ever overwritten.

``source`` is a folder or glob of parquet files; ``base_path`` is the
folder under which new files land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse import schemas
from forumpulse.functions.joins import stored
from forumpulse.functions.text import fold, fold_core
from forumpulse.functions.timeframe import minus_seconds
from forumpulse.operators import posts as post_ops
from forumpulse.operators import search as search_ops
from forumpulse.operators.ranking import top_k_per_group
from forumpulse.plans import entities as entity_plans
from forumpulse.sources import payloads as payload_src
from forumpulse.sources.merged import bucket_number, current_rows, merge_batch, replace_buckets
from forumpulse.sources.tables import read_or_empty

ON_TIME_SECONDS = 6 * 3600


def read_stream(spark: SparkSession, source: str, schema, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``handler`` and wait for the end."""
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, table: str, schema_ddl: str) -> DataFrame:
    return read_or_empty(spark, table, schema_ddl)


# --- search responses -------------------------------------------------------

PAYLOAD_POSTS_DDL = ("payload_id bigint, position int, kind string, subreddit string, text string, "
                     "search_term string, fetched_ts timestamp")
QUARANTINE_DDL = ("payload_id bigint, kind string, search_term string, subreddit string, "
                  "fetched_ts timestamp, payload string")


def ingest_payloads(spark: SparkSession, source: str, out_path: str, base_path: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse search responses as they land: posts to ``<out>/posts``, bad ones to ``<out>/quarantine``."""
    stream = read_stream(spark, source, schemas.SEARCH_PAYLOADS, base_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        payload_src.search_payload_posts(batch).write.mode("overwrite").parquet(
            _batch_path(f"{out_path}/posts", batch_id))
        payload_src.malformed_search_payloads(batch).write.mode("overwrite").parquet(
            _batch_path(f"{out_path}/quarantine", batch_id))
        batch.unpersist()

    return run_batches(stream, handle, f"{out_path}/_checkpoint")


def ingested_payload_posts(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_batches(spark, f"{out_path}/posts", PAYLOAD_POSTS_DDL).drop("batch_id")


def quarantined_payloads(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_batches(spark, f"{out_path}/quarantine", QUARANTINE_DDL).drop("batch_id")


# --- current comments -------------------------------------------------------

COMMENT_COLUMNS = ["comment_id", "sub_id", "parent_id", "subreddit", "author", "body", "score",
                   "created_ts", "retrieved_ts"]
COMMENTS_DDL = ("comment_id bigint, sub_id bigint, parent_id bigint, subreddit string, author string, "
                "body string, score int, created_ts timestamp, retrieved_ts timestamp")


def dedupe_comments(spark: SparkSession, source: str, out_path: str, base_path: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of fetched comment rows into the current-comments table.

    The row with the latest ``retrieved_ts`` wins, whichever arrives first.
    """
    stream = read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger)

    def latest(rows: DataFrame) -> DataFrame:
        return post_ops.latest_versions(rows, ["comment_id"], COMMENT_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out_path}/comments", COMMENTS_DDL, "comment_id", latest, batch_id)

    return run_batches(stream, handle, f"{out_path}/_checkpoint")


def current_comments(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, f"{out_path}/comments", COMMENTS_DDL)


# --- watchlist hits ---------------------------------------------------------

HITS_DDL = "search_term string, subreddit string, comment_id bigint, first_retrieved_ts timestamp"


def watch_comments(spark: SparkSession, source: str, watchlist: DataFrame, out_path: str,
                   base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match arriving comments against the comment searches of a static watchlist."""
    searches = search_ops.clean_watchlist(watchlist).filter(F.col("kind") == "C")
    searches = stored(searches.select("search_term", "subreddit", fold(F.trim("search_term")).alias("_fterm"))
                      .filter(fold_core(F.trim("search_term")) != ""))
    stream = read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger)
    stream = stream.filter(F.col("body").isNotNull()).withColumn("_ftext", fold(F.col("body")))
    hits = stream.join(searches, "subreddit").filter(F.instr(F.col("_ftext"), F.col("_fterm")) > 0)

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("search_term", "subreddit", "comment_id").agg(
            F.min("first_retrieved_ts").alias("first_retrieved_ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out_path}/hits", HITS_DDL, "comment_id", earliest, batch_id)

    return run_batches(hits.select("search_term", "subreddit", "comment_id", F.col("retrieved_ts").alias("first_retrieved_ts")),
                       handle, f"{out_path}/_checkpoint")


def watched_hits(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, f"{out_path}/hits", HITS_DDL)


# --- newest hits of every search ---------------------------------------------

MATCHES_DDL = "comment_id bigint, subreddit string, created_ts timestamp, retrieved_ts timestamp, terms array<string>"
NEWEST_DDL = "search_term string, subreddit string, comment_id bigint, created_ts timestamp, retrieved_ts timestamp"


def _newest(hits: DataFrame, cap: int, *within: str) -> DataFrame:
    return top_k_per_group(hits, [*within, "search_term", "subreddit"], [F.desc("created_ts"), F.desc("comment_id")], cap).drop("rank")


def keep_newest_hits(spark: SparkSession, source: str, watchlist: DataFrame, out_path: str, cap: int = search_ops.SEARCH_CAP,
                     base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the newest ``cap`` comments of every comment search ready, by their current texts.

    ``<out>/comments`` knows of each comment its current version and the terms
    that it matches, but not its text.  ``<out>/newest`` holds the newest hits
    of each search within each range of comment ids.  A batch renews both for
    the ranges that it touches, so a hit that is edited away makes room for the
    one behind it, and the newest hits of all ranges hold those of the search.
    """
    searches = search_ops.clean_watchlist(watchlist).filter(F.col("kind") == "C")
    searches = stored(searches.select("search_term", "subreddit", fold(F.trim("search_term")).alias("_fterm"))
                      .filter(fold_core(F.trim("search_term")) != ""))
    stream = read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger)
    version = ["comment_id", "subreddit", "created_ts", "retrieved_ts"]
    stream = stream.select(*version, fold(F.col("body")).alias("_ftext"))

    def latest(rows: DataFrame) -> DataFrame:
        return post_ops.latest_versions(rows, ["comment_id"], ["subreddit", "created_ts", "terms"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        term = F.when(F.instr("_ftext", F.col("_fterm")) > 0, F.col("search_term"))
        matched = batch.join(searches, "subreddit", "left").groupBy(*version).agg(F.collect_set(term).alias("terms"))
        touched = merge_batch(matched, f"{out_path}/comments", MATCHES_DDL, "comment_id", latest, batch_id)
        if touched:
            comments = current_rows(spark, f"{out_path}/comments", MATCHES_DDL, touched, before=batch_id + 1)
            # Comments without a term count as a search of their own, so that a range which loses its last hit is written too.
            hits = comments.select(F.explode_outer("terms").alias("search_term"), *version).withColumn("range", bucket_number("comment_id"))
            replace_buckets(_newest(hits, cap, "range").drop("range"), f"{out_path}/newest", "comment_id", batch_id)

    return run_batches(stream, handle, f"{out_path}/_checkpoint")


def newest_hits(spark: SparkSession, out_path: str, cap: int = search_ops.SEARCH_CAP) -> DataFrame:
    """The newest ``cap`` hits of each search as of the last batch."""
    return _newest(current_rows(spark, f"{out_path}/newest", NEWEST_DDL).where(F.col("search_term").isNotNull()), cap)


# --- running term counts and alerts ----------------------------------------

MENTIONS_DDL = "search_term string, subreddit string, comment_id bigint"
TIMED_MENTIONS_DDL = "search_term string, comment_id bigint, window_start timestamp"
ALERTS_DDL = "search_term string, window_start timestamp, mentions bigint"
DAY = "unix_date(date(window_start))"


def _term_matches(stream: DataFrame, watchlist: DataFrame) -> DataFrame:
    posts = stream.select("comment_id", "subreddit", "created_ts", F.col("body").alias("text"))
    return search_ops.term_occurrences(posts, stored(search_ops.distinct_terms(watchlist)))


def count_terms(spark: SparkSession, source: str, watchlist: DataFrame, out_path: str,
                base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of the comments that mention each term, each once, whatever its copies and versions."""
    stream = read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out_path}/mentions", MENTIONS_DDL, "comment_id", DataFrame.distinct, batch_id)

    return run_batches(_term_matches(stream, watchlist).select("search_term", "subreddit", "comment_id"), handle,
                       f"{out_path}/_checkpoint")


def term_mention_counts(spark: SparkSession, out_path: str) -> DataFrame:
    mentions = current_rows(spark, f"{out_path}/mentions", MENTIONS_DDL)
    return mentions.groupBy("search_term", "subreddit").agg(F.count(F.lit(1)).alias("mentions"))


def _on_time(stream: DataFrame) -> DataFrame:
    limit = minus_seconds(F.col("retrieved_ts"), ON_TIME_SECONDS)
    return stream.filter(limit <= F.col("created_ts"))


def _in_hours_of(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows in the hours that a batch touches; their range reaches the scan, so older files are skipped."""
    first, last = batch.agg(F.min("window_start"), F.max("window_start")).first()
    return (rows.where(F.col("window_start").between(F.lit(first), F.lit(last)))
                .join(batch.select("window_start").distinct(), "window_start", "left_semi"))


def alert_terms(spark: SparkSession, source: str, watchlist: DataFrame, out_path: str, threshold: int = 10,
                base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly on-time mentions per term; alerts when a term's hour reaches ``threshold``.

    ``<out>/alerts`` holds every (term, hour) at or above the threshold with
    its current count; ``<out>/events`` receives each alert once, in the
    batch where it first reached the threshold.  Only the hours that a batch
    touches are counted again.
    """
    stream = _on_time(read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger))
    timed = _term_matches(stream, watchlist).select(
        "search_term", "comment_id", F.date_trunc("hour", "created_ts").alias("window_start"))

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("search_term", "comment_id").agg(F.min("window_start").alias("window_start"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_batch(batch, f"{out_path}/mentions", TIMED_MENTIONS_DDL, "comment_id", once, batch_id)
        counts = _in_hours_of(current_rows(spark, f"{out_path}/mentions", TIMED_MENTIONS_DDL), batch).groupBy(
            "search_term", "window_start").agg(F.count(F.lit(1)).alias("mentions"))
        alerts = counts.where(F.col("mentions") >= threshold).persist()
        earlier = current_rows(spark, f"{out_path}/alerts", ALERTS_DDL, before=batch_id)
        fresh = alerts.join(earlier, ["search_term", "window_start"], "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_path(f"{out_path}/events", batch_id))
        merge_batch(alerts, f"{out_path}/alerts", ALERTS_DDL, "window_start", _highest("search_term", "mentions"), batch_id, DAY)
        alerts.unpersist()
        batch.unpersist()

    return run_batches(timed, handle, f"{out_path}/_checkpoint")


def _highest(name: str, *counts: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the newest counts of each (name, hour): counts only ever rise."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(name, "window_start").agg(F.max(F.struct(*counts)).alias("_n")).select(
            name, "window_start", "_n.*")

    return merge


def term_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, f"{out_path}/alerts", ALERTS_DDL)


# --- hourly entity sentiment ------------------------------------------------

COUNTED_DDL = "comment_id bigint, window_start timestamp, sentiment string, entities array<string>"
HOURLY_DDL = "entity string, window_start timestamp, posts bigint, positive bigint, negative bigint"


def entity_sentiment_hourly(spark: SparkSession, source: str, annotations: DataFrame, out_path: str,
                            base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly entity sentiment from on-time comment rows joined to static annotations.

    The annotations are prepared once; each batch joins its own comments to
    them and counts the hours that it touches again.
    """
    ann = annotations.filter(F.col("kind") == "C")
    flags = entity_plans.post_flags(ann).select(F.col("post_id").alias("comment_id"), "sentiment")
    ents = (entity_plans.entity_rows(ann).groupBy("post_id").agg(F.collect_list("entity").alias("entities"))
            .select(F.col("post_id").alias("comment_id"), "entities"))
    per_comment = stored(flags.join(ents, "comment_id"))
    stream = _on_time(read_stream(spark, source, schemas.COMMENTS, base_path, max_files_per_trigger))
    timed = stream.select("comment_id", F.date_trunc("hour", "created_ts").alias("window_start"))

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("comment_id").agg(F.min(F.struct("window_start", "sentiment", "entities")).alias("_c")).select(
            "comment_id", "_c.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().join(per_comment, "comment_id").persist()
        merge_batch(batch, f"{out_path}/comments", COUNTED_DDL, "comment_id", once, batch_id)
        counted = _in_hours_of(current_rows(spark, f"{out_path}/comments", COUNTED_DDL), batch)
        hourly = (counted.select(F.explode("entities").alias("entity"), "window_start", "sentiment")
                  .groupBy("entity", "window_start")
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.count_if(F.col("sentiment") == "positive").alias("positive"),
                       F.count_if(F.col("sentiment") == "negative").alias("negative")))
        merge_batch(hourly, f"{out_path}/hourly", HOURLY_DDL, "window_start",
                    _highest("entity", "posts", "positive", "negative"), batch_id, DAY)
        batch.unpersist()

    return run_batches(timed, handle, f"{out_path}/_checkpoint")


def hourly_entity_sentiment(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, f"{out_path}/hourly", HOURLY_DDL)
