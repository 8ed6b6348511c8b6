"""Streaming jobs over a data folder: each table file is read as a stream source.

Each function runs its stream over everything available, then returns the
resolved result table.  Running it again with the same ``out_path`` resumes
from the checkpoint: nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse import schemas
from forumpulse.operators import search as search_ops
from forumpulse.operators.annotate import build_gazetteer
from forumpulse.operators.posts import comments_as_posts, latest_versions, submissions_as_posts
from forumpulse.operators.report import annotate_posts, run_timestamp, sentiment_report
from forumpulse.operators.sentiment import fit
from forumpulse.session import checkpoint_root, work_path
from forumpulse.sources.merged import current_rows, merge_batch
from forumpulse.sources.tables import Tables
from forumpulse.streaming import jobs


def _source(data_dir: str, name: str) -> tuple[str, str]:
    """(glob, base folder) that stream a table file and any later files of that table."""
    base = data_dir.rstrip("/")
    return f"{base}/{name}*.parquet", base


def stream_payloads_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Search responses ingested as a stream; same rows as the batch ingest."""
    out_path = out_path or work_path(spark, "stream_payloads_ingest")
    source, base = _source(data_dir, "search_payloads")
    jobs.ingest_payloads(spark, source, out_path, base_path=base)
    return jobs.ingested_payload_posts(spark, out_path)


def stream_posts_dedupe(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current version of every comment, maintained from the stream of fetched rows."""
    out_path = out_path or work_path(spark, "stream_posts_dedupe")
    source, base = _source(data_dir, "comments")
    jobs.dedupe_comments(spark, source, out_path, base_path=base)
    return jobs.current_comments(spark, out_path)


def stream_watchlist_hits(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Comment searches of the watchlist matched as comments arrive."""
    out_path = out_path or work_path(spark, "stream_watchlist_hits")
    source, base = _source(data_dir, "comments")
    jobs.watch_comments(spark, source, Tables(spark, data_dir).watchlist, out_path, base_path=base)
    return jobs.watched_hits(spark, out_path)


def stream_newest_hits(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The newest 500 comments of every search, kept ready while comments arrive, are edited or deleted."""
    out_path = out_path or work_path(spark, "stream_newest_hits")
    source, base = _source(data_dir, "comments")
    jobs.keep_newest_hits(spark, source, Tables(spark, data_dir).watchlist, out_path, base_path=base)
    return jobs.newest_hits(spark, out_path)


def stream_term_counts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Running mention counts of each watchlist term per subreddit."""
    out_path = out_path or work_path(spark, "stream_term_counts")
    source, base = _source(data_dir, "comments")
    jobs.count_terms(spark, source, Tables(spark, data_dir).watchlist, out_path, base_path=base)
    return jobs.term_mention_counts(spark, out_path)


def stream_term_alerts(spark: SparkSession, data_dir: str, threshold: int = 10,
                       out_path: str | None = None) -> DataFrame:
    """(term, hour) pairs whose on-time comment mentions reach ``threshold``."""
    out_path = out_path or work_path(spark, "stream_term_alerts")
    source, base = _source(data_dir, "comments")
    jobs.alert_terms(spark, source, Tables(spark, data_dir).watchlist, out_path, threshold, base_path=base)
    return jobs.term_alerts(spark, out_path)


def stream_entity_sentiment_hourly(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Hourly entity sentiment counts from on-time comment rows."""
    out_path = out_path or work_path(spark, "stream_entity_sentiment_hourly")
    source, base = _source(data_dir, "comments")
    jobs.entity_sentiment_hourly(spark, source, Tables(spark, data_dir).nlp_annotations, out_path, base_path=base)
    return jobs.hourly_entity_sentiment(spark, out_path)


POSTS_DDL = ("kind string, post_id bigint, subreddit string, text string, created_ts timestamp, "
             "retrieved_ts timestamp")


def stream_watchlist_report(spark: SparkSession, data_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """The watchlist sentiment report, refreshed after every micro-batch of arriving posts.

    Each batch is merged into a table of current posts.  The report covers one
    day, so it is made anew from that table's rows of the day, and replaces
    the previous report.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or work_path(spark, "stream_watchlist_report")
    checkpoint_root(spark)
    searches = search_ops.clean_watchlist(t.watchlist).checkpoint()
    gazetteer = build_gazetteer(t.gazetteer)
    model = fit(t.sentiment_training)
    subs_src, base = _source(data_dir, "submissions")
    com_src, _ = _source(data_dir, "comments")
    cols = ["kind", "post_id", "subreddit", "text", "created_ts", "retrieved_ts"]
    subs = submissions_as_posts(jobs.read_stream(spark, subs_src, schemas.SUBMISSIONS, base)).select(*cols)
    coms = comments_as_posts(jobs.read_stream(spark, com_src, schemas.COMMENTS, base)).select(*cols)

    def newest(rows: DataFrame) -> DataFrame:
        return latest_versions(rows, ["kind", "post_id"], cols[2:])

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out_path}/posts", POSTS_DDL, "post_id", newest, batch_id)
        posts = current_rows(spark, f"{out_path}/posts", POSTS_DDL).where(
            search_ops.in_window(F.col("created_ts"), as_of, "24h"))
        hits = search_ops.watchlist_hits(searches, posts, as_of, "24h", extra_columns=("text",))
        report = sentiment_report(annotate_posts(hits, gazetteer, model), ["kind", "subreddit"], run_timestamp())
        report.write.mode("overwrite").parquet(f"{out_path}/report")

    jobs.run_batches(subs.unionByName(coms), handle, f"{out_path}/_checkpoint")
    return spark.read.parquet(f"{out_path}/report")

