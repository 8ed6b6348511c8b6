"""Watchlist jobs: searches, the sentiment report and its variants.

Every function takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame; jobs with a sink
write it under the session's checkpoint folder (or a given path) and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.functions.text import fold_core
from forumpulse.operators import search as search_ops
from forumpulse.operators.annotate import build_gazetteer
from forumpulse.operators.posts import current_posts, post_versions
from forumpulse.operators.ranges import sentiment_ranges
from forumpulse.operators.report import (annotate_posts, finished_annotation_units, load_stamp,
                                         report_all_entities, report_rows, run_timestamp, sentiment_aggregate,
                                         sentiment_report)
from forumpulse.operators.search import SEARCH_CAP, SEARCH_KEYS, clean_watchlist
from forumpulse.operators.sentiment import fit
from forumpulse.operators.spelling import nearest_names
from forumpulse.plans.resume import open_buckets, read_run, run_report_buckets, search_bucket
from forumpulse.session import checkpoint_root, work_path
from forumpulse.sources import search_index
from forumpulse.sources.payloads import payload_misses, read_downloads, search_payload_posts
from forumpulse.sources.sinks import append_report_json, read_watchlist_lists, write_watchlist_csv
from forumpulse.sources.tables import Tables

REPORT_COLUMNS = ["kind", "subreddit", "named_entities", "entity_type", "positive_count",
                  "positive_confidence_avg", "negative_count", "negative_confidence_avg", "load_ts"]
HIT_COLUMNS = ["kind", "search_term", "subreddit", "post_id", "created_ts"]
SEARCH_VERSION_COLUMNS = ["kind", "post_id", "subreddit", "text", "created_ts", "retrieved_ts"]


def _versions(t: Tables, columns=SEARCH_VERSION_COLUMNS) -> DataFrame:
    return post_versions(t.submissions, t.comments).select(*columns)


def watchlist_hits(spark: SparkSession, data_dir: str, as_of=None, cap: int | None = SEARCH_CAP,
                   index_path: str | None = None) -> DataFrame:
    """Every watchlist search at once: recent matching posts, at most ``cap`` per search.

    With ``index_path`` the posts are found in that search index, without reading their texts.
    """
    t = Tables(spark, data_dir)
    if index_path:
        return search_index.indexed_hits(spark, index_path, clean_watchlist(t.watchlist), as_of, "24h", cap)
    hits = search_ops.watchlist_hits(clean_watchlist(t.watchlist), _versions(t), as_of, "24h", cap)
    return hits.select(*HIT_COLUMNS)


def watchlist_misses(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Searches of the watchlist that found no post."""
    t = Tables(spark, data_dir)
    searches = clean_watchlist(t.watchlist)
    matches = search_ops.search_matches(searches, _versions(t), as_of, "24h")
    return search_ops.watchlist_misses(searches, matches)


def watchlist_repairs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """For searches that find nothing, the community or the name that was probably meant.

    A community is only proposed if that of the search has no posts of its
    kind, and a name if the gazetteer doesn't hold the search's term.
    """
    t = Tables(spark, data_dir)
    misses = stored(watchlist_misses(spark, data_dir, as_of)
                    .withColumns({"_sub": F.lower("subreddit"), "_term": fold_core(F.trim("search_term"))}))
    communities = current_posts(t.submissions, t.comments, ["kind", "post_id", "subreddit"]).select(
        "kind", F.col("subreddit").alias("name"), F.lower("subreddit").alias("text")).distinct()
    communities = stored(communities)
    missing = misses.join(communities.select("kind", F.col("name").alias("subreddit")), ["kind", "subreddit"], "left_anti")
    subs = nearest_names(missing.withColumn("text", F.col("_sub")), communities, ["kind"])
    phrases = t.gazetteer.select(F.trim("phrase").alias("name"), fold_core(F.trim("phrase")).alias("text"))
    names = nearest_names(misses.withColumn("text", F.col("_term")), phrases, []).where("edits > 0")
    found = (misses.join(names.select(F.col("text").alias("_term"), F.col("name").alias("suggested_term")), "_term", "left")
             .join(missing.join(subs.select("kind", F.col("text").alias("_sub"), F.col("name").alias("suggested_subreddit")), ["kind", "_sub"])
                   .select(*SEARCH_KEYS, "suggested_subreddit"), SEARCH_KEYS, "left"))
    return found.where("suggested_term IS NOT NULL OR suggested_subreddit IS NOT NULL").select(
        *SEARCH_KEYS, "suggested_term", "suggested_subreddit")


def search_coverage(spark: SparkSession, data_dir: str, as_of=None, cap: int = SEARCH_CAP) -> DataFrame:
    """Per search: matches before the cap, kept, capped and the kept time range."""
    t = Tables(spark, data_dir)
    searches = clean_watchlist(t.watchlist)
    matches = search_ops.search_matches(searches, _versions(t), as_of, "24h")
    return search_ops.search_coverage(searches, matches, cap)


def watchlist_publish(spark: SparkSession, data_dir: str, lists_path: str | None = None) -> DataFrame:
    """Clean the watchlist and replace the stored search lists (one headed CSV per kind).

    Returns the published rows as read back from the CSV files.
    """
    lists_path = lists_path or work_path(spark, "watchlist")
    write_watchlist_csv(clean_watchlist(Tables(spark, data_dir).watchlist), lists_path)
    return read_watchlist_lists(spark, lists_path).select(*SEARCH_KEYS)


def _report_inputs(spark: SparkSession, data_dir: str, lists_path: str | None):
    t = Tables(spark, data_dir)
    if lists_path is None:
        lists_path = work_path(spark, "watchlist")
        write_watchlist_csv(clean_watchlist(t.watchlist), lists_path)
    searches = clean_watchlist(read_watchlist_lists(spark, lists_path))
    return t, searches


def _annotated_hits(t: Tables, searches: DataFrame, as_of, cap: int | None) -> tuple[DataFrame, DataFrame]:
    """The searches' hits with their texts, and the same annotated."""
    hits = search_ops.watchlist_hits(searches, _versions(t), as_of, "24h", cap, extra_columns=("text",))
    checkpoint_root(t.spark)
    hits = hits.checkpoint()
    return hits, annotate_posts(hits, build_gazetteer(t.gazetteer), fit(t.sentiment_training))


def report_ranges(spark: SparkSession, data_dir: str, as_of=None, cap: int | None = SEARCH_CAP) -> DataFrame:
    """The averages of the watchlist report, each with the range in which chance alone may put it (95 %)."""
    t = Tables(spark, data_dir)
    _, annotated = _annotated_hits(t, clean_watchlist(t.watchlist), as_of, cap)
    return sentiment_ranges(report_rows(annotated), ["kind", "subreddit", "named_entities", "entity_type"])


def build_watchlist_report(spark: SparkSession, data_dir: str, as_of=None, cap: int | None = SEARCH_CAP,
                           lists_path: str | None = None, load_ts: dt.datetime | None = None,
                           among: Column | None = None):
    """(report, misses) DataFrames of the whole watchlist job, or of the searches ``among`` it, not yet written."""
    t, searches = _report_inputs(spark, data_dir, lists_path)
    if among is not None:
        searches = searches.where(among)
    hits, annotated = _annotated_hits(t, searches, as_of, cap)
    report = sentiment_report(annotated, ["kind", "subreddit"], load_ts or run_timestamp())
    misses = search_ops.watchlist_misses(searches, hits)
    return report.select(*REPORT_COLUMNS), misses


def watchlist_report(spark: SparkSession, data_dir: str, as_of=None, cap: int | None = SEARCH_CAP,
                     out_path: str | None = None, lists_path: str | None = None) -> DataFrame:
    """The whole job: sentiment report for every search of both kinds, appended as JSON.

    Reads the search lists from CSV (publishing the table's watchlist first
    when no lists are given), appends the report partitioned by kind, writes
    the searches without hits beside it, and returns this run's rows as
    written (earlier runs in the same folder are left in place).
    """
    out_path = out_path or work_path(spark, "watchlist_report")
    load_ts = run_timestamp()
    report, misses = build_watchlist_report(spark, data_dir, as_of, cap, lists_path, load_ts)
    written = append_report_json(report, f"{out_path}/report")
    misses.withColumn("load_ts", F.lit(load_ts)).write.mode("append").json(f"{out_path}/misses")
    return written


def annotation_report(spark: SparkSession, data_dir: str, as_of=None, cap: int | None = SEARCH_CAP,
                      out_path: str | None = None) -> DataFrame:
    """The report from the external model's finished annotations of the hits.

    Each annotation row of a hit counts on its own; its units are every
    combination of a distinct non-O tag, a sentiment label and a metadata
    value (the model's arrays are unnested independently).
    """
    t = Tables(spark, data_dir)
    hits = search_ops.watchlist_hits(clean_watchlist(t.watchlist), _versions(t), as_of, "24h", cap)
    ann = t.nlp_annotations
    rows = hits.join(ann, ["kind", "post_id"])
    rows = rows.filter(F.array_contains("finished_ner_converter", F.col("search_term")))
    units = finished_annotation_units(rows).withColumn("named_entities", F.col("search_term"))
    report = load_stamp(sentiment_aggregate(units, ["kind", "subreddit", "named_entities", "entity_type"]),
                        run_timestamp())
    return append_report_json(report.select(*REPORT_COLUMNS), out_path or work_path(spark, "annotation_report"))


def entity_report_all(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Report counts for every entity the annotator finds in recent posts.

    Each fetched version is annotated where it is read; only the annotations
    of posts with entities are shuffled, to keep those of current versions.
    """
    t = Tables(spark, data_dir)
    versions = _versions(t)
    recent = versions.filter(search_ops.in_window(F.col("created_ts"), as_of, "24h") & F.col("text").isNotNull())
    version = ["kind", "post_id", "retrieved_ts"]
    annotated = annotate_posts(recent, build_gazetteer(t.gazetteer), fit(t.sentiment_training), keys=version) \
        .select(*version, "subreddit", "tags", "chunks", "sentiment", "confidence").where(F.size("chunks") > 0)
    annotated = search_ops.keep_current(annotated, versions).dropDuplicates(["kind", "post_id"])
    return report_all_entities(annotated, ["kind", "subreddit"], run_timestamp()).select(*REPORT_COLUMNS)


def report_on_payloads(payloads: DataFrame, gazetteer: DataFrame, training: DataFrame, out_path: str) -> DataFrame:
    """The sentiment report of each search response, by the term that it was fetched for.

    ``payloads`` has payload_id, kind, search_term and payload.  The report is
    appended as JSON, partitioned by kind; this run's rows are returned.
    """
    annotated = annotate_posts(search_payload_posts(payloads), build_gazetteer(gazetteer), fit(training),
                               keys=["payload_id", "position"])
    report = sentiment_report(annotated, ["payload_id", "kind", "subreddit"], run_timestamp())
    return append_report_json(report.select("payload_id", *REPORT_COLUMNS), out_path)


def payload_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-response sentiment report from stored raw search payloads."""
    t = Tables(spark, data_dir)
    return report_on_payloads(t.search_payloads, t.gazetteer, t.sentiment_training,
                              out_path or work_path(spark, "payload_report"))


def payload_files_report(files_path: str, log: DataFrame, gazetteer: DataFrame, training: DataFrame,
                         out_path: str) -> DataFrame:
    """The sentiment report from a folder of downloaded search responses.

    ``log`` has one row per download: payload_id, kind and search_term (see
    ``read_downloads`` for the folder's layout).  ``<out_path>/report`` gets the
    report, ``<out_path>/misses`` the downloads without a usable post and why.
    """
    downloads = stored(read_downloads(log.sparkSession, files_path, log))  # opening each file takes longest
    payload_misses(downloads).write.mode("append").json(f"{out_path}/misses")
    return report_on_payloads(downloads, gazetteer, training, f"{out_path}/report")


def watchlist_report_resume(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of=None,
                            out_path: str | None = None, buckets: int = 8,
                            stop_after: int | None = None) -> DataFrame:
    """Run (or restart) a report run so every search's rows are written exactly once.

    The searches are split into ``buckets`` by a hash of (kind, subreddit,
    search_term).  Each bucket is written to its own folder with overwrite
    semantics and then recorded in the run's ledger.  A restart reads the
    ledger first and runs only the searches of the buckets that it lacks.
    ``stop_after`` stops the run after that many buckets (used to exercise
    restarts).
    """
    out_path = out_path or work_path(spark, "watchlist_report_resume")
    run_id = run_id or uuid.uuid4().hex
    started = None if as_of is None else str(as_of)
    if pending := open_buckets(spark, out_path, run_id, buckets, started):
        among = search_bucket(["kind", "subreddit", "search_term"], buckets).isin(pending)
        report, _ = build_watchlist_report(spark, data_dir, as_of, among=among)
        run_report_buckets(spark, report, out_path, run_id, buckets, stop_after, started)
    return read_run(spark, out_path, run_id)
