"""Jobs over the stored raw responses of the search service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.functions.timeframe import lookback_start, minus_seconds, time_frame_seconds_col
from forumpulse.operators import posts as post_ops
from forumpulse.operators import search as search_ops
from forumpulse.operators.report import run_timestamp
from forumpulse.session import work_path
from forumpulse.sources import payloads as payload_src
from forumpulse.sources.sinks import append_counts_json
from forumpulse.sources.tables import Tables

PAYLOAD_POST_COLUMNS = ["payload_id", "position", "kind", "subreddit", "text", "search_term", "fetched_ts"]


def payloads_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Posts from stored search responses; malformed responses go to a quarantine table.

    Writes ``<out>/posts`` and ``<out>/quarantine`` (parquet) and returns the posts.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or work_path(spark, "payloads_ingest")
    payloads = t.search_payloads
    payload_src.search_payload_posts(payloads).select(*PAYLOAD_POST_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out_path}/posts")
    payload_src.malformed_search_payloads(payloads).write.mode("errorifexists").parquet(
        f"{out_path}/quarantine")
    return spark.read.parquet(f"{out_path}/posts").select(*PAYLOAD_POST_COLUMNS)


def payload_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search responses that yield no post, with the reason."""
    return payload_src.payload_misses(Tables(spark, data_dir).search_payloads)


COUNT_REPORT_COLUMNS = ["payload_id", "kind", "subreddit", "mention_count", "search_term", "frequency",
                        "time_frame", "load_ts"]


def report_on_counts(payloads: DataFrame, out_path: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Mention counts of every bucket of the count responses, appended as JSON per kind.

    ``fields`` names further bucket fields with their types; each becomes a
    column after ``mention_count``.  Returns this run's rows.
    """
    fields = fields or {}
    columns = [*COUNT_REPORT_COLUMNS[:4], *fields, *COUNT_REPORT_COLUMNS[4:]]
    report = payload_src.count_buckets(payloads, fields).withColumn("load_ts", F.lit(run_timestamp()))
    return append_counts_json(report.select(*columns), out_path)


def counts_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-subreddit mention counts from stored count responses, appended as JSON per kind."""
    return report_on_counts(Tables(spark, data_dir).count_payloads, out_path or work_path(spark, "counts_report"))


def counts_files_report(files_path: str, log: DataFrame, out_path: str,
                        fields: dict[str, str] | None = None) -> DataFrame:
    """The mention-count report from a folder of downloaded count responses.

    ``log`` has one row per download: payload_id, kind, search_term, frequency
    and time_frame (see ``read_downloads`` for the folder's layout).  The
    background count of each bucket is passed on unless ``fields`` asks for others.
    """
    downloads = payload_src.read_downloads(log.sparkSession, files_path, log)
    return report_on_counts(downloads, out_path, {"bg_count": "bigint"} if fields is None else fields)


def matches_until(matches: DataFrame, times: DataFrame, series: list[str]) -> DataFrame:
    """Add ``until`` to each row of ``times``: the matches of its series up to and including its ``ts``.

    ``matches`` has the ``series`` columns and ``ts``.  Both are put in one order
    by time and counted through once, so the work does not grow with the number of
    matches per row of ``times``.  That is done day by day, with the totals of the
    days before added, so that a busy series is spread over many tasks.  Rows with
    a null in ``series`` or ``ts`` are left out.
    """
    rows = matches.select(*series, "ts", F.lit(1).alias("_n")).unionByName(
        times.withColumn("_n", F.lit(0)), allowMissingColumns=True)
    rows = stored(rows.dropna(subset=[*series, "ts"]).withColumn("_day", F.to_date("ts")))
    days = rows.groupBy(*series, "_day").agg(F.sum("_n").alias("_total"))
    before = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*series, "_day", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    same_day = F.sum("_n").over(Window.partitionBy(*series, "_day").orderBy("ts"))
    counted = rows.withColumn("_same_day", same_day).where(F.col("_n") == 0).join(days, [*series, "_day"])
    return counted.select(*times.columns, (F.col("_before") + F.col("_same_day")).alias("until"))


def counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service counts next to counts from our own posts for the same term, subreddit and window."""
    t = Tables(spark, data_dir)
    parsed = payload_src.parse_count_payloads(t.count_payloads).filter(~F.col("malformed"))
    buckets = parsed.select("payload_id", "kind", "search_term", "fetched_ts",
                            time_frame_seconds_col(F.col("time_frame")).alias("_secs"),
                            F.explode("_doc.aggs.subreddit").alias("b"))
    buckets = stored(buckets.filter(F.col("_secs").isNotNull()).select(
        F.monotonically_increasing_id().alias("bucket"), "payload_id", "kind", F.col("b.key").alias("subreddit"),
        F.col("b.doc_count").alias("service_count"), "search_term", "fetched_ts",
        minus_seconds(F.col("fetched_ts"), F.col("_secs")).alias("start_ts")))
    terms = buckets.select("kind", "search_term").distinct()
    posts = post_ops.post_versions(t.submissions, t.comments).select(
        "kind", "post_id", "subreddit", "text", "created_ts", "retrieved_ts")
    series = ["kind", "subreddit", "search_term"]
    matched = search_ops.match_current(posts, terms, kind_col="kind").select(*series, F.col("created_ts").alias("ts"))
    ends = F.inline(F.array(F.struct(F.col("fetched_ts").alias("ts"), F.lit(1).alias("sign")),
                            F.struct(F.col("start_ts").alias("ts"), F.lit(-1).alias("sign"))))
    until = matches_until(matched, buckets.select("bucket", *series, ends), series)
    in_window = until.groupBy("bucket").agg(F.sum(F.col("sign") * F.col("until")).alias("post_count"))
    post_count = F.coalesce(F.col("post_count"), F.lit(0)).cast("bigint")
    return buckets.join(in_window, "bucket", "left").select(
        "payload_id", "subreddit", "service_count", post_count.alias("post_count"),
        (F.col("service_count") - post_count).alias("difference"))


SERIES = ["kind", "search_term", "time_frame", "subreddit"]


def previous_in_series(rows: DataFrame, series: list[str], order: list[str], value: str,
                       bucket: Column) -> DataFrame:
    """Add ``prev_<value>``: the value of the series' previous row in ``order``.

    A single window per series would put a busy series into one task, so
    the lag runs per (series, bucket) — ``bucket`` must grow with the order,
    e.g. the day — and the first row of each bucket takes the last value of
    the series' previous non-empty bucket from a one-row-per-bucket summary.
    """
    w = Window.partitionBy(*series, "_bucket").orderBy(*order)
    local = rows.withColumn("_bucket", bucket).withColumn("_prev", F.lag(value).over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1)
    last_key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    summary = local.groupBy(*series, "_bucket").agg(F.max(last_key).alias("_last"))
    sw = Window.partitionBy(*series).orderBy("_bucket")
    summary = summary.select(*series, "_bucket", F.lag(F.col("_last._v")).over(sw).alias("_carry"))
    keys = [*series, "_bucket"]
    summary = summary.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    joined = local.join(summary, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])  # a key may be null
    joined = joined.drop(*(f"_of_{c}" for c in keys))
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn("prev_" + value, prev).drop("_bucket", "_prev", "_first", "_carry")


def service_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the service's count for a (kind, term, time frame, subreddit) between fetches."""
    buckets = payload_src.count_buckets(Tables(spark, data_dir).count_payloads)
    summed = buckets.groupBy(*SERIES, "payload_id", "fetched_ts").agg(F.sum("mention_count").alias("mention_count"))
    with_prev = previous_in_series(summed, SERIES, ["fetched_ts", "payload_id"], "mention_count",
                                   F.to_date("fetched_ts"))
    return with_prev.select(*SERIES, "payload_id", "fetched_ts", "mention_count",
                            F.col("prev_mention_count").alias("prev_count"),
                            (F.col("mention_count") - F.col("prev_mention_count")).alias("change"))


SEARCH = ["kind", "search_term", "subreddit"]


def uncovered_times(responses: DataFrame, cap: int = search_ops.SEARCH_CAP, lookback: str = "24h") -> DataFrame:
    """(search, gap_start, gap_end): the longest stretches of each search's span that no response covers.

    ``responses`` are search payloads.  One covers the ``lookback`` before its
    fetch, unless it is malformed, has no data, or was cut off at ``cap``
    posts.  As all cover equally long times, gaps lie between neighbours by
    time; those are found day by day, so that a search fetched very often is
    spread over many tasks.
    """
    whole = ~F.col("malformed") & F.col("_has_data") & (F.size("_doc.data") < cap)
    term = F.lower(F.trim("search_term")).alias("search_term")
    fetches = payload_src.parse_search_payloads(responses).select("kind", term, "subreddit", "fetched_ts", whole.alias("covers"))
    fetches = stored(fetches.groupBy(*SEARCH, "fetched_ts").agg(F.max("covers").alias("covers")))
    begins = lookback_start(F.col("fetched_ts"), lookback)
    covering = previous_in_series(fetches.where("covers"), SEARCH, ["fetched_ts"], "fetched_ts", F.to_date("fetched_ts"))
    between = covering.select(*SEARCH, F.col("prev_fetched_ts").alias("gap_start"), begins.alias("gap_end"))

    covered = F.when(F.col("covers"), F.col("fetched_ts"))
    spans = fetches.groupBy(*SEARCH).agg(
        F.min(begins).alias("start"), F.max("fetched_ts").alias("end"),
        F.min(F.when(F.col("covers"), begins)).alias("first"), F.max(covered).alias("last"))
    before = spans.select(*SEARCH, "start", F.coalesce("first", "end"))
    after = spans.select(*SEARCH, "last", "end")
    return between.union(before).union(after).where("gap_start < gap_end")


def download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The times that no download of a search covers, because a run was late, failed or was cut off."""
    return uncovered_times(Tables(spark, data_dir).search_payloads)
