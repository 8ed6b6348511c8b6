"""Reports over time: one clean history of all runs, and only what changed since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.operators.annotate import build_gazetteer
from forumpulse.operators.report import annotate_posts, load_stamp, run_timestamp, sentiment_report
from forumpulse.operators.search import SEARCH_CAP, SEARCH_KEYS, clean_watchlist, watchlist_hits
from forumpulse.operators.sentiment import fit
from forumpulse.schemas import REPORT_COLUMNS
from forumpulse.sources.sinks import read_report_json
from forumpulse.sources.tables import Tables

HISTORY_KEYS = ["run_day", "kind", "subreddit", "named_entities", "entity_type"]


def report_history(spark: SparkSession, report_path: str, out_path: str) -> DataFrame:
    """One table of daily sentiment per search from the report files that many runs appended.

    Of each UTC day only the last run counts, for all searches and both kinds,
    and rows that were appended twice count once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("load_ts") / 86_400_000_000).cast("int"))
    rows = read_report_json(spark, report_path).withColumn("run_day", day)
    last_runs = rows.groupBy("run_day").agg(F.max("load_ts").alias("load_ts"))
    history = rows.join(last_runs, ["run_day", "load_ts"], "left_semi").dropDuplicates(HISTORY_KEYS)
    history.select("run_day", *REPORT_COLUMNS).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def search_hits(t: Tables, versions: DataFrame, as_of: dt.datetime | str | None = None,
                cap: int | None = SEARCH_CAP) -> DataFrame:
    """The hits of all watchlist searches, with each post's text and its digest."""
    hits = watchlist_hits(clean_watchlist(t.watchlist), versions, as_of, "24h", cap, extra_columns=("text",))
    return hits.withColumn("text_sha256", F.sha2("text", 256))


def store_hits(hits: DataFrame, path: str) -> None:
    """Keep a run's hits, without their texts, for the next run to compare with."""
    hits.select(*SEARCH_KEYS, "post_id", "text_sha256").write.mode("errorifexists").parquet(path)


def changed_searches(hits: DataFrame, previous: DataFrame) -> DataFrame:
    """Searches with a hit that only one of the runs has, or that has another text now."""
    keys = [*SEARCH_KEYS, "post_id", "text_sha256"]
    runs = hits.select(*keys, F.lit(1).alias("run")).unionByName(previous.select(*keys, F.lit(2).alias("run")))
    return runs.groupBy(*keys).agg(F.count_distinct("run").alias("runs")).where("runs = 1").select(*SEARCH_KEYS).distinct()


def report_delta(t: Tables, versions: DataFrame, previous_hits_path: str, hits_path: str,
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Report rows of the searches whose hits changed since the run that left ``previous_hits_path``.

    A changed search without report rows gives one row without entity type and
    with counts of 0: a notice to withdraw what was published for it before.
    This run's hits are kept in ``hits_path`` for the next run.
    """
    hits = stored(search_hits(t, versions, as_of))
    store_hits(hits, hits_path)
    changed = stored(changed_searches(hits, t.spark.read.parquet(previous_hits_path)))
    load_ts = run_timestamp()
    annotated = annotate_posts(hits.join(changed, SEARCH_KEYS, "left_semi"), build_gazetteer(t.gazetteer),
                               fit(t.sentiment_training))
    report = stored(sentiment_report(annotated, ["kind", "subreddit"], load_ts).select(*REPORT_COLUMNS))
    searches = changed.withColumnRenamed("search_term", "named_entities")
    nothing = searches.join(report, ["kind", "subreddit", "named_entities"], "left_anti")
    withdrawn = load_stamp(nothing.withColumns({
        "entity_type": F.lit(None).cast("string"),
        "positive_count": F.lit(0).cast("bigint"), "positive_confidence_avg": F.lit(None).cast("double"),
        "negative_count": F.lit(0).cast("bigint"), "negative_confidence_avg": F.lit(None).cast("double")}), load_ts)
    return report.unionByName(withdrawn.select(*REPORT_COLUMNS))
