"""Exactly-once writing of a report run that may stop and restart.

Layout under ``out_path``::

    data/run_id=<run>/bucket=<b>/kind=<S|C>/part-*.json   report rows
    ledger/                                               (run_id, bucket, kind, subreddit, named_entities)

A bucket's data folder is always written in overwrite mode, so writing it
again after a stop replaces the earlier attempt.  The ledger is appended
only after the bucket's data is committed; buckets present in the ledger
are skipped on restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.session import checkpoint_root
from forumpulse.sources.sinks import read_report_json
from forumpulse.sources.tables import read_or_empty

SEARCH_COLUMNS = ["kind", "subreddit", "named_entities"]
LEDGER_SCHEMA = "run_id string, settings string, bucket int, kind string, subreddit string, named_entities string"


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose part-way through."""


def _ledger(spark: SparkSession, out_path: str, run_id: str) -> DataFrame:
    ledger = read_or_empty(spark, f"{out_path}/ledger", LEDGER_SCHEMA, "json")
    return ledger.filter(F.col("run_id") == run_id)


def search_bucket(columns: list[str], buckets: int) -> Column:
    """The bucket of a search, from its kind, subreddit and term."""
    return F.pmod(F.hash(*columns), F.lit(buckets)).cast("int")


def _settings(buckets: int, as_of: str | None) -> str:
    return f"{buckets} buckets as of {as_of or 'the default time'}"


def open_buckets(spark: SparkSession, out_path: str, run_id: str, buckets: int, as_of: str | None = None) -> list[int]:
    """The buckets that the run's ledger lacks; a restart with another ``buckets`` or ``as_of`` is refused."""
    settings = _settings(buckets, as_of)
    ledger = _ledger(spark, out_path, run_id).select("bucket", "settings").distinct().collect()
    if other := {r["settings"] for r in ledger} - {settings}:
        raise ValueError(f"run {run_id} was started with {other.pop()}, not {settings}")
    done = {r["bucket"] for r in ledger}
    return [b for b in range(buckets) if b not in done]


def run_report_buckets(spark: SparkSession, report: DataFrame, out_path: str, run_id: str,
                       buckets: int = 8, stop_after: int | None = None, as_of: str | None = None) -> DataFrame:
    """Write the run's open buckets; ``report`` must hold the rows of their searches."""
    pending, settings = open_buckets(spark, out_path, run_id, buckets, as_of), _settings(buckets, as_of)
    checkpoint_root(spark)
    rows = report.withColumn("bucket", search_bucket(SEARCH_COLUMNS, buckets)).checkpoint()
    written = 0
    for b in pending:
        if stop_after is not None and written >= stop_after:
            raise RunStopped(f"run {run_id} stopped after {written} buckets")
        part = rows.filter(F.col("bucket") == b).drop("bucket")
        (part.write.mode("overwrite").partitionBy("kind")
             .json(f"{out_path}/data/run_id={run_id}/bucket={b}"))
        (part.select(F.lit(run_id).alias("run_id"), F.lit(settings).alias("settings"),
                     F.lit(b).alias("bucket"), *SEARCH_COLUMNS).distinct()
             .unionByName(spark.createDataFrame([(run_id, settings, b, None, None, None)], LEDGER_SCHEMA))
             .coalesce(1).write.mode("append").json(f"{out_path}/ledger"))
        written += 1
    return read_run(spark, out_path, run_id)


def read_run(spark: SparkSession, out_path: str, run_id: str) -> DataFrame:
    """The stored rows of one run."""
    data = read_report_json(spark, f"{out_path}/data/run_id={run_id}")
    return data.select(F.lit(run_id).alias("run_id"), "kind", "subreddit", "named_entities", "entity_type",
                       "positive_count", "positive_confidence_avg", "negative_count",
                       "negative_confidence_avg", "load_ts")
