"""Sinks: the appended JSON reports and the watchlist's headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse import schemas
from forumpulse.functions.joins import stored

COUNT_COLUMN = {"C": "comment_count", "S": "submission_count"}
KIND_FOLDER = {"C": "comments", "S": "submissions"}

# CSV options that keep every value verbatim: no trimming, quotes escaped,
# values may span lines.
_CSV_VERBATIM = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}


def append_report_json(report: DataFrame, path: str) -> DataFrame:
    """Append a sentiment report as JSON lines, partitioned by kind; returns its rows, without those of earlier runs."""
    report = stored(report)
    report.write.mode("append").partitionBy("kind").json(path)
    return report


def read_report_json(spark: SparkSession, path: str, extra: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read an appended sentiment report back with its declared schema."""
    cols = [f"{name} {dtype}" for name, dtype in (extra or [])]
    cols += ["subreddit string", "named_entities string", "entity_type string", "positive_count bigint",
             "positive_confidence_avg double", "negative_count bigint", "negative_confidence_avg double",
             "load_ts timestamp", "kind string"]
    return spark.read.schema(", ".join(cols)).json(path)


def append_counts_json(counts: DataFrame, path: str) -> DataFrame:
    """Append count rows as JSON, one folder per kind, the count column named by kind.

    ``counts`` has ``kind`` and ``mention_count``; submissions get
    ``submission_count`` and comments ``comment_count``.  Returns these rows,
    without those of earlier runs.
    """
    counts = stored(counts)
    for kind, column in COUNT_COLUMN.items():
        (counts.filter(F.col("kind") == kind).drop("kind")
               .withColumnRenamed("mention_count", column)
               .write.mode("append").json(f"{path}/{KIND_FOLDER[kind]}"))
    return counts


def write_watchlist_csv(searches: DataFrame, path: str) -> None:
    """Replace the stored search lists: one headed CSV file per kind under ``path``.

    Replacing is the point of publishing: the kind folders under ``path``
    (``submissions``, ``comments``) are overwritten, nothing else.  The
    watchlist is a small fixed table, so each kind is written as a single
    file; values keep their padding, case, commas, quotes and leading zeros.
    """
    for kind, folder in KIND_FOLDER.items():
        (searches.filter(F.col("kind") == kind).select("search_term", "subreddit")
                 .coalesce(1).write.mode("overwrite").options(**_CSV_VERBATIM).csv(f"{path}/{folder}"))


def read_watchlist_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one kind's search list with every column as a string; adds ``kind``."""
    if kind not in KIND_FOLDER:
        raise ValueError(f"kind must be S (submissions) or C (comments), not {kind!r}")
    df = spark.read.schema(schemas.WATCHLIST_CSV).options(**_CSV_VERBATIM).csv(f"{path}/{KIND_FOLDER[kind]}")
    return df.withColumn("kind", F.lit(kind))


def read_watchlist_lists(spark: SparkSession, path: str) -> DataFrame:
    """Both kinds' search lists as one watchlist table (kind, search_term, subreddit)."""
    s = read_watchlist_csv(spark, path, "S")
    c = read_watchlist_csv(spark, path, "C")
    return s.unionByName(c).select("kind", "search_term", "subreddit")
