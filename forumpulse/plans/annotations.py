"""Stored annotations: of downloaded posts, and of the posts table as it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.functions.text import document
from forumpulse.operators.annotate import build_gazetteer
from forumpulse.operators.posts import latest_versions
from forumpulse.operators.report import annotate_posts
from forumpulse.operators.sentiment import fit
from forumpulse.session import work_path
from forumpulse.sources.payloads import search_payload_posts
from forumpulse.sources.tables import Tables

KEYS = ["kind", "post_id"]
RESULTS = ["tags", "chunks", "sentiment", "confidence"]
STORED_SCHEMA = ("kind string, post_id bigint, subreddit string, created_ts timestamp, retrieved_ts timestamp, "
                 "text_sha256 string, tags array<string>, chunks array<string>, sentiment string, "
                 "confidence double, refreshed boolean")


def payload_annotations(spark: SparkSession, data_dir: str, fields: dict[str, str] | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Every post of the stored search responses, annotated once and written as a table.

    ``fields`` names further fields of the service's elements with their
    types (by default the score); each becomes a column.  The whole text is
    kept as one annotation, so reports can be made again without a download.
    """
    t = Tables(spark, data_dir)
    fields = {"score": "bigint"} if fields is None else fields
    posts = search_payload_posts(t.search_payloads, fields)
    annotated = annotate_posts(posts, build_gazetteer(t.gazetteer), fit(t.sentiment_training),
                               keys=["payload_id", "position"])
    out_path = out_path or work_path(spark, "payload_annotations")
    annotated.select("payload_id", "position", "kind", "subreddit", *fields, document(F.col("text")).alias("document"),
                     *RESULTS).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def stored_versions(spark: SparkSession, table_path: str) -> dict[int, bool]:
    """The versions of the stored annotations by number, and whether each was written to its end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return {int(folder.getName().split("=", 1)[1]): fs.exists(folder.suffix("/_SUCCESS"))
            for folder in folders if folder.getName().startswith("version=")}


def refresh_annotations(table_path: str, fetched: DataFrame, gazetteer: DataFrame, training: DataFrame) -> DataFrame:
    """Bring the stored annotations up to date with newly fetched post rows.

    Only posts that are new, or whose text differs from the one their
    annotations were made from, are annotated; ``refreshed`` marks them.  Other
    posts take their subreddit and time from the newest row and keep their
    annotations.  The table keeps a digest of each text instead of the text,
    and the retrieval time, so that an older row never replaces a newer one and
    a fetch applied twice changes nothing.  Posts whose text is gone are not
    returned.  Each refresh writes a new version beside the one it read; a
    version whose write was interrupted is never read.
    """
    spark = fetched.sparkSession
    versions = stored_versions(spark, table_path)
    finished = max((number for number, whole in versions.items() if whole), default=None)
    table = spark.createDataFrame([], STORED_SCHEMA) if finished is None else (
        spark.read.schema(STORED_SCHEMA).parquet(f"{table_path}/version={finished}"))
    before = table.select(*KEYS, F.col("retrieved_ts").alias("_seen_ts"), F.col("text_sha256").alias("_seen"), *RESULTS)
    rows = latest_versions(fetched, KEYS, ["subreddit", "created_ts", "text"])
    rows = rows.withColumn("text_sha256", F.sha2("text", 256)).join(before, KEYS, "left")
    rows = rows.where(F.col("_seen_ts").isNull() | (F.col("retrieved_ts") >= F.col("_seen_ts")))
    changed = F.col("text").isNotNull() & ~F.col("text_sha256").eqNullSafe(F.col("_seen"))
    rows = stored(rows.withColumn("refreshed", changed).drop("_seen_ts", "_seen"))

    columns = table.columns
    annotated = annotate_posts(rows.where("refreshed").drop(*RESULTS), build_gazetteer(gazetteer), fit(training))
    same = rows.where(~F.col("refreshed"))
    for name in RESULTS:
        same = same.withColumn(name, F.when(F.col("text").isNotNull(), F.col(name)))
    untouched = table.join(rows.select(*KEYS), KEYS, "left_anti").withColumn("refreshed", F.lit(False))
    path = f"{table_path}/version={max(versions, default=0) + 1}"
    annotated.select(*columns).unionByName(same.select(*columns)).unionByName(untouched.select(*columns)) \
        .write.parquet(path)
    current = spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("text_sha256").isNotNull())
    return current.drop("retrieved_ts", "text_sha256")
