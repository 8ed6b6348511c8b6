"""Tables that are kept current by merging batches into them.

Rows lie in buckets of neighbouring keys.  Each merge writes a folder
``step=N`` with the whole new contents of the buckets that its batch touches;
a bucket's current rows are those of its newest step.  So the work of a merge
depends on its batch, readers never see half a merge, and a step that is
repeated after a failure replaces its own folder and reads older steps only.
Older steps are kept; they may be deleted once no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.sources.tables import read_or_empty

BUCKET_IDS = 1_000_000


def newest_steps(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The newest step of each bucket, of all steps or those before ``before``."""
    steps = read_or_empty(spark, path, "bucket long, step long")
    if before is not None:
        steps = steps.where(F.col("step") < before)
    return {row["bucket"]: row["step"] for row in steps.groupBy("bucket").agg(F.max("step").alias("step")).collect()}


def current_rows(spark: SparkSession, path: str, schema: str, buckets: Collection[int] | None = None,
                 before: int | None = None) -> DataFrame:
    """The table's current rows, or those of some ``buckets``; no rows where nothing was merged yet."""
    folders = [f"{path}/step={step}/bucket={bucket}" for bucket, step in newest_steps(spark, path, before).items()
               if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batch(batch: DataFrame, path: str, schema: str, key: str, merge: Callable[[DataFrame], DataFrame],
                step: int | None = None, bucket: str | None = None, keyed: bool = False) -> set[int]:
    """Merge ``batch`` into the table at ``path``; returns the buckets that it touches.

    ``merge`` reduces rows to those that the table shall hold, and must give
    the same result for rows that it has reduced before.  Buckets are ranges
    of the number in column ``key``, or given by the SQL expression
    ``bucket``.  Without ``step`` the merge comes after all earlier ones.
    ``keyed`` says that ``merge`` groups rows by columns that include ``key``:
    rows are then dealt out by it once, both for merging and for writing.
    """
    spark, columns = batch.sparkSession, spark_columns(schema)
    fresh = merge(batch).select(*columns).persist()
    touched = {row[0] for row in fresh.select(bucket_number(key, bucket)).distinct().collect()}
    if touched:
        if step is None:
            step = max(newest_steps(spark, path).values(), default=-1) + 1
        rows = current_rows(spark, path, schema, touched, before=step).unionByName(fresh)
        if keyed and bucket is None:
            _write_buckets(merge(rows.repartitionByRange(key)).select(*columns), path, key, step)
        else:
            replace_buckets(merge(rows).select(*columns), path, key, step, bucket)
    fresh.unpersist()
    return touched


def replace_buckets(rows: DataFrame, path: str, key: str, step: int, bucket: str | None = None) -> None:
    """Make ``rows`` the whole contents of the buckets in which they lie."""
    _write_buckets(rows.repartitionByRange(bucket_number(key, bucket), key), path, key, step, bucket)


def _write_buckets(rows: DataFrame, path: str, key: str, step: int, bucket: str | None = None) -> None:
    rows.withColumn("bucket", bucket_number(key, bucket)).write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/step={step}")


def bucket_number(key: str, bucket: str | None = None) -> Column:
    return F.expr(bucket or f"coalesce({key} div {BUCKET_IDS}, -1)").cast("long")


def spark_columns(schema: str) -> list[str]:
    """The column names of a ``name type, name type`` list."""
    return [column.split()[0] for column in schema.split(",")]
