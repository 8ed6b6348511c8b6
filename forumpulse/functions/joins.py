"""Joins on busy keys, and tables stored between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.session import work_path


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared work folder as Parquet and read back.

    This runs its plan once, cuts its lineage, and gives Spark its true size,
    by which a later join is planned.
    """
    spark = frame.sparkSession
    path = work_path(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def attach(frame: DataFrame, lookup: DataFrame, key: str, salts: int = 16, how: str = "left") -> DataFrame:
    """Join ``lookup`` (one row per key) to ``frame``, with each key's rows dealt over ``salts`` tasks.

    One key may hold a large share of ``frame``; the small rows of ``lookup``
    are repeated once per salt instead.  Null keys match each other.
    """
    values = [c for c in lookup.columns if c != key]
    left = frame.withColumn("_salt", F.pmod(F.xxhash64(*frame.columns), F.lit(salts)))
    right = lookup.select(F.col(key).alias("_key"), *values, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_part"))
    joined = left.join(right, left[key].eqNullSafe(right["_key"]) & (left["_salt"] == right["_part"]), how)
    return joined.drop("_salt", "_key", "_part")
