"""Ranks and top-k lists without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.session import checkpoint_root


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a group limit applied before the
    shuffle as well as after it, so a huge group sends at most k rows per
    map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based index over the whole table in ``order``.

    The table is range-partitioned and sorted within partitions, then
    checkpointed so its partitions are fixed; the rows per partition (one
    number per partition) give each partition's offset, and a row's index
    is its offset plus its position within the partition, which
    ``monotonically_increasing_id`` encodes in its low 33 bits.  No step
    moves all rows into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    sizes = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in sorted(sizes):
        offsets.extend([F.lit(pid), F.lit(running)])
        running += sizes[pid]
    offset = F.create_map(*offsets)[F.col("_pid")] if offsets else F.lit(0)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(index_col, (offset + position).cast("bigint")).drop("_pid", "_mid")
