"""Spark session settings and the shared work folder.

Every job in this package is a DataFrame plan; the session settings here are
the ones the plans are designed around: adaptive execution (partition
coalescing and skew-join splitting), UTC for every day and hour bucket, and
no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "forumpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their checkpoints, stream state and intermediate tables under
    it.  When the setting is missing and Spark runs in local mode (tests, a
    laptop), a fresh temporary folder is created and registered; on a cluster
    a missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="forumpulse-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint root; ``unique`` adds a fresh run folder."""
    root = checkpoint_root(spark)
    pieces = [root, "forumpulse"]
    if unique:
        pieces.append(uuid.uuid4().hex)
    pieces.extend(parts)
    path = "/".join(pieces)
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        os.makedirs(os.path.dirname(local) or "/", exist_ok=True)
    elif "://" not in path:
        os.makedirs(os.path.dirname(path) or "/", exist_ok=True)
    return path
