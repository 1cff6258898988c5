"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SCAN_TASKS_CONF = "spark.sql.files.minPartitionNum"
SCAN_TASKS_PER_CORE = 16
SHUFFLE_TASKS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_utc(spark: SparkSession) -> None:
    """All day, week and text conversions in this library are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def split_scans_finely(spark: SparkSession) -> None:
    """Cut stored change logs into several tasks per core, unless the session says how many.

    Text of one source table lies together and can compress thirty times
    better than that of another. Files are dealt out by their stored size, so
    few large tasks would leave most of the parsing to one or two of them.
    """
    if not spark.conf.get(SCAN_TASKS_CONF, None):
        spark.conf.set(SCAN_TASKS_CONF, str(SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def begin_shuffles_with(spark: SparkSession, tasks: int) -> None:
    """Let shuffles begin with so many partitions at least; Spark merges those that turn out small."""
    if tasks > int(spark.conf.get(SHUFFLE_TASKS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_TASKS_CONF, str(tasks))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder (and the setting is
    filled in), which is what tests and single-machine runs need.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext._conf.get(CHECKPOINT_CONF)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; cluster jobs keep state there"
        )
    folder = tempfile.mkdtemp(prefix="changelens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work root for one run of a job."""
    import uuid

    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
