"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings for the jobs: UTC display of times, adaptive execution with
# partition coalescing and skew-join splitting, Arrow transfer for the pandas
# helpers, a job-level commit of file output (a stopped job leaves nothing),
# removal of checkpoint files Spark no longer references, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Shuffle data each reduce task should hold: fits an executor core's share of
# memory with room to spare, and adaptive execution merges smaller ones.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int,
                           target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """A ``spark.sql.shuffle.partitions`` for jobs reading about ``input_bytes``.

    Enough partitions that each holds about ``target_bytes`` of the input (the
    shuffles here carry at most the scanned columns), never fewer than twice
    the cores so every core stays busy.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "panel-analytics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides. ``conf`` entries
    override the defaults, e.g. ``spark.sql.shuffle.partitions`` sized to the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without one
    (a test run on one machine) gets a fresh temporary folder; on a cluster the
    setting must name shared storage, since executors on other machines read
    and write there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="panel-analytics-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
