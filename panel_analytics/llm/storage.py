"""Files that tasks write to and read from the cluster's shared storage.

Every function takes a path or URI (``/data/x``, ``file:/data/x``, ``s3://...``, ``hdfs://...``).
Writers name a file after the task attempt that made it and report it in their result rows.
Only the attempts Spark commits are reported, so a lost or repeated task leaves at most an
unused file behind.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panel_analytics.session import fresh_path


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def attempt_path(folder: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task attempt uses."""
    task = TaskContext.get()
    return f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:6]}{suffix}"


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Tasks for a stage that starts from small rows standing for large work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
