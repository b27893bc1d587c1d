"""Stored tables that are added to, or replaced, in full or not at all.

A table is a folder of ``version=<n>/batch=<m>`` folders, each written by one Spark job. Spark marks
a batch with a ``_SUCCESS`` file once its job has committed, and readers take marked batches only. So a
write that is stopped at any moment changes nothing. An append adds a batch to the present version; a
replacement starts the next version and leaves the earlier ones in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from .sinks import is_committed, matching_paths

_BATCH = re.compile(r"version=(\d+)/batch=(\d+)(?:/_SUCCESS)?$")


def _batches(spark: SparkSession, path: str, marker: str = "") -> list[tuple[int, int]]:
    found = (_BATCH.search(name) for name in matching_paths(spark, path, f"version=*/batch=*{marker}"))
    return sorted((int(match[1]), int(match[2])) for match in found if match)


def stored_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the table, oldest first; none before its first committed write."""
    done = _batches(spark, path, "/_SUCCESS")
    return [f"{path.rstrip('/')}/version={v}/batch={b}" for v, b in done if v == done[-1][0]]


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Add ``df`` to the table at ``path``, or make it the whole table (``overwrite``).

    ``df`` may read the same table. It can't have columns named version or batch.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    spark = df.sparkSession
    if is_committed(spark, path):
        raise ValueError(f"{path} holds plain Parquet files, which this write would hide")
    begun, done = _batches(spark, path), _batches(spark, path, "/_SUCCESS")
    if done and mode == "append":
        version = done[-1][0]
    else:
        version = max((v for v, _ in begun), default=0) + 1
    batch = max((b for v, b in begun if v == version), default=0) + 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/version={version}/batch={batch}")


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The table as its last committed write left it; with ``schema``, no rows before the first."""
    folders = stored_batches(spark, path)
    if not folders and schema:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*folders or [path]).drop("version", "batch")
