"""A changelog sink for streaming aggregations.

In update mode each micro-batch emits the current value of every group it
changed. ``changelog_writer`` appends those rows, tagged with the batch id, to
a Parquet table; ``read_latest`` keeps the newest row per group. A batch
replayed after a failure writes the same rows again under the same id, which
the reader collapses, so the result is exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch_id"


def changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def _latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + [BATCH]])


def read_latest(spark: SparkSession, paths: str | Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The newest row per key over a changelog (and any compacted snapshots of it)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    rows = spark.read.parquet(*paths)
    return _latest_rows(rows, keys).drop(BATCH)


def compact(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> None:
    """Write the newest row per key of a changelog, with its batch id, as a snapshot at ``out``.

    Readers then take ``read_latest(spark, [out, path], keys)``; the snapshot
    holds one row per key however many micro-batches wrote to the log.
    """
    _latest_rows(spark.read.parquet(path), keys).write.mode("errorifexists").parquet(out)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
