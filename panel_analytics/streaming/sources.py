"""Streaming reads of the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..sources.sinks import glob_escaped, is_directory


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` in arrival order, schema declared.

    New files (a folder of part files, or further ``<name>*.parquet`` files)
    are picked up as they land.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    path = f"{base.rstrip('/')}/{name}.parquet"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # Only matching names are listed: other folders beside the tables hold what jobs add to them.
    return reader.parquet(f"{glob_escaped(base.rstrip('/'))}/{name}*.parquet")
