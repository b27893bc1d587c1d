"""Sizing the state of stateful streaming queries.

A stateful query fixes its number of state partitions at its first start,
from ``spark.sql.shuffle.partitions``, and keeps it for the checkpoint's life.
Streams here size it explicitly -- by default to the cluster's parallelism --
without changing the setting for other queries of the session.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Use ``n`` shuffle partitions (default: the default parallelism) while a query starts."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)
