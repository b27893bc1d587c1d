"""Continuous five-minute traffic counts of the lookup services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .changelog import changelog_writer, read_latest, run_to_end
from .sources import stream_table
from .state import state_partitions

REQUEST_LATENESS = "10 minutes"


def route_of(path: F.Column) -> F.Column:
    """First path segment before any '?'; '' for '/'."""
    parts = F.split(F.regexp_extract(path, r"^[^?]*", 0), "/", -1)
    return F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))


def start_traffic_windows(spark: SparkSession, base: str, out: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    source = stream_table(spark, base, "lookup_requests", max_files_per_trigger)
    counts = (source.withWatermark("requested_at", REQUEST_LATENESS)
              .groupBy(F.window("requested_at", "5 minutes"), route_of(F.col("path")).alias("route"))
              .agg(F.count(F.lit(1)).alias("n_requests"),
                   F.count(F.when(F.col("method") == "GET", F.lit(1))).alias("n_get"))
              .select(F.col("window.start").alias("window_start"), "route", "n_requests", "n_get"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    with state_partitions(spark):
        return writer.start()


def lookup_traffic_windows(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Requests and GETs per route in five-minute windows, computed continuously."""
    work = work or fresh_path(spark, "traffic")
    run_to_end(start_traffic_windows(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/out", ["window_start", "route"])
