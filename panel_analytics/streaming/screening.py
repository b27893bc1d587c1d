"""Posted values screened as they arrive, before they are merged into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.panel import clean_values
from ..operators.screening import screen_values, value_limits
from ..session import fresh_path
from ..sources.sinks import is_committed
from ..sources.stored import read_stored, write_table
from ..sources.tables import read_observations, read_table
from .changelog import run_to_end
from .sources import stream_table

SCREENED = ("post_id bigint, countrycode string, indicatorcode string, year int, value double, n_obs bigint, "
            "low double, high double, suspect boolean")


def start_screening(spark: SparkSession, base: str, out: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Start the stream; ``out`` holds its limits, progress and the screened posts.

    Limits come from the loaded panel once, when the stream first starts. Suspect posts go to the
    ``review`` part of the table, all others to ``passed``. Each batch is one committed write that leaves
    out what the table holds, so neither a repeated batch nor a retried post adds anything.
    """
    limits, screened = f"{out}/limits", f"{out}/screened"
    if not is_committed(spark, limits):
        panel = clean_values(read_observations(spark, base, ()), read_table(spark, base, "country"))
        value_limits(panel).write.mode("overwrite").parquet(limits)
    known = spark.read.parquet(limits)

    def sink(batch: DataFrame, batch_id: int) -> None:
        posts = ingest.posted_outcomes(batch).where("reason is null and value is not null")
        fresh = posts.join(read_stored(spark, screened, f"{SCREENED}, part string").select("post_id"), "post_id", "left_anti")
        part = F.when(F.col("suspect"), "review").otherwise("passed")
        write_table(screen_values(fresh, known).withColumn("part", part), screened, partition_by=["part"])

    source = stream_table(spark, base, "posted_observations", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_screened(spark: SparkSession, work: str, part: str | None = None) -> DataFrame:
    """Posts screened so far, or only those of the part ``review`` or ``passed``."""
    rows = read_stored(spark, f"{work}/screened", f"{SCREENED}, part string")
    return (rows if part is None else rows.where(F.col("part") == part)).drop("part")


def screen_posted_values(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Every accepted post with the limits of its indicator, and whether its value lies outside them."""
    work = work or fresh_path(spark, "screening")
    run_to_end(start_screening(spark, base, work))
    return read_screened(spark, work)
