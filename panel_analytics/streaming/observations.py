"""Continuous jobs over the posted-observation log.

Each job reads the log as a stream in file order, keeps its progress in a
checkpoint (so a restart after a stop neither loses nor repeats input) and
writes to a sink whose content is exactly-once (see ``changelog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..plans.ingest_jobs import ingest_posts
from ..session import fresh_path
from ..sources.tables import read_posts
from .changelog import changelog_writer, read_latest, run_to_end
from .sources import stream_table
from .state import state_partitions

# Posts are counted if at most this far behind the latest received_at seen.
POST_LATENESS = "3 days"


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "update",
           available_now: bool = True, every: str = "1 minute", partitions: int | None = None):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=every)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def start_ingest(spark: SparkSession, base: str, store: str, checkpoint: str,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Validate each new post_id once and append its outcome to the ingest store.

    Every micro-batch skips post_ids the store already holds, so a retried
    request -- however late -- and a micro-batch replayed after a failure add
    nothing.
    """
    source = stream_table(spark, base, "posted_observations", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # its ids are looked up before its rows are written
        ingest_posts(batch, store)
        batch.unpersist()

    return _start(source, sink, checkpoint, "append", available_now)


def append_observations_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Run the ingest stream over the whole log; return one outcome per post_id."""
    work = work or fresh_path(spark, "ingest-stream")
    run_to_end(start_ingest(spark, base, f"{work}/store", f"{work}/checkpoint"))
    return read_posts(spark, f"{work}/store").select(*ingest.OUTCOME_COLUMNS)


def start_hourly_counts(spark: SparkSession, base: str, out: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """One stateful aggregation per (hour, post_id): copies and the post's outcome.

    Copies are counted, not deduplicated, so each task pre-aggregates them
    before the shuffle, however many copies a post has. State per hour is
    dropped once the watermark passes it. Rows go to a changelog; the hourly
    counts are its rollup (``read_hourly_counts``).
    """
    source = stream_table(spark, base, "posted_observations", max_files_per_trigger)
    rows = (ingest.outcomes_of_rows(source, keep=("received_at",))
            .withWatermark("received_at", POST_LATENESS))
    per_post = (rows.groupBy(F.window("received_at", "1 hour"), "post_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.col("reason").isNull()).alias("accepted"))
                .select(F.col("window.start").alias("window_start"), "post_id", "copies",
                        "accepted"))
    return _start(per_post, changelog_writer(out), checkpoint, available_now=available_now)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    posts = read_latest(spark, out, ["window_start", "post_id"])
    return posts.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("n_rejected"),
        F.sum("copies").alias("n_rows"))


def posted_observations_hourly(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Hourly posts by outcome, each post counted once, maintained by a stream."""
    work = work or fresh_path(spark, "hourly-posts")
    run_to_end(start_hourly_counts(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return read_hourly_counts(spark, f"{work}/out")


def start_latest_values(spark: SparkSession, base: str, out: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Keep, per posted key, the accepted post with the latest (received_at, post_id)."""
    source = stream_table(spark, base, "posted_observations", max_files_per_trigger)
    accepted = (ingest.outcomes_of_rows(source, keep=("received_at",))
                .where(F.col("reason").isNull() & F.col("year").isNotNull()))
    latest = accepted.groupBy("countrycode", "indicatorcode", "year").agg(
        F.max(F.struct("received_at", "post_id", "value")).alias("w")).select(
        "countrycode", "indicatorcode", "year", F.col("w.value").alias("value"),
        F.col("w.post_id").alias("post_id"), F.col("w.received_at").alias("received_at"))
    return _start(latest, changelog_writer(out), checkpoint, available_now=available_now)


def latest_posted_values_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The latest accepted posted value of every key, maintained continuously."""
    work = work or fresh_path(spark, "latest-posts")
    run_to_end(start_latest_values(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/out", ["countrycode", "indicatorcode", "year"])
