"""Ingest of posted observations: validate once per post, append, report, merge.

The ingest store is one Parquet table partitioned by ``outcome``:
``outcome=accepted`` holds the accepted observations (the six observation
columns plus ``post_id`` and ``received_at``) and is the append-only extension
of the observation table; ``outcome=rejected`` is the quarantine, with the
reason. Both partitions are written by one job, so a run commits all of its
outcomes or none, and ``post_id``s already in the store are skipped, so a
rerun appends nothing twice. ``outcome=repaired`` holds lost posts that were
added again with the codes they meant, beside their first outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.panel import KEY, clean_observations, country_keys
from ..sources.sinks import list_names
from ..sources.stored import stored_batches, write_table
from ..sources.tables import added_posts, posts_path, read_posts, read_table

STORE_COLUMNS = ingest.OUTCOME_COLUMNS + ["received_at"]


def outcome_column() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def unseen_posts(posted: DataFrame, store: str, repaired: bool = False) -> DataFrame:
    """Posted rows whose post_id the store does not hold yet, or not yet as ``repaired``.

    Only the store's ``post_id`` column within the range of the incoming ids is
    read: the store is appended in arrival order, so Parquet row-group
    statistics skip most of it.
    """
    spark = posted.sparkSession
    if not stored_batches(spark, store):
        return posted
    bounds = posted.agg(F.min("post_id").alias("lo"), F.max("post_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return posted
    seen = (read_posts(spark, store).where((F.col("outcome") == "repaired") == repaired).select("post_id")
            .where(F.col("post_id").between(bounds["lo"], bounds["hi"])))
    return posted.join(seen, "post_id", "left_anti")


def ingest_posts(posted: DataFrame, store: str) -> DataFrame:
    """Decide every new post_id once and append the outcomes to the store in one job.

    Copies are dropped first (each task collapses its own copies before the
    shuffle), so even a post retried very many times reaches the join once.
    """
    once = ingest.one_per_post(posted)
    fresh = ingest.outcomes_of_rows(unseen_posts(once, store), keep=("received_at",))
    rows = fresh.select(*STORE_COLUMNS, outcome_column().alias("outcome"))
    write_table(rows, store, partition_by=["outcome"])
    return fresh


def compact_posts(spark: SparkSession, store: str) -> None:
    """Rewrite an ingest store as one batch ordered by post_id, so look-ups skip most of its files.

    Run it while no stream writes to the store; the earlier batches stay on disk, unread.
    """
    rows = read_posts(spark, store).repartitionByRange("post_id").sortWithinPartitions("outcome", "post_id")
    write_table(rows, store, "overwrite", partition_by=["outcome"])


def observations_with_posts(indicators: DataFrame, store: str) -> DataFrame:
    """The observation table extended by the accepted and repaired posts of the store."""
    return indicators.unionByName(added_posts(indicators.sparkSession, store).select(*indicators.columns))


def take_in_posts(spark: SparkSession, base: str) -> DataFrame:
    """Take in every new post for good: later reads of the observation table include the accepted ones."""
    return ingest_posts(read_table(spark, base, "posted_observations"), posts_path(base))


def append_observations(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every posted request: accepted fields or the rejection reason."""
    posted = read_table(spark, base, "posted_observations")
    return ingest.posted_outcomes(posted)


def rejected_posts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC day and validation outcome."""
    posted = read_table(spark, base, "posted_observations")
    return ingest.daily_outcomes(ingest.posted_outcomes(posted, keep=("received_at",)))


def merged_panel(indicators: DataFrame, country: DataFrame, outcomes: DataFrame) -> DataFrame:
    """clean_panel values upserted with accepted posts, the latest post per key winning.

    Posts count when accepted, for a known country and with a value and a year. They are reduced to
    one row per key first, so the panel meets them in a plain hash aggregation.
    """
    none = F.lit(None).cast("double")
    panel = clean_observations(indicators, country).select(
        *KEY, F.col("value").alias("stored"), none.alias("latest"))
    accepted = outcomes.where(F.col("value").isNotNull()).join(
        country_keys(country).select("countrycode"), "countrycode", "left_semi")
    posts = ingest.latest_posts(accepted).select(*KEY, none.alias("stored"), F.col("value").alias("latest"))
    merged = panel.unionByName(posts).groupBy(*KEY).agg(
        F.avg("stored").alias("stored"), F.max("latest").alias("latest"))
    return merged.select(*KEY, F.coalesce("latest", "stored").alias("value"),
                         F.when(F.col("latest").isNotNull(), F.lit("posted")).otherwise(F.lit("panel")).alias("source"))


def merge_posted_observations(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned panel with accepted posts upserted (latest post per key)."""
    posted = read_table(spark, base, "posted_observations")
    outcomes = ingest.posted_outcomes(posted, keep=("received_at",))
    return merged_panel(read_table(spark, base, "indicators"), read_table(spark, base, "country"),
                        outcomes)


def next_version_path(spark: SparkSession, root: str) -> str:
    """``<root>/version=<n+1>`` after the highest committed version under ``root``."""
    versions = [int(name[8:]) for name in list_names(spark, root)
                if name.startswith("version=") and name[8:].isdigit()]
    latest = max(versions, default=0)
    return f"{root.rstrip('/')}/version={latest + 1}"


def publish_merged_panel(spark: SparkSession, base: str, out: str) -> str:
    """Write the merged panel as the next version of the cleaned panel under ``out``."""
    path = next_version_path(spark, out)
    merge_posted_observations(spark, base).write.mode("errorifexists").partitionBy(
        "year").parquet(path)
    return path
