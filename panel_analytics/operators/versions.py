"""Every value that a panel's keys have held, with the time each was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .panel import KEY

COLUMNS = [*KEY, "value", "valid_from", "valid_to", "post_id"]


def panel_versions(panel: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per key and version: the panel's value first, then one version for each post of the key.

    ``panel`` holds KEY and value, ``posts`` also received_at and post_id; of posts received at the same
    moment the one with the largest post_id counts. A version ends where the next one starts. That start is
    looked up within the hour first and else among the key's hours, so a key posted very often is spread
    over many tasks.
    """
    hour = F.date_trunc("hour", "received_at").alias("hour")
    starts = (posts.groupBy(*KEY, "received_at").agg(F.max(F.struct("post_id", "value")).alias("post"))
              .select(*KEY, hour, F.col("received_at").alias("valid_from"), "post.value", "post.post_id"))
    hours = starts.groupBy(*KEY, "hour").agg(F.min("valid_from").alias("first"))
    hours = hours.withColumn("next_hour", F.lead("first").over(Window.partitionBy(*KEY).orderBy("hour")))
    within = Window.partitionBy(*KEY, "hour").orderBy("valid_from")
    posted = starts.join(hours, [*KEY, "hour"]).withColumn(
        "valid_to", F.coalesce(F.lead("valid_from").over(within), "next_hour"))
    firsts = hours.groupBy(*KEY).agg(F.min("first").alias("valid_to"))
    none = F.lit(None)
    loaded = panel.join(firsts, KEY, "left").withColumns(
        {"valid_from": none.cast("timestamp"), "post_id": none.cast("bigint")})
    return loaded.select(*COLUMNS).unionByName(posted.select(*COLUMNS))


def panel_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The panel (KEY and value) as it was known at ``moment``, for any study to run on."""
    at = F.lit(moment)
    known = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(known & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*KEY, "value")
