"""Streaming jobs end equal to their batch counterparts and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panel_analytics.operators import ingest
from panel_analytics.plans import ingest_jobs
from panel_analytics.sources.tables import read_table
from panel_analytics.streaming import observations, traffic

from .compare import assert_same_rows


def _same(df_a, df_b):
    assert_same_rows(df_a.columns, df_a.collect(), df_b.columns, df_b.collect())


def test_ingest_stream_equals_batch(spark, small):
    _same(observations.append_observations_stream(spark, small),
          ingest_jobs.append_observations(spark, small))


def test_ingest_stream_restart_over_growing_log(spark, small, scratch):
    posted = read_table(spark, small, "posted_observations").toPandas()
    posted["received_at"] = posted["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    log = os.path.join(scratch, "log")
    os.makedirs(os.path.join(log, "posted_observations.parquet"))
    half = len(posted) // 2
    # Repeat a few posts of the first half in the second, as retries arriving later.
    first, second = posted.iloc[:half], posted.iloc[half:]
    second = second._append(first.iloc[:5])
    part = os.path.join(log, "posted_observations.parquet", "part-{}.parquet")
    first.to_parquet(part.format(0), index=False)
    work = os.path.join(scratch, "work")
    observations.append_observations_stream(spark, log, work)
    second.to_parquet(part.format(1), index=False)
    got = observations.append_observations_stream(spark, log, work)
    _same(got, ingest_jobs.append_observations(spark, small))


def test_hourly_counts_equal_batch(spark, small):
    got = observations.posted_observations_hourly(spark, small)
    posted = read_table(spark, small, "posted_observations")
    hour = F.date_trunc("hour", F.col("received_at"))
    outcomes = ingest.posted_outcomes(posted, keep=("received_at",))
    posts = outcomes.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"))
    rows = posted.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("n_rows"))
    _same(got, posts.join(rows, "window_start"))


def test_latest_values_stream_equals_batch(spark, small):
    posted = read_table(spark, small, "posted_observations")
    expected = ingest.latest_posts(ingest.posted_outcomes(posted, keep=("received_at",)))
    _same(observations.latest_posted_values_stream(spark, small), expected)


def test_traffic_windows_equal_batch(spark, small):
    req = read_table(spark, small, "lookup_requests")
    expected = req.groupBy(F.window("requested_at", "5 minutes").start.alias("window_start"),
                           traffic.route_of(F.col("path")).alias("route")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("method") == "GET", 1)).alias("n_get"))
    _same(traffic.lookup_traffic_windows(spark, small), expected)


def test_hot_retried_post_counts_once(spark, scratch):
    import datetime as dt

    import pandas as pd
    # A request log made up for this test: one post retried 5000 times, plus two others.
    body = ('{"countryname": "P", "countrycode": "PRT", "indicatorname": "x", '
            '"indicatorcode": "A.B", "year": "2010", "value": "2"}')
    t0 = dt.datetime(2024, 1, 1, 10, 15, tzinfo=dt.timezone.utc)
    rows = [(1, t0, body)] * 5000 + [(2, t0, "{"), (3, t0 + dt.timedelta(hours=1), body)]
    log = os.path.join(scratch, "log")
    os.makedirs(os.path.join(log, "posted_observations.parquet"))
    frame = pd.DataFrame(rows, columns=["post_id", "received_at", "body"])
    frame["received_at"] = frame["received_at"].astype("datetime64[us, UTC]")
    frame.to_parquet(os.path.join(log, "posted_observations.parquet", "part-0.parquet"),
                     index=False)
    got = sorted(tuple(r) for r in observations.posted_observations_hourly(spark, log).collect())
    assert [g[1:] for g in got] == [(2, 1, 1, 5001), (1, 1, 0, 1)]
    outcomes = ingest_jobs.append_observations(spark, log)
    assert outcomes.count() == 3


def test_compacted_changelog_reads_the_same(spark, small, scratch):
    from panel_analytics.streaming.changelog import compact, read_latest
    work = os.path.join(scratch, "traffic")
    traffic.lookup_traffic_windows(spark, small, work)
    keys = ["window_start", "route"]
    log, snapshot = os.path.join(work, "out"), os.path.join(scratch, "snapshot")
    compact(spark, log, keys, snapshot)
    assert spark.read.parquet(snapshot).count() == read_latest(spark, log, keys).count()
    _same(read_latest(spark, [snapshot, log], keys), read_latest(spark, log, keys))


def test_bounded_micro_batches_equal_batch(spark, small, scratch):
    posted = read_table(spark, small, "posted_observations").toPandas()
    posted["received_at"] = posted["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    log = os.path.join(scratch, "log")
    folder = os.path.join(log, "posted_observations.parquet")
    os.makedirs(folder)
    half = len(posted) // 2
    posted.iloc[:half].to_parquet(os.path.join(folder, "part-0.parquet"), index=False)
    posted.iloc[half:].to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    work = os.path.join(scratch, "work")
    query = observations.start_ingest(spark, log, f"{work}/store", f"{work}/checkpoint",
                                      max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= 1
    got = spark.read.parquet(f"{work}/store").select(*ingest.OUTCOME_COLUMNS)
    _same(got, ingest_jobs.append_observations(spark, small))
