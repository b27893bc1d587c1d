"""Constant columns, malformed posts, stopped first writes and posts taken in for good."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from panel_analytics.__main__ import jobs
from panel_analytics.functions.stats import pearson_from_moments, spread
from panel_analytics.operators import ingest, requests
from panel_analytics.operators.regression import fit_ols
from panel_analytics.plans import catalog_jobs, ingest_jobs, series_jobs
from panel_analytics.sources.sinks import is_writable
from panel_analytics.sources.tables import read_table
from panel_analytics.streaming import observations, studies

from .compare import assert_same_rows


def same(got, expected) -> None:
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()],
                     expected.columns, [tuple(r) for r in expected.collect()])


# Made-up bodies; each differs from a valid post in one way.
GOOD = ('{"countryname":"A","countrycode":"PRT","indicatorname":"N","indicatorcode":"NY.X",'
        '"year":"2010","value":"2"}')
BODIES = {
    GOOD: None,
    GOOD + "\n": None,
    "\t" + GOOD: None,
    GOOD + GOOD: "not_json",
    GOOD + "junk}": "not_json",
    GOOD.replace('"', "'"): "not_json",
    "[1]": "not_json",
    GOOD.replace('"2010"', r'"2010\n"'): "bad_year",
    GOOD.replace('"2"', r'"2\n"'): "bad_value",
}


def test_posted_bodies_are_read_strictly(spark):
    now = datetime.datetime(2024, 1, 1)
    posted = spark.createDataFrame([(i, now, body) for i, body in enumerate(BODIES)],
                                   "post_id bigint, received_at timestamp, body string")
    found = {row["post_id"]: row["reason"] for row in ingest.posted_outcomes(posted).collect()}
    assert [found[i] for i in range(len(BODIES))] == list(BODIES.values())


@pytest.mark.parametrize("constant", [5.7, 6.1])
def test_constant_columns_are_exact_over_many_partitions(spark, constant):
    rows = (spark.range(4000).repartition(16).select(
        (F.col("id") % 40).alias("series"), F.lit(constant).alias("x"), F.rand(3).alias("y")))
    moments = rows.groupBy("series").agg(F.count("*").alias("n"), F.covar_pop("x", "y").alias("c"),
                                         spread(F.col("x")).alias("vx"), spread(F.col("y")).alias("vy"))
    r = pearson_from_moments(F.col("n"), F.col("c"), F.col("vx"), F.col("vy"))
    assert moments.where(r.isNotNull()).count() == 0
    assert fit_ols(rows, "y", ["x"], ["series"], require_full_rank=True).count() == 0


def test_long_years_are_out_of_range_not_errors(spark, small):
    now = datetime.datetime(2024, 1, 1)
    asked = spark.createDataFrame([(1, now, "GET", "/regression/PRT/99999999999999999999"),
                                   (2, now, "GET", "/regression/PRT/abc")],
                                  "request_id bigint, requested_at timestamp, method string, path string")
    tables = [read_table(spark, small, name) for name in
              ("country", "series", "indicators", "correlation_result", "regression_result")]
    found = {row["request_id"]: row["status"] for row in requests.answer_requests(asked, *tables).collect()}
    assert found == {1: 400, 2: 500}


def test_streams_recover_from_a_stopped_first_write(spark, small, scratch):
    for folder in ("store", "study/store", "study/results", "study/observed"):
        os.makedirs(os.path.join(scratch, folder, "_temporary"))
    expected = ingest_jobs.append_observations(spark, small)
    same(observations.append_observations_stream(spark, small, scratch), expected)
    fresh = studies.correlation_study_after_posts(spark, small)
    assert studies.correlation_study_after_posts(spark, small, os.path.join(scratch, "study")).count() == fresh.count()


def test_posts_taken_in_reach_later_reads(spark, small, scratch):
    for name in ("indicators", "country", "posted_observations"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = read_table(spark, scratch, "indicators").count()
    accepted = ingest_jobs.append_observations(spark, small).where("reason is null")
    for _ in range(2):  # the second run adds nothing
        ingest_jobs.take_in_posts(spark, scratch)
        assert read_table(spark, scratch, "indicators").count() == before + accepted.count()
    code = accepted.first()["countrycode"]
    added = accepted.where(F.col("countrycode") == code).count()
    assert catalog_jobs.country_observations(spark, scratch, code).count() == \
        catalog_jobs.country_observations(spark, small, code).count() + added


def test_studies_refresh_twice_without_new_rows(spark, small, scratch):
    first = series_jobs.refresh_studies_from_posts(spark, small, scratch).checkpoint()
    same(series_jobs.refresh_studies_from_posts(spark, small, scratch), first)


def test_lost_posts_are_repaired(spark):
    def body(**changes):
        fields = {"countryname": "Portugal ", "countrycode": "PRT", "indicatorname": "N", "indicatorcode": "NY.X",
                  "year": "2010", "value": "2"} | changes
        return "{" + ",".join(f'"{k}":"{v}"' for k, v in fields.items()) + "}"

    now = datetime.datetime(2024, 1, 1)  # made-up posts
    bodies = [body(), body(countrycode=" prt "), body(countrycode="PT"), body(indicatorcode="ny-x"),
              body(countrycode="ZZZ", countryname="Nowhere"), body(year="x")]
    posted = spark.createDataFrame([(i, now, b) for i, b in enumerate(bodies)],
                                   "post_id bigint, received_at timestamp, body string")
    country = spark.createDataFrame([("PRT", "Portugal", "Europe")], "countrycode string, shortname string, region string")
    series = spark.createDataFrame([("NY.X", "N")], "seriescode string, indicatorname string")
    found = {r["post_id"]: (r["countrycode"], r["indicatorcode"], r["repaired"])
             for r in series_jobs.repaired_posts(posted, country, series).collect()}
    assert found == {1: ("PRT", "NY.X", True), 2: ("PRT", "NY.X", True), 3: ("PRT", "NY.X", True),
                     4: (None, "NY.X", False)}


def test_repaired_posts_are_added_once_after_all_were_taken_in(spark, small, scratch):
    for name in ("indicators", "country", "series", "posted_observations"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    ingest_jobs.take_in_posts(spark, scratch)
    before = read_table(spark, scratch, "indicators").count()
    repaired = series_jobs.repair_lost_posts(spark, small).where("repaired").count()
    assert repaired > 0
    added = jobs()["append_repaired_posts"](spark, scratch)
    assert added.count() == repaired
    assert series_jobs.append_repaired_posts(spark, scratch).count() == 0
    ingest_jobs.take_in_posts(spark, scratch)
    assert read_table(spark, scratch, "indicators").count() == before + repaired


def test_refreshed_studies_share_their_posts_with_later_reads(spark, small, scratch):
    for name in ("indicators", "country", "posted_observations"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    expected = read_table(spark, small, "indicators").count() + \
        ingest_jobs.append_observations(spark, small).where("reason is null").count()
    first = series_jobs.refresh_studies_from_posts(spark, scratch).checkpoint()
    assert read_table(spark, scratch, "indicators").count() == expected
    os.chmod(scratch, 0o555)
    try:  # the posts are in the table already, so a read-only folder changes nothing
        assert not is_writable(spark, scratch)
        os.symlink(scratch, f"{scratch}-link")
        assert not is_writable(spark, f"{scratch}-link")
        same(series_jobs.refresh_studies_from_posts(spark, scratch), first)
    finally:
        os.chmod(scratch, 0o755)
