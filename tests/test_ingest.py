"""Posted observations: validation rules, one outcome per post, daily counts, merge."""

from __future__ import annotations

import json
import os
import re

import datetime as dt
import pytest

from panel_analytics.operators import ingest
from panel_analytics.plans import ingest_jobs
from panel_analytics.sources.tables import read_table

from .compare import assert_same_rows

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")
INDICATOR = re.compile(r"[A-Z.]+")


def expected_outcome(post_id, body):
    """The insert rules in plain Python, one body at a time."""
    none = (post_id, None, None, None, None, None, None)
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return none + ("not_json",)
    if not isinstance(obj, dict):
        return none + ("not_json",)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    f = {k: text(obj.get(k)) for k in ("countryname", "countrycode", "indicatorname",
                                       "indicatorcode")}
    if any(f[k] in (None, "") for k in ("countryname", "indicatorname", "indicatorcode")):
        return none + ("empty_field",)
    if f["countrycode"] is None or len(f["countrycode"]) != 3:
        return none + ("bad_country",)
    if not INDICATOR.fullmatch(f["indicatorcode"]):
        return none + ("bad_indicator",)
    year = obj.get("year")
    if isinstance(year, bool) or not (isinstance(year, int)
                                      or (isinstance(year, str) and INTEGER.fullmatch(year))):
        return none + ("bad_year",)
    value = obj.get("value")
    if value is not None and (isinstance(value, bool) or not (
            isinstance(value, (int, float)) or (isinstance(value, str) and NUMBER.fullmatch(value)))):
        return none + ("bad_value",)
    y = int(year)
    return (post_id, f["countryname"], f["countrycode"], f["indicatorname"], f["indicatorcode"],
            y if -2**31 <= y < 2**31 else None, None if value is None else float(value), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_python_rules(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    posted = read_table(spark, base, "posted_observations")
    got = ingest_jobs.append_observations(spark, base)
    rows = posted.select("post_id", "body").dropDuplicates(["post_id"]).collect()
    expected = [expected_outcome(r.post_id, r.body) for r in rows]
    assert_same_rows(got.columns, got.collect(), ingest.OUTCOME_COLUMNS, expected)


def test_hand_made_bodies(spark):
    # Request bodies made up for this test.
    bodies = [
        '{"countryname": "Portugal", "countrycode": "prt", "indicatorname": "x", '
        '"indicatorcode": "SE.ADT.LITR.ZS", "year": "2010", "value": "1.5"}',
        '{"countryname": "Portugal", "countrycode": "PT", "indicatorname": "x", '
        '"indicatorcode": "SE.ADT.LITR.ZS", "year": 2010, "value": 1}',
        '{"countryname": "", "countrycode": "PRT", "indicatorname": "x", "indicatorcode": "A.B"}',
        '{"countryname": " ", "countrycode": "PRT", "indicatorname": "x", '
        '"indicatorcode": "SL.TLF.0714", "year": 2010}',
        '{"countryname": "P", "countrycode": "PRT", "indicatorname": "x", "indicatorcode": "A.B", '
        '"year": 2010.0}',
        '{"countryname": "P", "countrycode": "PRT", "indicatorname": "x", "indicatorcode": "A.B", '
        '"year": "2010", "value": "1,234.5"}',
        '{"countryname": "P", "countrycode": "PRT", "indicatorname": "x", "indicatorcode": "A.B", '
        '"year": "-0012", "value": null, "extra": 1}',
        '{"countryname": "Portugal", "countrycode": "PRT", "indicatorn',
        '{"countryname": "\\u00c9tats", "countrycode": "ETA", "indicatorname": "x", '
        '"indicatorcode": "A.B", "year": 2011}',
        '{"a": 1} trailing',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "post_id bigint, body string")
    got = {r.post_id: r for r in ingest.posted_outcomes(df).collect()}
    assert [got[i].reason for i in range(len(bodies))] == [
        None, "bad_country", "empty_field", "bad_indicator", "bad_year", "bad_value", None,
        "not_json", None, "not_json"]
    assert got[0].countrycode == "prt" and got[0].year == 2010 and got[0].value == 1.5
    assert got[6].year == -12 and got[6].value is None
    assert got[8].countryname == "États"


def test_copies_count_once(spark):
    # A request body made up for this test, retried three times.
    body = ('{"countryname": "P", "countrycode": "PRT", "indicatorname": "x", '
            '"indicatorcode": "A.B", "year": "2010", "value": "2"}')
    df = spark.createDataFrame([(1, body)] * 3 + [(2, "{")], "post_id bigint, body string")
    assert sorted((r.post_id, r.reason) for r in ingest.posted_outcomes(df).collect()) == [
        (1, None), (2, "not_json")]


def test_ingest_store_is_idempotent(spark, small, scratch):
    posted = read_table(spark, small, "posted_observations")
    store = os.path.join(scratch, "store")
    ingest_jobs.ingest_posts(posted, store)
    first = spark.read.parquet(store).count()
    ingest_jobs.ingest_posts(posted, store)
    stored = spark.read.parquet(store)
    assert stored.count() == first == posted.select("post_id").distinct().count()
    accepted = stored.where("outcome = 'accepted'").count()
    assert accepted == ingest_jobs.append_observations(spark, small).where("reason IS NULL").count()
    base = read_table(spark, small, "indicators")
    assert ingest_jobs.observations_with_posts(base, store).count() == base.count() + accepted
    ingest_jobs.compact_posts(spark, store)
    assert ingest_jobs.observations_with_posts(base, store).count() == base.count() + accepted


def test_daily_counts_partition_the_posts(spark, medium):
    daily = ingest_jobs.rejected_posts_daily(spark, medium).toPandas()
    outcomes = ingest_jobs.append_observations(spark, medium).toPandas()
    assert daily.n_posts.sum() == len(outcomes)
    by_outcome = daily.groupby("outcome").n_posts.sum().to_dict()
    expected = outcomes.reason.fillna("accepted").value_counts().to_dict()
    assert by_outcome == expected


def test_merge_prefers_latest_post(spark):
    from .helpers import country_frame, indicator_frame
    country = country_frame(spark, [("AAA", "R1"), ("BBB", "R1")])
    panel = indicator_frame(spark, [("AAA", "X.Y", 2000, 1.0), ("AAA", "X.Y", 2000, 3.0),
                                    ("BBB", "X.Y", 2000, 5.0)])
    def ts(text):
        return dt.datetime.fromisoformat(text)

    # Posted outcomes made up for this test.
    outcomes = spark.createDataFrame([
        (1, "AAA", "X.Y", 2000, 10.0, None, ts("2024-01-02")),
        (2, "AAA", "X.Y", 2000, 20.0, None, ts("2024-01-01")),
        (3, "AAA", "X.Y", 2001, 7.0, None, ts("2024-01-01")),
        (4, "AAA", "X.Y", 2001, 8.0, None, ts("2024-01-01")),
        (5, "CCC", "X.Y", 2000, 9.0, None, ts("2024-01-03")),
        (6, "BBB", "X.Y", 2000, None, None, ts("2024-01-03")),
        (7, "BBB", "X.Y", 2000, 99.0, "bad_value", ts("2024-01-04"))],
        "post_id bigint, countrycode string, indicatorcode string, year int, value double, "
        "reason string, received_at timestamp")
    got = {(r.countrycode, r.year): (r.value, r.source)
           for r in ingest_jobs.merged_panel(panel, country, outcomes).collect()}
    assert got == {("AAA", 2000): (10.0, "posted"), ("AAA", 2001): (8.0, "posted"),
                   ("BBB", 2000): (5.0, "panel")}


def test_revision_history_agrees_with_merge(spark, medium):
    from panel_analytics.plans import audit_jobs
    hist = audit_jobs.posted_revision_history(spark, medium).toPandas()
    outcomes = ingest_jobs.append_observations(spark, medium).toPandas()
    accepted = outcomes[outcomes.reason.isna() & outcomes.value.notna() & outcomes.year.notna()]
    assert len(hist) == len(accepted)
    latest = hist[hist.is_latest]
    assert not latest.duplicated(["countrycode", "indicatorcode", "year"]).any()
    merged = ingest_jobs.merge_posted_observations(spark, medium).toPandas()
    posted = merged[merged.source == "posted"].set_index(["countrycode", "indicatorcode", "year"])
    known = latest.set_index(["countrycode", "indicatorcode", "year"]).join(
        posted, how="inner", rsuffix="_m")
    assert len(known) == len(posted)
    assert (known.posted_value == known.value).all()
