"""Misspelled names beside all-pairs edit distances, and panel versions beside replayed posts."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from panel_analytics.operators import names
from panel_analytics.operators.ingest import posted_country_names
from panel_analytics.operators.panel import KEY
from panel_analytics.operators.versions import panel_at, panel_versions
from panel_analytics.plans import ingest_jobs, post_jobs
from panel_analytics.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def form(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower()
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in plain).split())


def expected_match(name: str, countries: list) -> tuple:
    """(countrycode, distance) by measuring the name against every country's names."""
    own = form(name)
    distances = {(edits(own, form(known)), code) for code, *both in countries for known in both if known and form(known)}
    best = min(distances)[0]
    if 5 * best > len(own):
        return None, None
    codes = {code for distance, code in distances if distance == best}
    return (codes.pop() if len(codes) == 1 else None), best


def test_names_match_as_by_all_pairs(spark, small):
    country = read_table(spark, small, "country")
    countries = [(r["countrycode"], r["shortname"], r["longname"]) for r in country.collect() if r["countrycode"] != "CountryCode"]
    pick = random.Random(5)
    written = ["", " - ", "Zz", "Côte  d'Ivoire!", "x" * 5000, "123 45", "countrycode", "ShortName"]
    for _, short, long in pick.sample(countries, 25):
        for name in filter(None, (short, long)):
            typed = list(name)
            for _ in range(pick.randint(0, 1 + len(typed) // 5)):  # misspellings made up for this test
                at = pick.randrange(len(typed))
                typed[at:at + 1] = pick.choice([[], [pick.choice("aeiou ")], [typed[at], pick.choice("rst-")]])
                typed = typed or ["a"]
            written.append("".join(typed))
    written = sorted(set(written))
    rows = spark.createDataFrame([(name, 2) for name in written] + [(None, 7)], "name string, n_rows bigint")
    found = {r["name"]: (r["countrycode"], r["distance"]) for r in names.match_names(rows, country).collect()}
    assert found == {name: expected_match(name, countries) for name in written if form(name)}
    assert len({distance for _, distance in found.values()}) > 3


def test_names_of_all_rows_and_posts_count(spark, small):
    found = {r["name"]: r["n_rows"] for r in post_jobs.match_country_names(spark, small).collect()}
    stored = read_table(spark, small, "indicators").groupBy(F.col("countryname").alias("name")).count()
    posted = posted_country_names(read_table(spark, small, "posted_observations"))
    assert posted.count() == posted.select("post_id").distinct().count() > 0
    counts: dict = {}
    for row in stored.union(posted.groupBy("name").count()).collect():
        counts[row[0]] = counts.get(row[0], 0) + row[1]
    assert found == {name: n for name, n in counts.items() if name and form(name)}


def test_only_text_names_of_json_objects_count(spark):
    bodies = ['{"countryname":"A\\u00e9","x":1}', '{"countryname":5}', '{"countryname":null}', '{"countryname":"B"',
              '["countryname"]', '{"x":"C"}', '{"countryname":""}', '{"countryname":{"a":"b"}}']  # made up
    posted = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)] * 2, "post_id bigint, body string")
    assert {tuple(r) for r in posted_country_names(posted).collect()} == {(0, "Aé"), (6, "")}


def test_any_moment_equals_posts_replayed_until_then(spark, small, scratch):
    found = post_jobs.panel_versions(spark, small, scratch)
    posted = read_table(spark, small, "posted_observations").orderBy("received_at").collect()
    assert found.count() == found.select(*KEY, "valid_from").distinct().count()
    tables = [read_table(spark, small, name) for name in ("indicators", "country")]
    for share in (0.0, 0.4, 1.0):
        moment = posted[int(share * (len(posted) - 1))]["received_at"]
        outcomes = ingest_jobs.ingest.posted_outcomes(
            read_table(spark, small, "posted_observations").where(F.col("received_at") <= moment), keep=("received_at",))
        merged = ingest_jobs.merged_panel(*tables, outcomes).select(*KEY, "value")
        at = panel_at(found, moment)
        assert at.count() == merged.count() and at.exceptAll(merged).count() == 0
    again = post_jobs.panel_versions(spark, small, scratch)
    assert again.exceptAll(found).count() == 0 and again.count() == found.count()


def test_versions_of_a_key_follow_one_another(spark):
    def at(day: int, minute: int) -> dt.datetime:
        return dt.datetime(2024, 3, day, 5, minute)

    panel = spark.createDataFrame([("AAA", "X.Y", 2000, 1.0), ("BBB", "X.Y", 2000, 2.0)], "countrycode string, indicatorcode string, year int, value double")
    posts = [(1, at(2, 7), 5.0), (2, at(2, 7), 6.0), (3, at(1, 59), 7.0), (4, at(2, 8), 6.0)]  # made up
    posted = spark.createDataFrame([("AAA", "X.Y", 2000, v, t, i) for i, t, v in posts] + [("CCC", "X.Y", 1999, 9.0, at(3, 0), 5)],
                                   "countrycode string, indicatorcode string, year int, value double, received_at timestamp, post_id bigint")
    found = {(r["countrycode"], r["value"], r["valid_from"], r["valid_to"], r["post_id"]) for r in panel_versions(panel, posted).collect()}
    assert found == {("AAA", 1.0, None, at(1, 59), None), ("AAA", 7.0, at(1, 59), at(2, 7), 3), ("AAA", 6.0, at(2, 7), at(2, 8), 2),
                     ("AAA", 6.0, at(2, 8), None, 4), ("BBB", 2.0, None, None, None), ("CCC", 9.0, at(3, 0), None, 5)}


@pytest.mark.parametrize("name, plain", [(" Åland--Islands ", "aland islands"), ("한국", "한국"), ("ÉTATS\tUNIS", "etats unis"), ("?!", "")])
def test_name_forms(spark, name, plain):
    assert spark.createDataFrame([(name,)], "name string").select(names.name_form(F.col("name"))).first()[0] == plain
