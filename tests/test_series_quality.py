"""Peers, suspect values, aggregates, completed panels and screened posts beside plain Python."""

from __future__ import annotations

import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panel_analytics.operators import completion, ingest, screening
from panel_analytics.operators.panel import KEY, clean_values, region_countries
from panel_analytics.operators.trajectories import similar_trajectories
from panel_analytics.plans import ingest_jobs, quality_jobs, report_jobs
from panel_analytics.sources.tables import read_table
from panel_analytics.streaming import screening as streams

PANEL = "countrycode string, indicatorcode string, year int, value double"


def align(x: dict, y: dict) -> tuple[float, int] | None:
    """The distance of two series over their shared years by filling the whole table of alignments."""
    years = sorted(x.keys() & y.keys())
    n = len(years)
    if n < 10:
        return None
    best = {(-1, -1): 0.0}
    for i in range(n):
        for j in range(max(0, i - 5), min(n, i + 6)):
            before = min(best.get(cell, math.inf) for cell in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
            best[i, j] = before + abs(x[years[i]] - y[years[j]])
    return best[n - 1, n - 1] / n, n


def test_peers_equal_full_alignment(spark):
    random = np.random.default_rng(6)
    rows, series = [], {}
    for code in ("A.B", "C.D", "E.F"):
        for c in range(4 if code == "E.F" else 23):
            first, n = int(random.integers(1960, 1985)), int(random.integers(6, 38))
            values = np.sin(np.arange(n) / 4 + c % 5) * 10.0 ** (c % 7) + random.normal(size=n) * 0.2 * 10.0 ** (c % 7)
            if c == 3:
                values[:] = 5.7
            if c == 4 and code != "E.F":  # repeats another country's course on another scale
                first, values = series[code, "C02"][0], 3 * series[code, "C02"][1]
            series[code, f"C{c:02}"] = first, values
            rows += [(f"C{c:02}", code, first + i, float(v)) for i, v in enumerate(values)]
    expected = {}
    scaled = {key: {first + i: v for i, v in enumerate((values - values.mean()) / values.std())}
              for key, (first, values) in series.items() if values.min() < values.max()}
    for code, country in scaled:
        near = [(round(found[0], 9), other, *found) for c, other in scaled if c == code and other != country
                and (found := align(scaled[code, country], scaled[code, other]))]
        for rank, (_, other, distance, n) in enumerate(sorted(near)[:3], 1):
            expected[country, code, rank] = other, pytest.approx(distance, abs=1e-9), n
    found = similar_trajectories(spark.createDataFrame(rows, PANEL)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 60


def test_suspect_values_equal_medians_by_hand(spark, small):
    panel = quality_jobs._panel(spark, small)
    odd = [("AAA", "X", 2000 + i, v) for i, v in enumerate([1.0, 1.0, 0.0, 1.0, 1.0, 100.0, 1.0])] + [("BBB", "X", 3000 * i, 9.0 ** i) for i in range(8)]
    panel = panel.unionByName(spark.createDataFrame(odd, PANEL)).persist()
    series: dict = {}
    for country, code, year, value in panel.select(*KEY, "value").collect():
        series.setdefault((country, code), {})[year] = value
    expected = set()
    for key, points in series.items():
        for year, value in points.items():
            near = [v for y, v in points.items() if 0 < abs(y - year) <= 5]
            if len(near) >= 4:
                usual = statistics.median(near)
                spread = statistics.median(abs(v - usual) for v in near)
                if abs(value - usual) > max(6 * spread, abs(usual) / 2) * (1 + 1e-9):
                    expected.add((*key, year, value, usual, "jump" if value else "zero"))
    found = [tuple(r) for r in screening.suspect_values(panel).collect()]
    assert set(found) == expected and len(found) == len(expected) and {f[5] for f in found} == {"zero", "jump"}


def test_trusted_panel_leaves_suspects_out(spark, small, scratch):
    kept = quality_jobs.write_trusted_panel(spark, small, scratch)
    assert kept.count() == report_jobs.clean_panel(spark, small).count() - quality_jobs.find_suspect_values(spark, small).count()


def test_aggregates_equal_their_members(spark, small):
    country = read_table(spark, small, "country").toPandas()
    country = country[country.countrycode != "CountryCode"]
    methods = {r["seriescode"]: r["aggregationmethod"] for r in read_table(spark, small, "series").collect()}
    cells: dict = {}
    for c, code, year, value in quality_jobs._panel(spark, small).select(*KEY, "value").collect():
        cells.setdefault((code, year), {})[c] = value
    real = country[country.region.notna()]
    expected = {}
    for _, own in country[country.region.isna()].iterrows():
        name = (own.shortname or "").strip()
        groups = [real] if own.countrycode == "WOA" else [
            real[[name.startswith(f"{region} (") for region in real.region]],
            real[[group is not None and name in (group, group.split(":")[0]) for group in real.incomegroup]]]
        members = set().union(*(set(g.countrycode) for g in groups))
        for (code, year), values in cells.items():
            near = [v for c, v in values.items() if c in members]
            if own.countrycode in values and near and methods.get(code) in ("Sum", "Median", "Weighted average"):
                low, high = {"Sum": (sum(near),) * 2, "Median": (statistics.median(near),) * 2}.get(methods[code], (min(near), max(near)))
                expected[own.countrycode, code, year] = (values[own.countrycode], len(near), pytest.approx(low), pytest.approx(high))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in quality_jobs.reconcile_aggregates(spark, small).collect()}
    assert found == expected and len({code for code, *_ in found}) > 0


@pytest.mark.parametrize("rows", [[], [("AAA", "X", 2000, 3.0)], [("AAA", "X", 2000, math.inf), ("BBB", "Y", 2002, 1.0), ("BBB", "X", 2001, 1.0)]])
def test_small_panels_are_completed_too(spark, rows):
    found = completion.complete_panel(spark.createDataFrame(rows, PANEL)).collect()
    countries, codes, years = (len({r[i] for r in rows}) for i in range(3))
    assert len(found) == countries * codes * years
    assert all(math.isfinite(r["value"]) for r in found if r["estimated"])


def test_screened_posts_survive_a_restart(spark, medium, scratch):
    posted = read_table(spark, medium, "posted_observations").toPandas()
    posted["received_at"] = posted["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    for name in ("indicators", "country"):
        os.makedirs(scratch, exist_ok=True)
        os.symlink(os.path.join(medium, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    log = os.path.join(scratch, "posted_observations.parquet")
    os.makedirs(log)
    half = len(posted) // 2
    posted.iloc[:half].to_parquet(f"{log}/part-0.parquet", index=False)
    streams.screen_posted_values(spark, scratch, f"{scratch}/work")
    pd.concat([posted.iloc[half:], posted.iloc[:50]]).to_parquet(f"{log}/part-1.parquet", index=False)
    found = streams.screen_posted_values(spark, scratch, f"{scratch}/work").toPandas()
    accepted = ingest_jobs.append_observations(spark, medium).where("reason is null and value is not null").toPandas()
    assert sorted(found.post_id) == sorted(accepted.post_id)
    panel = clean_values(read_table(spark, medium, "indicators"), read_table(spark, medium, "country")).toPandas()
    values = {code: np.sort(v.to_numpy()) for code, v in panel.groupby("indicatorcode").value}
    for row in found.drop_duplicates("indicatorcode").itertuples():
        known = values.get(row.indicatorcode, np.array([]))
        n = len(known)
        assert row.n_obs == n and (n == 0) == (row.suspect is None)
        for limit, share in ((row.low, 0.01), (row.high, 0.99)) if n else ():
            ranks = np.searchsorted(known, limit, "left") + 1, np.searchsorted(known, limit, "right")
            wanted, slack = math.ceil(share * n), max(1, 0.005 * n)
            assert limit in known and ranks[0] <= wanted + slack and ranks[1] >= wanted - slack
    judged = found[found.n_obs > 0]
    assert (judged.suspect == ((judged.value < judged.low) | (judged.value > judged.high))).all() and judged.suspect.any()
    review = streams.read_screened(spark, f"{scratch}/work", "review")
    assert review.count() == judged.suspect.sum() and ingest.one_per_post(review).count() == review.count()
