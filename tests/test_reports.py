"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panel_analytics.plans import report_jobs


def _panel(spark, base, regions_only=False):
    return report_jobs._panel(spark, base, regions_only=regions_only).toPandas()


def test_approx_countries_within_five_percent(spark, medium):
    exact = _panel(spark, medium).groupby("indicatorcode").countrycode.nunique()
    got = report_jobs.approx_countries_per_series(spark, medium).toPandas().set_index("indicatorcode")
    assert set(got.index) == set(exact.index)
    err = (got.n_countries_est - exact.reindex(got.index)).abs() / exact.reindex(got.index)
    assert (err <= 0.05).all()


def _rank_ok(values, q, answer):
    vals = np.sort(np.asarray(values))
    n = len(vals)
    target = math.ceil(q * n)
    ranks = np.nonzero(vals == answer)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_approx_median_rank_error(spark, medium):
    panel = _panel(spark, medium, regions_only=True)
    got = report_jobs.approx_median_by_indicator_year(spark, medium).toPandas()
    groups = panel.groupby(["indicatorcode", "year"]).value
    assert len(got) == groups.ngroups
    for r in got.itertuples():
        vals = groups.get_group((r.indicatorcode, r.year))
        assert r.n_countries == len(vals)
        assert _rank_ok(vals, 0.5, r.median_value)


@pytest.mark.parametrize("q,col", [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")])
def test_approx_quantiles_rank_error(spark, medium, q, col):
    panel = _panel(spark, medium)
    got = report_jobs.approx_value_quantiles(spark, medium).toPandas()
    groups = panel.groupby("indicatorcode").value
    for r in got.itertuples():
        vals = groups.get_group(r.indicatorcode)
        assert r.n_obs == len(vals)
        assert _rank_ok(vals, q, getattr(r, col))
