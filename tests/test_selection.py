"""Chosen features beside a plain coordinate descent on the full matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panel_analytics.operators.panel import clean_values, region_countries
from panel_analytics.operators.selection import PATH, select_features
from panel_analytics.presets import REGRESSION
from panel_analytics.sources.tables import read_table


def descend(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Lasso slopes by coordinate descent on centred rows, checked by the conditions of the minimum."""
    x, y = x - x.mean(axis=0), y - y.mean()
    gram, pull = x.T @ x / len(y), x.T @ y / len(y)
    slopes = np.zeros(x.shape[1])
    for _ in range(20_000):
        before = slopes.copy()
        for i in range(len(slopes)):
            rest = pull[i] - gram[i] @ slopes + gram[i, i] * slopes[i]
            slopes[i] = np.sign(rest) * max(abs(rest) - penalty, 0) / gram[i, i]
        if np.abs(slopes - before).max() < 1e-12:
            break
    left = pull - gram @ slopes
    assert np.allclose(left[slopes != 0], penalty * np.sign(slopes[slopes != 0]), atol=1e-8)
    assert (np.abs(left) <= penalty + 1e-8).all()
    return slopes


def expected(frame: pd.DataFrame, label: str) -> tuple[dict, float]:
    """Coefficients and held-out error for a panel with a region in each row."""
    wide = frame.pivot(index=["region", "countrycode", "year"], columns="indicatorcode", values="value")
    wide = wide[wide[label].notna()]
    y, x = wide.pop(label).to_numpy(), wide
    x = x.loc[:, (2 * x.notna().sum() >= len(x)) & (x.min() < x.max())]
    x = x.fillna(x.mean())
    z, spread, region = ((x - x.mean()) / x.std(ddof=0)).to_numpy(), y.std(), wide.index.get_level_values("region")
    y = y / spread
    largest = np.abs((z - z.mean(axis=0)).T @ (y - y.mean())).max() / len(y)
    errors = []
    for penalty in largest * PATH:
        error = 0.0
        for held in sorted(set(region)):
            out = region == held
            slopes = descend(z[~out], y[~out], penalty)
            guess = y[~out].mean() + (z[out] - z[~out].mean(axis=0)) @ slopes
            error += ((y[out] - guess) ** 2).sum()
        errors.append(error)
    slopes = descend(z, y, largest * PATH[int(np.argmin(errors))])
    return ({code: slope * spread for code, slope in zip(x.columns, slopes) if abs(slope) >= 0.001},
            np.sqrt(min(errors) / len(y)) * spread)


def check(found, frame: pd.DataFrame, label: str) -> None:
    rows = found.collect()
    coefficients, error = expected(frame, label)
    assert {r["indicatorcode"]: r["coefficient"] for r in rows} == pytest.approx(coefficients, rel=1e-6)
    assert [r["heldout_rmse"] for r in rows] == pytest.approx([error] * len(rows), rel=1e-6) and rows


def test_features_equal_coordinate_descent(spark):
    random = np.random.default_rng(3)
    rows = []
    for c in range(24):
        for year in range(2000, 2006):
            x = random.normal(size=9)
            x[1] = x[0] + 0.1 * x[1]
            values = {f"X{i}": v * 10 ** i for i, v in enumerate(x)} | {"L": 1e6 * (x[0] - 0.5 * x[3] + 0.3 * random.normal()), "K": 2.0}
            rows += [(f"C{c}", code, year, float(v)) for code, v in values.items()
                     if random.random() < {"X4": 0.3, "X3": 0.8}.get(code, 1)]
    panel = spark.createDataFrame(rows, "countrycode string, indicatorcode string, year int, value double")
    regions = spark.createDataFrame([(f"C{c}", f"R{c % 3}") for c in range(24)], "countrycode string, region string")
    check(select_features(panel, regions, "L"), panel.join(regions, "countrycode").toPandas(), "L")
    assert select_features(panel, regions.where("region = 'R1'"), "L").count() == 0
    assert select_features(panel, regions, "unknown").count() == 0 == select_features(panel, regions, "K").count()


def test_features_of_the_given_panel(spark, small):
    country = read_table(spark, small, "country")
    regions = region_countries(country, any_region=True)
    panel = clean_values(read_table(spark, small, "indicators"), country, countries=regions)
    check(select_features(panel, regions, REGRESSION.label), panel.join(F.broadcast(regions), "countrycode").toPandas(), REGRESSION.label)
