"""Trend breaks beside a search of every possible cut."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pyarrow as pa
import pytest

from panel_analytics.operators.trends import FLOOR, _periods, trend_periods


def every_cut(years: list[int], values: list[float]) -> list[tuple]:
    """The best periods by fitting every possible cut with NumPy."""
    n = len(years)
    x, y = np.array(years, float), np.array(values)
    if y.min() == y.max():
        return [(years[0], years[-1], n, 0.0)]
    floor = FLOOR * ((y - y.mean()) ** 2).sum()
    lines = {}
    for i, j in itertools.combinations(range(n + 1), 2):
        if j - i >= 5:
            slope, start = np.polyfit(x[i:j] - x[i], y[i:j], 1)
            lines[i, j] = ((y[i:j] - start - slope * (x[i:j] - x[i])) ** 2).sum(), slope
    found = []
    for k in range(1, n // 5 + 1):
        for breaks in itertools.combinations(range(5, n - 4), k - 1):
            cuts = list(zip((0, *breaks), (*breaks, n)))
            if all(cut in lines for cut in cuts):
                error = max(sum(lines[cut][0] for cut in cuts), floor)
                found.append((n * math.log(error / n) + 3 * k * math.log(n), k, breaks, cuts))
    best = min(found)[0]
    _, _, _, cuts = min((f for f in found if f[0] <= best + 1e-9), key=lambda f: f[1:3])
    return [(years[i], years[j - 1], j - i, lines[i, j][1]) for i, j in cuts]


def _series() -> dict[str, tuple[list[int], list[float]]]:
    random = np.random.default_rng(8)
    found = {}
    for s in range(40):
        n = int(random.integers(9, 27))
        years = sorted(random.choice(np.arange(1960, 2000), n, replace=False).tolist())
        at = random.integers(0, n)
        values = np.where(np.arange(n) < at, 1.0, -2.0) * np.arange(n) + random.normal(size=n) * random.choice([0.01, 0.5, 4])
        found[f"S{s}"] = years, (values * 10.0 ** int(random.integers(-6, 12)) + 3).tolist()
    line = [float(i) for i in range(20)]
    found |= {"CONST": (list(range(1990, 2004)), [5.7] * 14), "ZERO": (list(range(12)), [0.0] * 12), "LINE": (list(range(20)), line),
              "KNEE": (list(range(1980, 2000)), [min(i, 9) for i in line]), "STEP": (list(range(1980, 2000)), [0.0] * 10 + [1.0] * 10),
              "SHORT": (list(range(9)), line[:9]), "OLD": ([-2_000_000, *range(1990, 2003)], [3.0, *line[:13]])}
    return found


def test_breaks_equal_the_best_of_all_cuts(spark):
    series = _series()
    rows = [("AAA", code, year, float(value)) for code, points in series.items() for year, value in zip(*points)]
    panel = spark.createDataFrame(rows[::-1], "countrycode string, indicatorcode string, year int, value double")
    found: dict = {}
    for row in sorted(trend_periods(panel).collect(), key=lambda r: r["first_year"]):
        found.setdefault(row["indicatorcode"], []).append(tuple(row)[2:])
    expected = {code: every_cut(years, values) for code, (years, values) in series.items() if len(years) >= 10}
    assert found.keys() == expected.keys()
    for code, periods in expected.items():
        assert [p[:3] for p in found[code]] == [p[:3] for p in periods], code
        assert [p[3] for p in found[code]] == pytest.approx([p[3] for p in periods], rel=1e-6, abs=1e-9 * max(map(abs, series[code][1]))), code
    assert len({len(periods) for periods in found.values()}) > 2


def test_thousands_of_long_series_take_seconds():
    count, n = 6_000, 40
    values = np.random.default_rng(3).normal(size=count * n).cumsum()
    offsets = pa.array(np.arange(count + 1) * n, pa.int32())
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["AAA"] * count), pa.array([f"S{s}" for s in range(count)]),
         pa.ListArray.from_arrays(offsets, pa.array(np.tile(np.arange(1970, 1970 + n), count), pa.int32())),
         pa.ListArray.from_arrays(offsets, pa.array(values))], names=["countrycode", "indicatorcode", "years", "values"])
    start = time.process_time()
    found = pa.Table.from_batches(_periods(iter([batch])))
    assert time.process_time() - start < 5
    assert sum(found["n_years"].to_pylist()) == count * n
