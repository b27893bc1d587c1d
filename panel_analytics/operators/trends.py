"""Breaks in the trends of whole series, found exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["countrycode", "indicatorcode"]
# Fewest observed years of a series, and of each period.
LEAST_YEARS, LEAST_PERIOD = 10, 5
# Error that counts as none, as a share of the variation around the mean.
FLOOR = 1e-9
# Scores this close are equal.
TIE = 1e-9
# Numbers that one step of the search may hold for all its series together.
STEP_CELLS = 500_000


def series_points(panel: DataFrame, least_years: int = 1) -> DataFrame:
    """One row per series with its ``years`` in order and their ``values``: at most one per calendar year."""
    points = F.array_sort(F.collect_list(F.struct("year", "value")))
    return (panel.groupBy(*SERIES).agg(points.alias("points")).where(F.size("points") >= least_years)
            .select(*SERIES, F.col("points.year").alias("years"), F.col("points.value").alias("values")))


def period_errors(x: np.ndarray, y: np.ndarray, least_period: int = LEAST_PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the line through points i to j of every series, as [i, j, series].

    Columns of ``x`` and ``y`` are series. Only points at which a period can start are worked on: the first,
    and those with a whole period on either side. The lines grow by one point at a time, each adding its own
    share of the error, so nearly straight periods don't lose theirs in the difference of large sums.
    """
    n, count = x.shape
    errors, slopes = np.zeros((n, n, count)), np.zeros((n, n, count))
    starts = np.array([0, *range(least_period, n - least_period + 1)])
    mean_x, mean_y, sxx, sxy, error, slope = (np.zeros((len(starts), count)) for _ in range(6))
    for j in range(n):
        begun = int(np.searchsorted(starts, j, side="right"))
        m = (j - starts[:begun])[:, None].astype(float)
        dx, dy = x[j] - mean_x[:begun], y[j] - mean_y[:begun]
        # A new point's distance from the line so far, against how well the line is known there.
        # Two points are needed to know it at all.
        lines = int((m >= 2).sum())
        near = dx[:lines]
        known = 1 + 1 / m[:lines] + near ** 2 / sxx[:lines]
        error[:lines] += (dy[:lines] - slope[:lines] * near) ** 2 / known
        moved = m / (m + 1) * dx
        sxx[:begun] += moved * dx
        sxy[:begun] += moved * dy
        mean_x[:begun] += dx / (m + 1)
        mean_y[:begun] += dy / (m + 1)
        lines = int((m >= 1).sum())
        slope[:lines] = sxy[:lines] / sxx[:lines]
        errors[starts[:begun], j] = error[:begun]
        slopes[starts[:begun], j] = slope[:begun]
    return errors, slopes


def best_periods(errors: np.ndarray, variation: np.ndarray, least_period: int = LEAST_PERIOD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Series and the first points of their best periods, of all possible cuts, by number of periods.

    Best is the smallest n ln(E / n) + 3 k ln(n) for k periods with squared error E; then fewer periods
    count, then earlier breaks. ``rest[k][i]`` is the least error of points i on in k periods. No cut
    into k periods can beat the score that k would have without any error, so the search ends there.
    """
    n, _, count = errors.shape
    floor = np.maximum(FLOOR * variation, np.finfo(float).tiny)
    penalty = 3 * np.log(n)

    def score(error: np.ndarray, k: int) -> np.ndarray:
        return n * np.log(np.maximum(error, floor) / n) + k * penalty

    rest = [None, np.concatenate([errors[:, -1], np.full((1, count), np.inf)])]
    rest[1][n - least_period + 1:] = np.inf
    scores = [score(rest[1][0], 1)]
    for k in range(2, n // least_period + 1):
        if (score(floor, k) > np.min(scores, axis=0) + TIE).all():
            break
        least = np.full((n + 1, count), np.inf)
        for i in (0, *range(least_period, n - k * least_period + 1)):
            first, last = i + least_period - 1, n - (k - 1) * least_period
            least[i] = (errors[i, first:last] + rest[-1][first + 1:last + 1]).min(axis=0)
        rest.append(least)
        scores.append(score(least[0], k))
    scores = np.array(scores)
    lowest = scores.min(axis=0)
    chosen = (scores <= lowest + TIE).argmax(axis=0) + 1
    for k in np.unique(chosen).tolist():
        series = np.flatnonzero(chosen == k)
        starts, spent = np.zeros((len(series), k), np.int64), np.zeros(len(series))
        allowed = np.maximum(rest[k][0, series], floor[series]) * np.exp((lowest + TIE - scores[k - 1])[series] / n)
        for at, left in enumerate(range(k - 1, 0, -1)):
            ends = np.arange(least_period - 1, n - left * least_period)
            total = spent[:, None] + errors[starts[:, at, None], ends, series[:, None]] + rest[left][ends + 1][:, series].T
            total[ends < starts[:, at, None] + least_period - 1] = np.inf
            end = (total <= np.maximum(allowed, total.min(axis=1))[:, None]).argmax(axis=1)
            spent += errors[starts[:, at], ends[end], series]
            starts[:, at + 1] = ends[end] + 1
        yield series, starts


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_years, all_values = batch.column("years"), batch.column("values")
        offsets = all_years.offsets.to_numpy() - all_years.offsets[0].as_py()
        all_years, all_values = all_years.flatten().to_numpy(), all_values.flatten().to_numpy()
        lengths = np.diff(offsets)
        found = []
        for n in np.unique(lengths).tolist():
            alike = np.flatnonzero(lengths == n)
            step = max(1, STEP_CELLS // n ** 2)
            for some in (alike[start:start + step] for start in range(0, len(alike), step)):
                points = offsets[some, None] + np.arange(n)
                years, values = all_years[points].astype(np.int64), all_values[points]
                constant = values.min(axis=1) == values.max(axis=1)
                size = np.abs(values).max(axis=1, keepdims=True)
                size[size == 0] = 1
                y = values / size
                y = np.where(constant[:, None], 0.0, y - y.mean(axis=1, keepdims=True))
                x = (years - years[:, :1]).astype(float)
                errors, slopes = period_errors(np.ascontiguousarray(x.T), np.ascontiguousarray(y.T))
                # Without any error, a constant series is one period.
                for series, starts in best_periods(errors, (y ** 2).sum(axis=1)):
                    ends = np.append(starts[:, 1:], np.full((len(series), 1), n), axis=1) - 1
                    at = np.repeat(series, starts.shape[1])
                    starts, ends = starts.ravel(), ends.ravel()
                    found.append((some[at], years[at, starts], years[at, ends], ends - starts + 1,
                                  slopes[starts, ends, at] * size[at, 0]))
        if found:
            rows, first, last, count, slope = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(pa.array(rows)) for name in SERIES), pa.array(first, pa.int32()),
                 pa.array(last, pa.int32()), pa.array(count, pa.int64()), pa.array(slope)],
                names=[*SERIES, "first_year", "last_year", "n_years", "slope"])


def trend_periods(panel: DataFrame) -> DataFrame:
    """Every series of ten or more observed years cut into the periods that straight lines fit best.

    ``panel`` holds one value per country, indicator and year. Missing years are skipped. A series is
    worked on whole: its length is bounded by the calendar, and the search needs its square in memory.
    """
    return series_points(panel, LEAST_YEARS).mapInArrow(
        _periods, "countrycode string, indicatorcode string, first_year int, last_year int, n_years bigint, slope double")
