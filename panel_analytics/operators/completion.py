"""Estimates for every missing cell of a panel, from a country's other indicators and other years.

Values are compared by their rank within their indicator, on the scale of a normal distribution. One
factor per country and year says how far the country has come; each indicator follows it along a line of
its own. What a series keeps of distance from that line in nearby years is added to its estimates. A
country that never reports an indicator is thus estimated from those it does report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .panel import KEY

# Points at which each indicator's distribution is kept.
LEVELS = [i / 200 for i in range(201)]
ROUNDS = 8
# How fast other years lose weight (by a factor of e): for the factor, and for a series' own distance.
FACTOR_YEARS, SERIES_YEARS = 4.0, 5.0
# Observations that the average country or line is worth against a country's own.
FACTOR_PRIOR, SERIES_PRIOR = 3.0, 1.0


class Scale:
    """An indicator's values on the scale of a normal distribution, and back."""

    def __init__(self, quantiles: list[float] | None):
        self.values = np.zeros(1)
        self.scores = np.zeros(1)
        if quantiles:
            self.values, first, count = np.unique(np.array(quantiles), return_index=True, return_counts=True)
            middle = np.clip((first + (count - 1) / 2) / (len(quantiles) - 1), 0.001, 0.999)
            self.scores = np.array([NormalDist().inv_cdf(level) for level in middle])

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(values, self.values, self.scores)

    def value(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.values)


def _weights(at: np.ndarray, years: np.ndarray, fade: float) -> np.ndarray:
    return np.exp(-np.abs(at[:, None] - years) / fade)


def _factor(at: np.ndarray, years: np.ndarray, scores: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The country's factor in the years ``at``; ``scores`` has a row per observed year, NaN where unobserved."""
    start, slope = lines.T
    seen = ~np.isnan(scores)
    pull = np.where(seen, (scores - start) * slope, 0.0).sum(axis=1)
    weight = (seen * slope ** 2).sum(axis=1)
    near = _weights(at, years, FACTOR_YEARS)
    return near @ pull / (near @ weight + FACTOR_PRIOR)


def _estimates(at: np.ndarray, years: np.ndarray, scores: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Scores of all indicators in the years ``at``, as [year, indicator]."""
    seen = ~np.isnan(scores)
    start, slope = lines.T
    distance = np.where(seen, scores - start - np.outer(_factor(years, years, scores, lines), slope), 0.0)
    near = _weights(at, years, SERIES_YEARS)
    return (start + np.outer(_factor(at, years, scores, lines), slope)
            + near @ distance / (near @ seen.astype(float) + SERIES_PRIOR))


def complete_panel(panel: DataFrame) -> DataFrame:
    """Every country, indicator and year between the first and the last, with estimates where unobserved.

    ``panel`` holds one value per country, indicator and year. Countries are worked on apart from one
    another; what they share is each indicator's distribution and line, a few numbers per indicator, so
    any number of countries can take part. Observed cells keep their value.
    """
    spark = panel.sparkSession
    shared_dir(spark)
    panel = panel.select(*KEY, "value").checkpoint()
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    shapes = sorted(panel.groupBy("indicatorcode").agg(F.percentile(finite, F.array(*map(F.lit, LEVELS)))).collect())
    result = "countrycode string, indicatorcode string, year int, value double, estimated boolean"
    if not shapes:
        return spark.createDataFrame([], result)
    first, last = panel.agg(F.min("year"), F.max("year")).first()
    codes = [code for code, _ in shapes]
    scales = [Scale(quantiles) for _, quantiles in shapes]
    place = (F.array_position(F.array(*map(F.lit, codes)), F.col("indicatorcode")) - 1).cast("int")
    countries = (panel.groupBy("countrycode").agg(F.collect_list(F.struct(place.alias("at"), "year", "value")).alias("cells"))
                 .select("countrycode", "cells.at", "cells.year", "cells.value").checkpoint())

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Each country's observed years, and its values and scores as [year, indicator]."""
        for batch in batches:
            for country, column, year, value in zip(*[batch[c] for c in ("countrycode", "at", "year", "value")]):
                years, row = np.unique(year, return_inverse=True)
                values = np.full((len(years), len(codes)), np.nan)
                values[row, column] = value
                scores = np.column_stack([scale.score(column) for scale, column in zip(scales, values.T)])
                yield country, years, values, np.where(np.isnan(values), np.nan, scores)

    def sums(lines: np.ndarray) -> Callable:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(codes), 5))
            for _, years, _, scores in matrices(batches):
                f = _factor(years, years, scores, lines)[:, None]
                seen, z = ~np.isnan(scores), np.nan_to_num(scores)
                total += np.stack([(seen * part).sum(axis=0) for part in (1.0, f, f * f, z, f * z)], axis=1)
            yield pd.DataFrame({"at": range(len(codes)), **{name: total[:, i] for i, name in enumerate(("n", "f", "ff", "z", "fz"))}})
        return add

    lines = np.column_stack([np.zeros(len(codes)), _first_slopes(panel, codes)])
    for _ in range(ROUNDS):
        parts = countries.mapInPandas(sums(lines), "at int, n double, f double, ff double, z double, fz double")
        total = np.array(sorted(parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("n", "f", "ff", "z", "fz")]).collect()))
        _, n, f, ff, z, fz = total.T  # a row per indicator
        slope = (fz - f * z / n) / (ff - f * f / n + 0.1)
        lines = np.column_stack([(z - slope * f) / n, slope])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = np.arange(first, last + 1)
        for country, years, values, scores in matrices(batches):
            guessed = _estimates(at, years, scores, lines)
            found = np.column_stack([scale.value(column) for scale, column in zip(scales, guessed.T)])
            estimated = np.ones(found.shape, bool)
            row, column = np.nonzero(~np.isnan(values))
            found[years[row] - first, column], estimated[years[row] - first, column] = values[row, column], False
            yield pd.DataFrame({"countrycode": country, "indicatorcode": np.tile(codes, len(at)), "year": np.repeat(at, len(codes)),
                                "value": found.ravel(), "estimated": estimated.ravel()})

    return countries.mapInPandas(fill, result)


def _first_slopes(panel: DataFrame, codes: list[str]) -> list[float]:
    """Which way each indicator goes with the most reported one: 1 or -1."""
    most = panel.groupBy("indicatorcode").count().orderBy(F.desc("count"), "indicatorcode").first()[0]
    lead = panel.where(F.col("indicatorcode") == most).select("countrycode", "year", F.col("value").alias("lead"))
    together = panel.join(lead, ["countrycode", "year"]).groupBy("indicatorcode").agg(F.covar_pop("value", "lead").alias("way"))
    ways = {row["indicatorcode"]: row["way"] for row in together.collect()}
    return [-1.0 if (ways.get(code) or 0.0) < 0 else 1.0 for code in codes]


def hidden_errors(panel: DataFrame, share: int = 10, whole_series: bool = False, seed: int = 1) -> DataFrame:
    """Per indicator, the mean absolute error on observed values hidden from the estimates.

    One cell in ``share`` is hidden, or with ``whole_series`` all cells of one country in ``share``. mean_error
    is that of guessing the mean of the values left in the same year (in all years if there are none).
    """
    group = ["countrycode", "indicatorcode"] if whole_series else KEY
    hidden = F.pmod(F.xxhash64(F.lit(seed), *group), F.lit(share)) == 0
    left, removed = panel.where(~hidden), panel.where(hidden).select(*KEY, F.col("value").alias("truth"))
    means = left.groupBy("indicatorcode", "year").agg(F.avg("value").alias("year_mean"))
    overall = left.groupBy("indicatorcode").agg(F.avg("value").alias("code_mean"))
    guessed = (complete_panel(left).join(removed, KEY).join(means, ["indicatorcode", "year"], "left").join(overall, "indicatorcode"))
    return guessed.groupBy("indicatorcode").agg(
        F.count("*").alias("n_hidden"), F.avg(F.abs(F.col("value") - F.col("truth"))).alias("error"),
        F.avg(F.abs(F.coalesce("year_mean", "code_mean") - F.col("truth"))).alias("mean_error"))
