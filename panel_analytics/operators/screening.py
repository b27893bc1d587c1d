"""Values that look wrong beside their own series, their indicator or the members of an aggregate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .panel import KEY, country_keys, series_keys
from .trends import SERIES, series_points

# Neighbours of an observation: the years around it, and the fewest needed to judge it.
NEAR_YEARS, LEAST_NEIGHBOURS = 5, 4
# An observation is suspect beyond so many spreads, and beyond such a share of the usual value.
SPREADS, SHARE = 6, 0.5
# A limit counts as exceeded only by more than rounding.
BEYOND = 1 + 1e-9
# Share of an indicator's values below the low and above the high limit of posted ones.
TAIL = 0.01
# Ranks of the limits are off by at most this share of the values.
RANK_ERROR = 1e-4


def middle(values: np.ndarray) -> np.ndarray:
    """The median of each row's numbers, NaN left out; the mean of the middle two for even counts."""
    ordered, n = np.sort(values, axis=1), (~np.isnan(values)).sum(axis=1)
    low, high = (np.take_along_axis(ordered, np.maximum(at, 0)[:, None], axis=1)[:, 0] for at in ((n - 1) // 2, n // 2))
    return np.where(low == high, low, low / 2 + high / 2)


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths = batch["years"].map(len).to_numpy()
        series, year, value = np.repeat(np.arange(len(batch)), lengths), np.concatenate(batch["years"]), np.concatenate(batch["values"])
        near = np.full((len(year), 2 * NEAR_YEARS), np.nan)
        for column, step in enumerate([*range(-NEAR_YEARS, 0), *range(1, NEAR_YEARS + 1)]):
            at = np.arange(max(0, -step), min(len(year), len(year) - step))
            near_by = (series[at] == series[at + step]) & (np.abs(year[at].astype(np.int64) - year[at + step]) <= NEAR_YEARS)
            near[at[near_by], column] = value[at[near_by] + step]
        usual = middle(near)
        off, spread = np.abs(value - usual), middle(np.abs(near - usual[:, None]))
        suspect = np.flatnonzero(((~np.isnan(near)).sum(axis=1) >= LEAST_NEIGHBOURS)
                                 & (off > SPREADS * spread * BEYOND) & (off > SHARE * np.abs(usual) * BEYOND))
        found = batch.iloc[series[suspect]][SERIES]
        yield found.assign(year=year[suspect], value=value[suspect], usual_value=usual[suspect],
                           kind=np.where(value[suspect] == 0, "zero", "jump"))


def suspect_values(panel: DataFrame) -> DataFrame:
    """Observations that break with the years around them: usual_value is those years' median.

    ``panel`` holds one value per country, indicator and year. Distinct years lie at most as many places
    apart as years, so each observation's neighbours are found by shifting whole columns.
    """
    return series_points(panel, LEAST_NEIGHBOURS + 1).mapInPandas(
        _suspects, "countrycode string, indicatorcode string, year int, value double, usual_value double, kind string")


def value_limits(panel: DataFrame) -> DataFrame:
    """(indicatorcode, n_obs, low, high): the values that cut off a hundredth of the indicator's at either end.

    They come from sketches that merge across tasks, so no indicator is ever sorted whole.
    """
    limits = F.percentile_approx("value", [TAIL, 1 - TAIL], int(1 / RANK_ERROR))
    return (panel.groupBy("indicatorcode").agg(F.count("*").alias("n_obs"), limits.alias("limits"))
            .select("indicatorcode", "n_obs", F.get("limits", F.lit(0)).alias("low"), F.get("limits", F.lit(1)).alias("high")))


def screen_values(posts: DataFrame, limits: DataFrame) -> DataFrame:
    """``posts`` with their indicator's limits and whether the value lies outside; NULL for unknown indicators."""
    return posts.join(limits, "indicatorcode", "left").select(
        "post_id", *KEY, "value", F.coalesce("n_obs", F.lit(0)).alias("n_obs"), "low", "high",
        ((F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))).alias("suspect"))


def aggregate_members(country: DataFrame) -> DataFrame:
    """(aggregate, member): the countries that the world, a region or an income group consists of."""
    keys = country_keys(country)
    members = keys.where("region is not null")
    groups = (members.select(F.concat(F.lit("region:"), "region").alias("part"), F.col("countrycode").alias("member"))
              .unionAll(members.select(F.explode(F.array_distinct(F.array(
                  F.concat(F.lit("income:"), "incomegroup"),
                  F.concat(F.lit("income:"), F.substring_index("incomegroup", ":", 1))))), "countrycode"))
              .unionAll(members.select(F.lit("world"), "countrycode"))).where("part is not null")
    name = F.trim("shortname")
    named = keys.where("region is null").select(F.col("countrycode").alias("aggregate"), F.explode(F.array(
        F.when(F.col("countrycode") == "WOA", "world"),
        F.when(name.contains(" ("), F.concat(F.lit("region:"), F.substring_index(name, " (", 1))),
        F.concat(F.lit("income:"), name))).alias("part"))
    return named.join(groups, "part").select("aggregate", "member").distinct()


def reconciled_aggregates(panel: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    """Each aggregate's values beside the range that its members' values allow.

    Sums and medians are exact; a weighted average must lie between the smallest and largest member.
    """
    methods = series_keys(series).where(F.col("aggregationmethod").isin("Sum", "Median", "Weighted average")).select(
        F.col("seriescode").alias("indicatorcode"), "aggregationmethod")
    members = aggregate_members(country)
    own = panel.join(methods, "indicatorcode")
    whole = own.join(members.select(F.col("aggregate").alias("countrycode")).distinct(), "countrycode")
    parts = (panel.join(members, F.col("countrycode") == F.col("member")).join(methods, "indicatorcode")
             .groupBy("aggregate", "indicatorcode", "year").agg(
                 F.count("*").alias("n_members"), F.sum("value").alias("total"), F.percentile("value", 0.5).alias("middle"),
                 F.min("value").alias("least"), F.max("value").alias("most")).withColumnRenamed("aggregate", "countrycode"))
    method = F.col("aggregationmethod")

    def limit(otherwise: str) -> Column:
        return F.when(method == "Sum", F.col("total")).when(method == "Median", F.col("middle")).otherwise(F.col(otherwise))

    return whole.join(parts, KEY).select(*KEY, "value", "n_members", limit("least").alias("low"), limit("most").alias("high"))
