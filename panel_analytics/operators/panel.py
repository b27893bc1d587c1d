"""Cleaning the raw observation table.

The raw ``indicators`` table is the long panel as loaders and the insert
service wrote it: exact repeats, revised repeats of a key, NULL and NaN
values, and rows whose country code the dimension lacks. ``clean_panel`` is
the base every study reads: one valid value per (country, indicator, year).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SERIES = ["countrycode", "indicatorcode"]
KEY = [*SERIES, "year"]

# The spreadsheet header that was loaded into the dimensions as a data row.
COUNTRY_HEADER = "CountryCode"
SERIES_HEADER = "SeriesCode"


def country_keys(country: DataFrame) -> DataFrame:
    """Country rows without the loaded spreadsheet header, wherever it stands."""
    return country.where(F.lower(F.col("countrycode")) != F.lower(F.lit(COUNTRY_HEADER)))


def series_keys(series: DataFrame) -> DataFrame:
    return series.where(F.lower(F.col("seriescode")) != F.lower(F.lit(SERIES_HEADER)))


def region_countries(country: DataFrame, region: str | None = None,
                     any_region: bool = False) -> DataFrame:
    """(countrycode, region) of the countries of one region, or of every region.

    Aggregates have no region and are never part of a region.
    """
    rows = country_keys(country).where(F.col("region").isNotNull())
    if region is not None:
        rows = rows.where(F.col("region") == F.lit(region))
    elif not any_region:
        raise ValueError("give a region or any_region=True")
    return rows.select("countrycode", "region")


def is_value(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def clean_observations(indicators: DataFrame, country: DataFrame,
                       codes: Iterable[str] | None = None,
                       countries: DataFrame | None = None) -> DataFrame:
    """Valid observation rows, repeats not yet merged.

    Keeps rows with a known country code (exact match), a year and a value
    that is neither NULL nor NaN (0.0 is a value). ``codes`` restricts the
    indicators, as a literal list that reaches the Parquet scan; ``countries``
    (a frame with ``countrycode``) restricts the countries further.
    """
    obs = indicators.where(F.col("year").isNotNull() & is_value(F.col("value")))
    if codes is not None:
        obs = obs.where(F.col("indicatorcode").isin(list(dict.fromkeys(codes))))
    keys = countries if countries is not None else country_keys(country)
    obs = obs.join(keys.select("countrycode"),
                   "countrycode", "left_semi")
    return obs.select("countrycode", "indicatorcode", "year", "value")


def by_series(rows: DataFrame) -> DataFrame:
    """The same rows with each series in one task, to group by key or series without another shuffle.

    Few keys repeat, so grouping where the rows are read would hold nearly every row of a file in memory
    and merge next to nothing. The number of tasks is the session's for shuffles: adaptive merging goes by
    compressed bytes, of which these rows have so few that merged tasks would hold millions of keys.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SERIES)


def merge_repeats(obs: DataFrame) -> DataFrame:
    """One row per key: mean of the kept values, their count, and whether they disagree."""
    return by_series(obs).groupBy(*KEY).agg(
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.min("value") != F.max("value")).alias("conflicting"))


def clean_panel(indicators: DataFrame, country: DataFrame,
                codes: Iterable[str] | None = None,
                countries: DataFrame | None = None) -> DataFrame:
    """countrycode, indicatorcode, year, value, n_rows, conflicting; key (countrycode, indicatorcode, year)."""
    return merge_repeats(clean_observations(indicators, country, codes, countries))


def clean_values(indicators: DataFrame, country: DataFrame,
                 codes: Iterable[str] | None = None,
                 countries: DataFrame | None = None) -> DataFrame:
    """clean_panel's (countrycode, indicatorcode, year, value) only."""
    obs = clean_observations(indicators, country, codes, countries)
    return by_series(obs).groupBy(*KEY).agg(F.avg("value").alias("value"))


def quarantine_reason(country: DataFrame, series: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every raw row with the first failing check, NULL when the row is clean.

    Checks in order: unknown_country, unknown_series, null_year, missing_value.
    Codes are compared exactly, without trimming or case folding.
    """
    ckeys = (country_keys(country).select(
        F.col("countrycode").alias("_ck")).distinct())
    skeys = (series_keys(series).select(
        F.col("seriescode").alias("_sk")).distinct())
    rows = (indicators
            .join(ckeys, F.col("countrycode") == F.col("_ck"), "left")
            .join(skeys, F.col("indicatorcode") == F.col("_sk"), "left"))
    reason = (F.when(F.col("_ck").isNull(), F.lit("unknown_country"))
              .when(F.col("_sk").isNull(), F.lit("unknown_series"))
              .when(F.col("year").isNull(), F.lit("null_year"))
              .when(~is_value(F.col("value")), F.lit("missing_value")))
    return rows.select(*indicators.columns, reason.alias("reason"))


def quarantined_rows(indicators: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    return quarantine_reason(country, series, indicators).where(F.col("reason").isNotNull())


def accepted_rows(indicators: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    return (quarantine_reason(country, series, indicators)
            .where(F.col("reason").isNull()).drop("reason"))


def select_indicators(indicators: DataFrame, country: DataFrame, codes: Iterable[str],
                      years: Iterable[int] | None = None) -> DataFrame:
    """Raw rows of known countries for a list of codes (and years), repeats and gaps kept."""
    rows = indicators.where(F.col("indicatorcode").isin(list(dict.fromkeys(codes))))
    if years is not None:
        rows = rows.where(F.col("year").isin(sorted(set(years))))
    keys = country_keys(country).select("countrycode").distinct()
    return rows.join(keys, "countrycode", "left_semi")


def order_by_country(df: DataFrame) -> DataFrame:
    """Sort an extract by country, indicator and year (NULL year last) for export.

    A global sort range-partitions the rows; it is only for exports.
    """
    return df.orderBy(F.col("countrycode").asc(), F.col("indicatorcode").asc(),
                      F.col("year").asc_nulls_last())
