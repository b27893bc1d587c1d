"""Catalog lookups and stored-result reports.

The services answered one key per request; here each lookup is a filter (a
literal that reaches the Parquet scan) and each report a join of a stored
result table with the dimensions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import dotted
from ..functions.text import shortest_decimal
from ..operators.panel import country_keys, is_value
from ..presets import CORRELATION_CASES, PREDICTION_YEAR_BOUNDS, case_by_name

PROFILE_COLUMNS = ["countrycode", "shortname", "longname", "currencyunit", "region",
                   "incomegroup", "latestpopulationcensus", "latesthouseholdsurvey",
                   "latestagriculturalcensus", "latestindustrialdata", "latesttradedata"]


def get_country(country: DataFrame, code: str) -> DataFrame:
    """The country row whose code equals ``code`` exactly (case and spaces matter)."""
    return country.where(F.col("countrycode") == F.lit(code))


def list_countries(country: DataFrame) -> DataFrame:
    """Every country row except the loaded spreadsheet header."""
    return country_keys(country)


def countries_with_currency(country: DataFrame) -> DataFrame:
    """Profiles naming a currency unit (an empty string counts), with the ten profile columns."""
    return list_countries(country).where(F.col("currencyunit").isNotNull()).select(*PROFILE_COLUMNS)


def get_series(series: DataFrame, code: str) -> DataFrame:
    return series.where(F.col("seriescode") == F.lit(code))


def country_observations(indicators: DataFrame, code: str) -> DataFrame:
    """Every raw observation row of one country: repeats, NULL and NaN included."""
    return indicators.where(F.col("countrycode") == F.lit(code))


def country_year_snapshot(indicators: DataFrame, code: str, year: int) -> DataFrame:
    return (country_observations(indicators, code).where(F.col("year") == F.lit(year))
            .select("countryname", "indicatorname", "indicatorcode", "value", "year"))


def get_correlations(correlations: DataFrame, case: str, country: str | None = None,
                     cases=CORRELATION_CASES) -> DataFrame:
    """Stored correlations of a named case (``case1``..); an unknown name raises ValueError."""
    target = case_by_name(case, cases).target
    rows = correlations.where(F.col("targetcode") == F.lit(target))
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    return rows


def get_predictions(predictions: DataFrame, year, country: str | None = None) -> DataFrame:
    """Stored predictions of one year within the accepted bounds; anything else raises ValueError."""
    low, high = PREDICTION_YEAR_BOUNDS
    text = str(year)
    y = int(text) if re.fullmatch(r"-?[0-9]+", text) else None
    if y is None or not low <= y <= high:
        raise ValueError(f"year must be an integer from {low} to {high}, not {year!r}")
    rows = predictions.where(F.col("year") == F.lit(y))
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    return rows


def _series_names(series: DataFrame) -> DataFrame:
    names = series.select(F.col("seriescode").alias("_code"), F.col("indicatorname").alias("_name"))
    return names.dropDuplicates(["_code"])


def correlation_report(correlations: DataFrame, series: DataFrame) -> DataFrame:
    """Stored correlations with the predictor code dotted again and its name attached."""
    rows = correlations.withColumn("_dotted", dotted("indicatorcode"))
    joined = rows.join(_series_names(series), F.col("_dotted") == F.col("_code"), "left")
    return joined.select("country", F.col("_dotted").alias("indicatorcode"),
                         F.col("_name").alias("indicatorname"), "targetcode", "correlationvalue")


def prediction_report(predictions: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    """Stored predictions with the country's short name and the label's name attached."""
    names = (country.select(F.col("countrycode").alias("_cc"),
                                             F.col("shortname").alias("_short"))
                              .dropDuplicates(["_cc"]))
    rows = predictions.withColumn("_dotted", dotted("indicator"))
    joined = (rows.join(names, F.col("country") == F.col("_cc"), "left")
              .join(_series_names(series), F.col("_dotted") == F.col("_code"), "left"))
    return joined.select("country", F.col("_short").alias("shortname"),
                         F.col("_dotted").alias("indicator"), F.col("_name").alias("indicatorname"),
                         "year", "prediction")


def convert_codes(correlations: DataFrame, predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Each distinct stored dashed code, its dotted form and whether the catalog knows it."""
    codes = (correlations.select(F.col("indicatorcode").alias("dashed"))
             .unionByName(predictions.select(F.col("indicator").alias("dashed")))
             .where(F.col("dashed").isNotNull()).distinct()
             .withColumn("dotted", dotted("dashed")))
    known = series.select(F.col("seriescode").alias("_code")).distinct()
    joined = codes.join(known, F.col("dotted") == F.col("_code"), "left")
    return joined.select("dashed", "dotted", F.col("_code").isNotNull().alias("in_series"))


def value_conflicts(rows: DataFrame, key: list[str], value: str, prefix: str = "value",
                    with_nan: bool = False) -> DataFrame:
    """Keys stored more than once: row count, distinct valid values and their range."""
    v = F.col(value)
    valid = is_value(v)
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.when(valid, v)).alias("n_values"),
            F.min(F.when(valid, v)).alias(f"min_{prefix}"),
            F.max(F.when(valid, v)).alias(f"max_{prefix}")]
    if with_nan:
        aggs.append(F.count(F.when(F.isnan(v), F.lit(1))).alias("n_nan"))
    return rows.groupBy(*key).agg(*aggs).where(F.col("n_rows") > 1)


def correlation_conflicts(correlations: DataFrame) -> DataFrame:
    return value_conflicts(correlations, ["country", "indicatorcode", "targetcode"],
                           "correlationvalue", "value", with_nan=True)


def prediction_conflicts(predictions: DataFrame) -> DataFrame:
    return value_conflicts(predictions, ["country", "indicator", "year"], "prediction",
                           "prediction")


def correlation_json_rows(correlations: DataFrame) -> DataFrame:
    """Stored rows with the correlation value as text, as the lookup service returns them."""
    return correlations.select("country", "indicatorcode", "targetcode",
                               shortest_decimal(F.col("correlationvalue")).alias("correlationvalue"))
