"""Catalog lookups, stored-result reports and request-log reports over the tables at ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog, requests
from ..sources.sinks import write_json
from ..sources.tables import read_table


def get_country(spark: SparkSession, base: str, code: str = "WOA") -> DataFrame:
    """One country's profile by exact code."""
    return catalog.get_country(read_table(spark, base, "country"), code)


def list_countries(spark: SparkSession, base: str) -> DataFrame:
    """Every country profile without the loaded header row."""
    return catalog.list_countries(read_table(spark, base, "country"))


def countries_with_currency(spark: SparkSession, base: str) -> DataFrame:
    """Profiles naming a currency unit, with the ten profile columns."""
    return catalog.countries_with_currency(read_table(spark, base, "country"))


def get_series(spark: SparkSession, base: str, code: str = "SP.DYN.LE00.IN") -> DataFrame:
    """One indicator's metadata by exact code."""
    return catalog.get_series(read_table(spark, base, "series"), code)


def country_observations(spark: SparkSession, base: str, code: str = "WOA") -> DataFrame:
    """Every stored observation row of one country."""
    return catalog.country_observations(read_table(spark, base, "indicators"), code)


def country_year_snapshot(spark: SparkSession, base: str, code: str = "WOA",
                          year: int = 2010) -> DataFrame:
    """One country's stored values in one year, with names."""
    return catalog.country_year_snapshot(read_table(spark, base, "indicators"), code, year)


def get_correlations(spark: SparkSession, base: str, case: str = "case1",
                     country: str | None = None) -> DataFrame:
    """Stored correlations of a named case, for one country or all."""
    return catalog.get_correlations(read_table(spark, base, "correlation_result"), case, country)


def get_predictions(spark: SparkSession, base: str, year=2008,
                    country: str | None = None) -> DataFrame:
    """Stored predictions of one year (2004-2014), for one country or all."""
    return catalog.get_predictions(read_table(spark, base, "regression_result"), year, country)


def correlation_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored correlations with dotted predictor codes and indicator names."""
    return catalog.correlation_report(read_table(spark, base, "correlation_result"),
                                      read_table(spark, base, "series"))


def prediction_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored predictions with country short names and label names."""
    return catalog.prediction_report(read_table(spark, base, "regression_result"),
                                     read_table(spark, base, "country"),
                                     read_table(spark, base, "series"))


def convert_codes(spark: SparkSession, base: str) -> DataFrame:
    """Dashed codes of the result tables with their dotted form and catalog membership."""
    return catalog.convert_codes(read_table(spark, base, "correlation_result"),
                                 read_table(spark, base, "regression_result"),
                                 read_table(spark, base, "series"))


def stored_correlation_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Correlation results stored more than once, and how they disagree."""
    return catalog.correlation_conflicts(read_table(spark, base, "correlation_result"))


def stored_prediction_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Predictions stored more than once, and how they disagree."""
    return catalog.prediction_conflicts(read_table(spark, base, "regression_result"))


def export_correlations_json(spark: SparkSession, base: str) -> DataFrame:
    """Stored correlations with the value as text, as the lookup service renders them."""
    return catalog.correlation_json_rows(read_table(spark, base, "correlation_result"))


def write_correlations_json(spark: SparkSession, base: str, out: str) -> DataFrame:
    rows = export_correlations_json(spark, base)
    write_json(rows, out)
    return rows


def validate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each logged lookup's key checked against the services' rules."""
    return requests.validate_keys(read_table(spark, base, "lookup_requests"))


def resolve_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each logged country or series lookup classed found, not found or invalid."""
    return requests.resolve_keys(read_table(spark, base, "lookup_requests"),
                                 read_table(spark, base, "country"),
                                 read_table(spark, base, "series"))


def resolve_case(spark: SparkSession, base: str) -> DataFrame:
    """Each logged correlation request's case name mapped to its target code."""
    return requests.resolve_case(read_table(spark, base, "lookup_requests"))


def _answers(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    t = {n: read_table(spark, base, n) for n in (
        "lookup_requests", "country", "series", "indicators", "correlation_result",
        "regression_result")}
    return requests.answer_requests(t["lookup_requests"], t["country"], t["series"],
                                    t["indicators"], t["correlation_result"],
                                    t["regression_result"], keep)


def answer_lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    """Status and row count of every logged request, answered in bulk."""
    return _answers(spark, base).select("request_id", "route", "status", "n_rows")


def lookup_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily requests and rows returned per route and status."""
    return requests.daily_status(_answers(spark, base, ("requested_at",)))
