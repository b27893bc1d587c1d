"""Jobs over whole series: breaks, peers, features, completed panels and values that can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import completion, screening, selection, trajectories, trends
from ..operators.panel import KEY, clean_values, region_countries
from ..presets import REGRESSION, UNUSED_CASE1_PREDICTOR, study_codes
from ..session import fresh_path, shared_dir
from ..sources.stored import read_stored, write_table
from ..sources.tables import read_table
from .series_jobs import fill_missing_years


def _panel(spark: SparkSession, base: str, codes: tuple[str, ...] | None = None, regions_only: bool = False) -> DataFrame:
    country = read_table(spark, base, "country")
    countries = region_countries(country, any_region=True) if regions_only else None
    return clean_values(read_table(spark, base, "indicators"), country, codes, countries)


def find_trend_breaks(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each country's indicator kept one trend, with its change per year."""
    return trends.trend_periods(_panel(spark, base))


def select_regression_features(spark: SparkSession, base: str) -> DataFrame:
    """The indicators of the whole catalog that together best predict output per person in unseen regions."""
    regions = region_countries(read_table(spark, base, "country"), any_region=True)
    return selection.select_features(_panel(spark, base, regions_only=True), regions, REGRESSION.label)


def _study_panel(spark: SparkSession, base: str) -> DataFrame:
    """The study indicators' observed values, read once for all their uses."""
    shared_dir(spark)
    return _panel(spark, base, (*study_codes(), UNUSED_CASE1_PREDICTOR), regions_only=True).checkpoint()


def complete_study_panel(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The study indicators of every country and year, with estimates for what is missing.

    Writes the completed panel to ``panel`` under ``out``, where the studies can read it, and the error on
    a hidden tenth of the observed values to ``errors``.
    """
    out = out or fresh_path(spark, "study-panel")
    panel = _study_panel(spark, base)
    write_table(completion.hidden_errors(panel), f"{out}/errors", "overwrite")
    write_table(completion.complete_panel(panel), f"{out}/panel", "overwrite")
    return read_stored(spark, f"{out}/panel")


def study_panel_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per study indicator, the error of estimates where a country reports nothing of it, beside the yearly means'."""
    return completion.hidden_errors(_study_panel(spark, base), whole_series=True)


def similar_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """For each country and indicator, the three countries whose series took the most similar course."""
    regions = region_countries(read_table(spark, base, "country"), any_region=True)
    return trajectories.similar_trajectories(fill_missing_years(spark, base).join(regions, "countrycode", "left_semi"))


def find_suspect_values(spark: SparkSession, base: str) -> DataFrame:
    """Stored values that break with their own series, such as zeros for missing values."""
    return screening.suspect_values(_panel(spark, base))


def write_trusted_panel(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the panel without suspect values as a table that the studies can read."""
    panel = _panel(spark, base)
    write_table(panel.join(screening.suspect_values(panel).select(*KEY), KEY, "left_anti"), out, "overwrite", partition_by=["year"])
    return read_stored(spark, out).select(*KEY, "value")


def reconcile_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """The values of the world, regions and income groups beside what their members' values allow."""
    return screening.reconciled_aggregates(_panel(spark, base), read_table(spark, base, "country"), read_table(spark, base, "series"))
