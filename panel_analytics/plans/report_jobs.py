"""Panel cleaning, quarantine and report jobs over the tables at ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import panel as panel_ops
from ..operators import reports
from ..presets import REGRESSION
from ..sources.sinks import write_csv
from ..sources.stored import write_table
from ..sources.tables import read_table


def _panel(spark: SparkSession, base: str, regions_only: bool = False) -> DataFrame:
    country = read_table(spark, base, "country")
    countries = panel_ops.region_countries(country, any_region=True) if regions_only else None
    obs = panel_ops.clean_observations(read_table(spark, base, "indicators"), country,
                                       countries=countries)
    return panel_ops.merge_repeats(obs)


def clean_panel(spark: SparkSession, base: str) -> DataFrame:
    """One valid value per country, indicator and year, with repeat count and conflict flag."""
    return panel_ops.clean_panel(read_table(spark, base, "indicators"),
                                 read_table(spark, base, "country"))


def clustered_by_code(panel: DataFrame) -> DataFrame:
    """Lay rows out for code filters: ranges of (year, indicator, country), sorted in each task.

    Range partitioning balances the tasks (no task holds a whole year), and
    each written file then covers a narrow range of indicator codes, so the
    Parquet min/max statistics let an ``indicatorcode IN (...)`` filter skip
    most row groups.
    """
    keys = ["year", "indicatorcode", "countrycode"]
    return panel.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clean_panel(spark: SparkSession, base: str, out: str, mode: str = "overwrite") -> DataFrame:
    """Build clean_panel and store it as Parquet partitioned by year, clustered by code."""
    panel = clean_panel(spark, base)
    write_table(clustered_by_code(panel), out, mode, partition_by=["year"])
    return panel


def quarantine_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows failing a check, with the first failing reason."""
    return panel_ops.quarantined_rows(read_table(spark, base, "indicators"),
                                      read_table(spark, base, "country"),
                                      read_table(spark, base, "series"))


def split_indicators(spark: SparkSession, base: str, out: str, quarantine: str | None = None) -> None:
    """Write clean rows to one table and quarantined rows with their reason to another.

    The tables lie at ``out`` and ``quarantine``, or in two folders of ``out``. Each write is one
    committed job over the raw table. Reading the table twice
    costs less than writing a full intermediate copy of it first.
    """
    clean_out, quarantine_out = (out, quarantine) if quarantine else (f"{out}/clean", f"{out}/quarantine")
    tables = [read_table(spark, base, n) for n in ("indicators", "country", "series")]
    write_table(panel_ops.accepted_rows(*tables), clean_out, "overwrite")
    write_table(panel_ops.quarantined_rows(*tables), quarantine_out, "overwrite")


def order_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of the regression's indicators for known countries, ordered for export."""
    rows = panel_ops.select_indicators(read_table(spark, base, "indicators"),
                                       read_table(spark, base, "country"),
                                       REGRESSION.matrix_codes)
    return panel_ops.order_by_country(rows.select("countrycode", "indicatorcode", "year", "value"))


def export_ordered_extract(spark: SparkSession, base: str, out: str) -> DataFrame:
    rows = order_by_country(spark, base)
    write_csv(rows, out)
    return rows


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Countries, observations and year span of each indicator."""
    return reports.series_coverage(_panel(spark, base))


def country_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Indicators, observations and year span of each country."""
    return reports.country_coverage(_panel(spark, base))


def latest_values(spark: SparkSession, base: str) -> DataFrame:
    """Most recent value of every series."""
    return reports.latest_values(_panel(spark, base))


def yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth over consecutive observed years of every series."""
    return reports.yoy_growth(_panel(spark, base))


def rolling_mean_5y(spark: SparkSession, base: str) -> DataFrame:
    """Five-year trailing mean of every series."""
    return reports.rolling_mean(_panel(spark, base), 5)


def country_trend_slopes(spark: SparkSession, base: str) -> DataFrame:
    """Linear time trend of every series with at least three years."""
    return reports.trend_slopes(_panel(spark, base))


def region_year_means(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted regional means of every indicator and year."""
    country = read_table(spark, base, "country")
    return reports.region_year_means(_panel(spark, base, regions_only=True),
                                     panel_ops.region_countries(country, any_region=True))


def indicator_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """Cross-country statistics of every indicator and year (aggregates excluded)."""
    return reports.indicator_year_stats(_panel(spark, base, regions_only=True))


def top_countries_per_indicator(spark: SparkSession, base: str) -> DataFrame:
    """The three highest countries of every indicator and year."""
    return reports.top_countries(_panel(spark, base, regions_only=True), 3)


def approx_countries_per_series(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of reporting countries per indicator."""
    return reports.approx_countries_per_series(_panel(spark, base))


def approx_median_by_indicator_year(spark: SparkSession, base: str) -> DataFrame:
    """Approximate cross-country median per indicator and year."""
    return reports.approx_median_by_indicator_year(_panel(spark, base, regions_only=True))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of every indicator."""
    return reports.approx_value_quantiles(_panel(spark, base))


def hot_country_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of raw rows held by each country code."""
    return reports.hot_country_share(read_table(spark, base, "indicators"))


def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    """How the raw table marks missing or doubtful values, per indicator."""
    return reports.missing_value_report(read_table(spark, base, "indicators"),
                                        read_table(spark, base, "country"))


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw keys stored more than once and how their values disagree."""
    return reports.duplicate_key_report(read_table(spark, base, "indicators"))


def orphan_codes_report(spark: SparkSession, base: str) -> DataFrame:
    """Observation codes the country dimension or the catalog lacks."""
    return reports.orphan_codes(read_table(spark, base, "indicators"),
                                read_table(spark, base, "country"),
                                read_table(spark, base, "series"))
