"""Coverage, quality and distribution reports over the panel.

All are grouped aggregations or windows over clean_panel (one value per
country, indicator and year) or over the raw table. Windows are partitioned
by (country, indicator), so a window holds at most one series' years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.panel import COUNTRY_HEADER, KEY, SERIES_HEADER, by_series, country_keys, is_value
from ..session import shared_dir

SERIES_KEY = ["countrycode", "indicatorcode"]

# Rank error allowed to approximate percentiles: 1 / accuracy of the group size,
# ten times tighter than the 1% the reports promise.
PERCENTILE_ACCURACY = 1_000


def _coverage(panel: DataFrame, by: str, other: str, n_name: str) -> DataFrame:
    """Two-level aggregation: per (by, other) first, then per ``by``.

    Counting the distinct ``other`` this way needs no row expansion, and the
    first level runs on the (country, indicator) partitioning of the panel.
    """
    per_series = panel.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("lo"), F.max("year").alias("hi"))
    return per_series.groupBy(by).agg(
        F.count(F.lit(1)).alias(n_name), F.sum("n").alias("n_obs"),
        F.min("lo").alias("first_year"), F.max("hi").alias("last_year"))


def series_coverage(panel: DataFrame) -> DataFrame:
    return _coverage(panel, "indicatorcode", "countrycode", "n_countries")


def country_coverage(panel: DataFrame) -> DataFrame:
    return _coverage(panel, "countrycode", "indicatorcode", "n_series")


def latest_values(panel: DataFrame) -> DataFrame:
    """Per series, the last observed year and its value (years are unique per series)."""
    return panel.groupBy(*SERIES_KEY).agg(
        F.max("year").alias("latest_year"), F.max_by("value", "year").alias("value"))


def yoy_growth(panel: DataFrame) -> DataFrame:
    """value / previous year's value - 1 where the previous year is observed and not 0."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag("value").over(w)
    rows = panel.select(*SERIES_KEY, "year", "value", prev_year.alias("py"), prev.alias("pv"))
    return (rows.where((F.col("py") == F.col("year") - 1) & (F.col("pv") != 0))
            .select(*SERIES_KEY, "year", (F.col("value") / F.col("pv") - 1).alias("growth")))


def rolling_mean(panel: DataFrame, span: int = 5) -> DataFrame:
    """Trailing mean over the observed years from year - span + 1 to year (gaps skipped)."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(-(span - 1), 0)
    return panel.select(*SERIES_KEY, "year", F.count("value").over(w).alias(f"n{span}"),
                        F.avg("value").over(w).alias(f"mean{span}"))


def trend_slopes(panel: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line value = intercept + slope * year per series with enough years."""
    year = F.col("year").cast("double")
    stats = panel.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_years"), F.covar_pop(year, "value").alias("c"),
        F.var_pop(year).alias("v"), F.avg(year).alias("my"), F.avg("value").alias("mv"))
    slope = F.col("c") / F.col("v")
    return (stats.where(F.col("n_years") >= min_years)
            .select(*SERIES_KEY, "n_years", slope.alias("slope"),
                    (F.col("mv") - slope * F.col("my")).alias("intercept")))


def region_year_means(panel: DataFrame, regions: DataFrame) -> DataFrame:
    joined = panel.join(regions, "countrycode")
    return joined.groupBy("region", "indicatorcode", "year").agg(
        F.count(F.lit(1)).alias("n_countries"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def indicator_year_stats(panel: DataFrame) -> DataFrame:
    return panel.groupBy("indicatorcode", "year").agg(
        F.count(F.lit(1)).alias("n_countries"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def top_countries(panel: DataFrame, k: int = 3) -> DataFrame:
    """The k highest values per (indicator, year), ties by country code.

    A row-number filter lets Spark keep only the top k per group in each task
    before the shuffle.
    """
    w = Window.partitionBy("indicatorcode", "year").orderBy(F.col("value").desc(),
                                                            F.col("countrycode").asc())
    ranked = panel.select("indicatorcode", "year", "countrycode", "value",
                          F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "indicatorcode", "year", F.col("rank").cast("int").alias("rank"), "countrycode", "value")


def approx_countries_per_series(panel: DataFrame) -> DataFrame:
    """Countries reporting each indicator, within the promised error (here exact).

    Spark's HyperLogLog++ keeps dense registers, so two of a handful of
    countries can share one and a count of 19 comes out as 18 -- beyond a 5%
    bound. The distinct (indicator, country) pairs are bounded by the country
    dimension per indicator, so counting them in two pre-aggregated levels
    costs one shuffle of those pairs and has no error.
    """
    pairs = panel.groupBy("indicatorcode", "countrycode").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("indicatorcode").agg(
        F.count(F.lit(1)).cast("double").alias("n_countries_est"))


def approx_median_by_indicator_year(panel: DataFrame) -> DataFrame:
    return panel.groupBy("indicatorcode", "year").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.percentile_approx("value", 0.5, PERCENTILE_ACCURACY).alias("median_value"))


def approx_value_quantiles(panel: DataFrame) -> DataFrame:
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    stats = panel.groupBy("indicatorcode").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q"))
    return stats.select("indicatorcode", "n_obs", F.col("q")[0].alias("p10"),
                        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def hot_country_share(indicators: DataFrame) -> DataFrame:
    """Rows per country code as stored (NULL included) and their share of the table.

    Counts are pre-aggregated in every task, so a dominant code never meets a
    single task with its raw rows.
    """
    counts = indicators.groupBy("countrycode").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.select("countrycode", "n_rows", (F.col("n_rows") / total).alias("share"))


def missing_value_report(indicators: DataFrame, country: DataFrame) -> DataFrame:
    keys = (country_keys(country).select(F.col("countrycode").alias("_ck"))
                             .distinct())
    rows = indicators.join(keys, F.col("countrycode") == F.col("_ck"), "left")
    v = F.col("value")
    one = F.lit(1)
    return rows.groupBy("indicatorcode").agg(
        F.count(one).alias("n_rows"), F.count(F.when(v.isNull(), one)).alias("n_null"),
        F.count(F.when(F.isnan(v), one)).alias("n_nan"),
        F.count(F.when(v == 0, one)).alias("n_zero"),
        F.count(F.when(F.col("year").isNull(), one)).alias("n_null_year"),
        F.count(F.when(F.col("_ck").isNull(), one)).alias("n_unknown_country"))


def repeated_keys(indicators: DataFrame) -> DataFrame:
    """Keys held by more than one raw row; NULL parts are equal."""
    return (by_series(indicators.select(*KEY)).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*KEY))


def duplicate_key_report(indicators: DataFrame) -> DataFrame:
    """Keys held by more than one raw row (NULL parts equal): exact repeats and value spread."""
    # Narrow to repeated keys first: only the three key columns are shuffled for
    # the full table; whole rows are shuffled for the few repeated keys only.
    # The repeated keys are checkpointed to the shared folder, then broadcast when
    # they fit, so the second pass filters the table where it lies.
    shared_dir(indicators.sparkSession)
    repeated = repeated_keys(indicators).select(*[F.col(k).alias(f"_{k}") for k in KEY]).checkpoint(eager=True)
    cond = [indicators[k].eqNullSafe(F.col(f"_{k}")) for k in KEY]
    candidates = indicators.join(repeated, cond, "left_semi")
    whole = candidates.groupBy(*indicators.columns).agg(F.count(F.lit(1)).alias("_copies"))
    v = F.col("value")
    valid = is_value(v)
    return whole.groupBy(*KEY).agg(
        F.sum("_copies").alias("n_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_exact"),
        F.count_distinct(F.when(valid, v)).alias("n_values"),
        F.min(F.when(valid, v)).alias("min_value"),
        F.max(F.when(valid, v)).alias("max_value")).where(F.col("n_rows") > 1)


def orphan_codes(indicators: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    """Country and indicator codes of the raw table that the dimensions lack, with row counts."""
    ckeys = (country.where(F.col("countrycode") != F.lit(COUNTRY_HEADER))
                              .select(F.col("countrycode").alias("code")).distinct())
    skeys = (series.where(F.col("seriescode") != F.lit(SERIES_HEADER))
                              .select(F.col("seriescode").alias("code")).distinct())
    # One pass over the table: rows per (country, indicator) pair, checkpointed to the
    # shared folder, from which both reports are rolled up.
    shared_dir(indicators.sparkSession)
    pairs = (indicators.groupBy("countrycode", "indicatorcode").agg(F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))
    by_country = pairs.groupBy(F.col("countrycode").alias("code")).agg(
        F.sum("n").alias("n_rows"))
    by_series = pairs.groupBy(F.col("indicatorcode").alias("code")).agg(
        F.sum("n").alias("n_rows"))
    return (by_country.join(ckeys, "code", "left_anti").select(F.lit("country").alias("kind"), "*")
            .unionByName(by_series.join(skeys, "code", "left_anti")
                         .select(F.lit("series").alias("kind"), "*")))
