"""Regression study jobs: one pooled linear model, scored per region and year.

Training: yearly matrices of label, features and extra codes over all
countries, the yearly fill, stacking over the training years (a repeated year
counts twice), feature NULLs filled with the stacked mean, rows without a label
dropped. Scoring: the same yearly matrices for one region's countries and the
scoring years, NULL features taking the training mean. Nothing is held out:
scored country-years may be training rows too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import column_name, to_dashed
from ..operators import matrix as mx
from ..operators import regression as reg
from ..operators.panel import country_keys, is_value
from ..presets import REGRESSION, RegressionSpec, with_fill
from ..session import shared_dir
from ..sources.stored import write_table
from ..sources.tables import append_results, read_table


# Scoring rows of every region (aggregates excluded), as opposed to one named region
# or all countries (None).
EVERY_REGION = "*"


def feature_columns(spec: RegressionSpec) -> list[str]:
    return [column_name(f) for f in spec.distinct_features]


def country_years(indicators: DataFrame, country: DataFrame,
                  spec: RegressionSpec = REGRESSION) -> DataFrame:
    """One row per (year, country) observing any of the study's codes in a training or
    scoring year: region, year, countrycode and one column per code (mean of repeats).

    Training and scoring matrices are filters of this one frame. It holds one row
    per country-year, so it is small next to the observation table, and it is
    checkpointed to the shared folder: the table is scanned and shuffled once per
    job (otherwise each filtered branch would be pushed down to its own scan),
    and a lost executor never sends the job back to the table.
    """
    years = sorted(set(spec.train_years) | set(spec.score_years))
    regions = country_keys(country).select("countrycode", "region")
    obs = (indicators
           .where(F.col("year").isNotNull() & is_value(F.col("value"))
                  & F.col("indicatorcode").isin(list(spec.matrix_codes))
                  & F.col("year").isin(years))
           .join(regions, "countrycode")
           .select("region", "countrycode", "indicatorcode", "year", "value"))
    shared_dir(indicators.sparkSession)
    return mx.wide_by_year(obs, spec.matrix_codes, ("region",)).checkpoint(eager=True)


def _observing_any(names) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in names])


def yearly_training(wide: DataFrame, spec: RegressionSpec = REGRESSION,
                    group: tuple[str, ...] = ()) -> DataFrame:
    """The filled matrix of each training year (each once), per group if given."""
    rows = wide.where(F.col("year").isin(sorted(set(spec.train_years))))
    if group:
        rows = rows.where(F.col("region").isNotNull())
    names = [column_name(c) for c in spec.matrix_codes]
    return mx.fill_yearly(rows.select(*group, "year", "countrycode", *names),
                          spec.matrix_codes, group, spec.yearly_fill)


def training_from(wide: DataFrame, spec: RegressionSpec = REGRESSION,
                  group: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(training matrix, stacked feature means), per group if given.

    The means are taken over every stacked row before rows without a label are
    removed; scoring fills its remaining gaps with them.
    """
    stacked = mx.stack_years(yearly_training(wide, spec, group), spec.train_years)
    feats = feature_columns(spec)
    means = mx.column_means(stacked, feats, group)
    filled = mx.fill_with_means(stacked, means, feats, group)
    label = column_name(spec.label)
    train = (filled.where(F.col(label).isNotNull())
             .select(*group, "year", "countrycode", label, *feats))
    return train, means


def scoring_from(wide: DataFrame, means: DataFrame, spec: RegressionSpec = REGRESSION,
                 region: str | None = None, group: tuple[str, ...] = (),
                 mean_group: tuple[str, ...] = ()) -> DataFrame:
    """Filled feature rows to score: per (group, year), the countries observing any scoring code.

    ``region`` is one region's name, ``EVERY_REGION`` (aggregates excluded) or
    None for every country. Yearly means are taken over those rows only.
    """
    names = [column_name(c) for c in spec.scoring_codes]
    rows = wide.where(F.col("year").isin(sorted(set(spec.score_years))))
    if region == EVERY_REGION:
        rows = rows.where(F.col("region").isNotNull())
    elif region is not None:
        rows = rows.where(F.col("region") == F.lit(region))
    rows = rows.where(_observing_any(names))
    yearly = mx.fill_yearly(rows.select(*group, "year", "countrycode", *names),
                            spec.scoring_codes, group, spec.yearly_fill)
    feats = feature_columns(spec)
    filled = mx.fill_with_means(yearly, means, feats, mean_group)
    return filled.select(*group, "year", "countrycode", *feats)


def _restricted(wide: DataFrame, countries: DataFrame | None) -> DataFrame:
    if countries is None:
        return wide
    return wide.join(countries.select("countrycode"), "countrycode",
                     "left_semi")


def year_matrix_rows(indicators: DataFrame, country: DataFrame,
                     spec: RegressionSpec = REGRESSION) -> DataFrame:
    """Filled matrix of label, features and extra codes for each training year, each once."""
    return yearly_training(country_years(indicators, country, spec), spec)


def training_rows(indicators: DataFrame, country: DataFrame,
                  spec: RegressionSpec = REGRESSION, countries: DataFrame | None = None,
                  group: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(training matrix, stacked feature means) from the tables, optionally for some countries."""
    return training_from(_restricted(country_years(indicators, country, spec), countries),
                         spec, group)


def scoring_rows(indicators: DataFrame, country: DataFrame, means: DataFrame,
                 spec: RegressionSpec = REGRESSION, countries: DataFrame | None = None,
                 group: tuple[str, ...] = (), mean_group: tuple[str, ...] = ()) -> DataFrame:
    """Filled feature rows to score from the tables, optionally for some countries."""
    wide = _restricted(country_years(indicators, country, spec), countries)
    return scoring_from(wide, means, spec, None, group, mean_group)


def fit_study(train: DataFrame, spec: RegressionSpec = REGRESSION,
              group: tuple[str, ...] = (), require_full_rank: bool = False) -> DataFrame:
    feats = feature_columns(spec)
    return reg.fit_ols(train, column_name(spec.label), feats, group,
                       min_rows=len(feats) + 1 if require_full_rank else 1,
                       require_full_rank=require_full_rank)


def regression_study_rows(indicators: DataFrame, country: DataFrame,
                          spec: RegressionSpec = REGRESSION) -> DataFrame:
    """country, indicator (dashed label), prediction, year for the scoring region."""
    wide = country_years(indicators, country, spec)
    train, means = training_from(wide, spec)
    coefficients = fit_study(train, spec)
    scoring = scoring_from(wide, means, spec, spec.score_region)
    scored = reg.predict(scoring, coefficients, feature_columns(spec))
    return scored.select(F.col("countrycode").alias("country"),
                         F.lit(to_dashed(spec.label)).alias("indicator"),
                         F.col("prediction"), F.col("year").cast("int").alias("year"))


def run_regression_study(indicators: DataFrame, country: DataFrame, result_path: str,
                         mode: str = "append", spec: RegressionSpec = REGRESSION) -> DataFrame:
    """Fit once, score every year once, append to (or replace) ``regression_result``."""
    rows = regression_study_rows(indicators, country, spec)
    write_table(rows, result_path, mode)
    return rows


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "indicators"), read_table(spark, base, "country")


def regression_study(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of output per person for one region's countries, 2004-2011."""
    return regression_study_rows(*_tables(spark, base))


def regression_study_observed_mean(spark: SparkSession, base: str) -> DataFrame:
    """The study with gaps taking the mean of the year's reported values."""
    return regression_study_rows(*_tables(spark, base), spec=with_fill(REGRESSION, "observed"))


def year_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per training year, the filled country-by-indicator matrix."""
    return year_matrix_rows(*_tables(spark, base))


def regression_training_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The stacked, filled rows the model is fitted on."""
    return training_rows(*_tables(spark, base))[0]


def regression_scoring_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The filled feature rows the model scores."""
    wide = country_years(*_tables(spark, base))
    _, means = training_from(wide)
    return scoring_from(wide, means, REGRESSION, REGRESSION.score_region)


def _named_terms(coefficients: DataFrame, spec: RegressionSpec) -> DataFrame:
    """Replace matrix column names in ``term`` by dotted codes."""
    names = {column_name(f): f for f in spec.distinct_features}
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return coefficients.withColumn(
        "term", F.coalesce(F.element_at(mapping, F.col("term")), F.col("term")))


def regression_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """The fitted terms of the study's model: intercept and one per feature."""
    train, _ = training_rows(*_tables(spark, base))
    return _named_terms(fit_study(train), REGRESSION).select("term", "coefficient")


def fit_metrics(train: DataFrame, coefficients: DataFrame, spec: RegressionSpec = REGRESSION,
                group: tuple[str, ...] = ()) -> DataFrame:
    """n_rows, r2, rmse and mae of the fit on its own training rows."""
    fitted = reg.predict(train, coefficients, feature_columns(spec), group, "fitted")
    label = F.col(column_name(spec.label))
    res = label - F.col("fitted")
    agg = [F.count(F.lit(1)).alias("n_rows"),
           F.sum(res * res).alias("ss_res"),
           (F.var_pop(label) * F.count(F.lit(1))).alias("ss_tot"),
           F.avg(F.abs(res)).alias("mae")]
    stats = fitted.groupBy(*group).agg(*agg) if group else fitted.agg(*agg)
    return stats.select(*group, "n_rows",
                        (F.lit(1.0) - F.try_divide(F.col("ss_res"), F.col("ss_tot"))).alias("r2"),
                        F.sqrt(F.col("ss_res") / F.col("n_rows")).alias("rmse"), "mae")


def regression_fit_metrics(spark: SparkSession, base: str) -> DataFrame:
    """In-sample quality of the study's model."""
    train, _ = training_rows(*_tables(spark, base))
    return fit_metrics(train, fit_study(train))


def regression_holdout_evaluation(spark: SparkSession, base: str,
                                  split_year: int = 2004) -> DataFrame:
    """Train on listed years before ``split_year``; error per scoring year on observed labels."""
    spec = RegressionSpec(train_years=tuple(y for y in REGRESSION.train_years if y < split_year))
    wide = country_years(*_tables(spark, base), spec)
    train, means = training_from(wide, spec)
    coefficients = fit_study(train, spec)
    scored = reg.predict(scoring_from(wide, means, spec, None), coefficients,
                         feature_columns(spec))
    # The label's clean value is the wide frame's label column.
    observed = (wide.where(F.col("year").isin(list(spec.score_years))
                           & F.col(column_name(spec.label)).isNotNull())
                .select("countrycode", "year", F.col(column_name(spec.label)).alias("observed")))
    res = (scored.join(observed, ["countrycode", "year"])
           .withColumn("residual", F.col("observed") - F.col("prediction")))
    r = F.col("residual")
    return res.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"), F.avg(r).alias("bias"))


def regression_per_region(spark: SparkSession, base: str) -> DataFrame:
    """The study's model fitted separately within each region."""
    train, _ = training_from(country_years(*_tables(spark, base)), REGRESSION, ("region",))
    coefficients = fit_study(train, REGRESSION, ("region",), require_full_rank=True)
    return _named_terms(coefficients, REGRESSION).select("region", "term", "coefficient", "n_rows")


def regression_scoring_all_regions(spark: SparkSession, base: str) -> DataFrame:
    """The study's model applied to every region's countries, with regional yearly fills."""
    wide = country_years(*_tables(spark, base))
    train, means = training_from(wide)
    coefficients = fit_study(train)
    scoring = scoring_from(wide, means, REGRESSION, EVERY_REGION, ("region",))
    scored = reg.predict(scoring, coefficients, feature_columns(REGRESSION))
    return scored.select("region", F.col("countrycode").alias("country"), "year", "prediction")


def append_prediction_results(spark: SparkSession, base: str,
                              out_dir: str | None = None) -> DataFrame:
    """Add a fresh study run to the stored predictions and return the table afterwards."""
    return append_results(regression_study(spark, base), base, "regression_result", out_dir)
