"""CSV exports of the study matrices, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import column_name, to_dashed
from ..plans import correlation_jobs, regression_jobs
from ..presets import CORRELATION_CASES, REGRESSION, study_codes
from ..session import fresh_path, shared_dir
from ..sources.sinks import write_csv
from ..sources import tables


def export_matrix_csv(spark: SparkSession, base: str) -> DataFrame:
    """The correlation case matrices in long form (what the CSV files hold)."""
    return correlation_jobs.case_matrix_long(tables.read_table(spark, base, "indicators"),
                                             tables.read_table(spark, base, "country"))


def write_matrix_exports(spark: SparkSession, base: str, out: str) -> None:
    """Write one CSV per case target and country, and the training and scoring matrices.

    Case matrices go to ``<out>/cases/<target>/countrycode=<code>/`` with a
    header of dashed codes and no key or year column, rows in year order. Each
    country's rows are routed to one task, so each folder holds one file. The
    observation table is read twice in all: the study codes' rows are
    checkpointed once for the three cases, and one checkpointed country-year
    matrix feeds both regression matrices.
    """
    indicators = tables.read_table(spark, base, "indicators")
    country = tables.read_table(spark, base, "country")
    shared_dir(spark)
    study_rows = (indicators.where(F.col("indicatorcode").isin(list(study_codes())))
                  .select("countrycode", "indicatorcode", "year", "value").checkpoint(eager=True))
    for case in CORRELATION_CASES:
        matrix = correlation_jobs.case_matrix_rows(study_rows, country, case)
        cols = [F.col(column_name(c)).alias(to_dashed(c)) for c in case.codes]
        rows = (matrix.repartition("countrycode").sortWithinPartitions("countrycode", "year")
                .select("countrycode", *cols))
        write_csv(rows, f"{out.rstrip('/')}/cases/{case.target}", partition_by=["countrycode"])
    wide = regression_jobs.country_years(indicators, country)
    train, means = regression_jobs.training_from(wide)
    write_csv(train, f"{out}/training")
    write_csv(regression_jobs.scoring_from(wide, means, REGRESSION, REGRESSION.score_region),
              f"{out}/scoring")


def read_matrix_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the regression training matrix as CSV and read it back with inferred types."""
    out = out or fresh_path(spark, "matrix-csv")
    write_csv(regression_jobs.regression_training_matrix(spark, base), out)
    return tables.read_matrix_csv(spark, out)
