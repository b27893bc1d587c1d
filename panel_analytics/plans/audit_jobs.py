"""Audits of the stored result tables against the current panel.

Earlier runs appended their results without clearing, and the panel has
changed since. These jobs show how far stored results are from what the
studies give today and from what was actually observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import dotted
from ..operators import ingest
from ..operators.panel import clean_values, is_value
from ..plans.correlation_jobs import correlation_study_rows
from ..session import shared_dir
from ..sources.tables import read_table

CORRELATION_KEY = ["country", "indicatorcode", "targetcode"]


def correlation_drift(stored: DataFrame, study: DataFrame) -> DataFrame:
    """Per key stored or recomputed: the stored values' range beside today's value.

    ``max_abs_diff`` is the largest distance between today's value and a valid
    stored value; NULL when either side has no valid value.
    """
    v = F.col("correlationvalue")
    kept = stored.groupBy(*CORRELATION_KEY).agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.min(F.when(is_value(v), v)).alias("stored_min"),
        F.max(F.when(is_value(v), v)).alias("stored_max"))
    fresh = study.select(*CORRELATION_KEY, F.col("correlationvalue").alias("recomputed"),
                         F.lit(True).alias("_fresh"))
    joined = kept.join(fresh, CORRELATION_KEY, "full_outer")
    r = F.col("recomputed")
    diff = F.greatest(F.abs(F.col("stored_max") - r), F.abs(F.col("stored_min") - r))
    return joined.select(
        *CORRELATION_KEY, F.coalesce(F.col("n_stored"), F.lit(0)).alias("n_stored"),
        "stored_min", "stored_max", "recomputed",
        F.coalesce(F.col("_fresh"), F.lit(False)).alias("in_study"),
        diff.alias("max_abs_diff"))


def stored_correlation_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored correlations against a fresh run of the study on today's panel."""
    study = correlation_study_rows(read_table(spark, base, "indicators"),
                                   read_table(spark, base, "country"))
    return correlation_drift(read_table(spark, base, "correlation_result"), study)


def prediction_error(stored: DataFrame, indicators: DataFrame, country: DataFrame) -> DataFrame:
    """Per stored indicator and year: stored rows, those with an observation, and their error."""
    rows = stored.withColumn("_code", dotted("indicator"))
    # The codes stored predictions are about: a handful, so the literal filter
    # reaches the scan of the panel.
    codes = rows.select("_code").distinct()
    observed = (clean_values(indicators, country)
                .join(codes, F.col("indicatorcode") == F.col("_code"), "left_semi")
                .select(F.col("countrycode").alias("country"), F.col("indicatorcode").alias("_code"),
                        "year", F.col("value").alias("observed")))
    joined = rows.join(observed, ["country", "_code", "year"], "left")
    err = F.col("observed") - F.col("prediction")
    has = F.col("observed").isNotNull() & is_value(F.col("prediction"))
    e = F.when(has, err)
    return joined.groupBy("indicator", "year").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count(e).alias("n_observed"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))


def stored_prediction_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of stored predictions against the observed values of the same country and year."""
    return prediction_error(read_table(spark, base, "regression_result"),
                            read_table(spark, base, "indicators"), read_table(spark, base, "country"))


def name_conflicts(indicators: DataFrame, country: DataFrame) -> DataFrame:
    """Country names in observation rows that differ from the country table's short name.

    Counted per (code, name as stored) first -- each task pre-aggregates, so a
    dominant country is a single row before any join -- then compared with the
    dimension. ``kind``: empty, case, space, case_and_space, other.
    """
    names = indicators.groupBy("countrycode", "countryname").agg(F.count(F.lit(1)).alias("n_rows"))
    dim = country.select("countrycode", "shortname").dropDuplicates(["countrycode"])
    joined = names.join(dim, "countrycode")
    name, short = F.col("countryname"), F.col("shortname")
    kind = (F.when(name.isNull() | (name == ""), F.lit("empty"))
            .when(F.lower(name) == F.lower(short), F.lit("case"))
            .when(F.trim(name) == F.trim(short), F.lit("space"))
            .when(F.lower(F.trim(name)) == F.lower(F.trim(short)), F.lit("case_and_space"))
            .otherwise(F.lit("other")))
    return (joined.where(~name.eqNullSafe(short))
            .select("countrycode", "countryname", "shortname", kind.alias("kind"), "n_rows"))


def country_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Observation rows naming their country differently from the country table."""
    return name_conflicts(read_table(spark, base, "indicators"), read_table(spark, base, "country"))


def revision_history(panel: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every accepted post with a value beside the panel value of its key.

    ``posts_for_key`` counts the key's accepted posts and ``is_latest`` marks
    the one a merge keeps (latest received_at, then larger post_id). Both come
    from a per-key aggregation that each task pre-aggregates, joined back on
    the key, so a key flooded with posts never has its posts ordered in one task.
    """
    key = ["countrycode", "indicatorcode", "year"]
    posts = outcomes.where(F.col("reason").isNull() & F.col("value").isNotNull()
                           & F.col("year").isNotNull())
    per_key = posts.groupBy(*key).agg(F.count(F.lit(1)).alias("posts_for_key"),
                                      F.max(F.struct("received_at", "post_id")).alias("_w"))
    values = panel.select(*key, F.col("value").alias("panel_value"))
    joined = posts.join(per_key, key).join(values, key, "left")
    latest = (F.col("_w.received_at") == F.col("received_at")) & (F.col("_w.post_id") == F.col("post_id"))
    return joined.select(*key, "panel_value", F.col("value").alias("posted_value"), "post_id",
                         "received_at", "posts_for_key", latest.alias("is_latest"))


def posted_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Accepted posted values of each key over time, beside the cleaned panel value."""
    posted = read_table(spark, base, "posted_observations")
    shared_dir(spark)
    outcomes = ingest.posted_outcomes(posted, keep=("received_at",)).checkpoint()  # parsed once, read three times
    keys = (outcomes.where(F.col("reason").isNull())
                             .select("countrycode", "indicatorcode", "year").distinct())
    panel = clean_values(read_table(spark, base, "indicators"), read_table(spark, base, "country"))
    # Only keys that posts touch are read from the panel.
    touched = panel.join(keys, ["countrycode", "indicatorcode", "year"], "left_semi")
    return revision_history(touched, outcomes)
