"""Jobs that complete, forecast, search and check whole series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import dashed
from ..functions.stats import pearson_from_moments, spread
from ..operators import ingest
from ..operators.panel import KEY, clean_panel, country_keys, is_value, region_countries, series_keys
from ..presets import CORRELATION_CASES
from ..session import fresh_path
from ..sources.sinks import is_writable
from ..sources.stored import write_table
from ..sources.tables import added_path, added_posts, posts_path, read_observations, read_table
from .correlation_jobs import correlation_study_rows
from .ingest_jobs import ingest_posts, take_in_posts, unseen_posts
from .regression_jobs import regression_study_rows

SERIES = ["countrycode", "indicatorcode"]
# Forecasts: the latest years held out to choose a method, the fewest years needed, the years ahead.
HELD_OUT, LEAST_YEARS, AHEAD = 3, 6, 5
# A trend must beat the last value by more than rounding.
BETTER = 0.999999


def _panel(spark: SparkSession, base: str) -> DataFrame:
    return clean_panel(read_table(spark, base, "indicators"), read_table(spark, base, "country"))


def fill_missing_years(spark: SparkSession, base: str) -> DataFrame:
    """Every series without gaps: missing years lie on the line between their neighbours."""
    following = Window.partitionBy(*SERIES).orderBy("year")
    steps = _panel(spark, base).select(
        *KEY, "value", F.lead("year").over(following).alias("next_year"),
        F.lead("value").over(following).alias("next_value"))
    years = F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year")))
    rows = steps.withColumn("at", F.explode(years))
    share = (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    missing = F.col("at") > F.col("year")
    value = F.when(missing, F.col("value") + share * (F.col("next_value") - F.col("value"))).otherwise(F.col("value"))
    return rows.select(*SERIES, F.col("at").alias("year"), value.alias("value"), missing.alias("estimated"))


def find_predictors(spark: SparkSession, base: str, per_target: int = 6, min_years: int = 5) -> DataFrame:
    """Per study target, the indicators that follow it most closely across countries."""
    country = read_table(spark, base, "country")
    panel = clean_panel(read_table(spark, base, "indicators"), country,
                        countries=region_countries(country, any_region=True))
    targets = (panel.where(F.col("indicatorcode").isin([case.target for case in CORRELATION_CASES]))
               .select("countrycode", "year", F.col("indicatorcode").alias("targetcode"), F.col("value").alias("y")))
    pairs = panel.join(targets, ["countrycode", "year"]).where("indicatorcode <> targetcode")
    by_country = pairs.groupBy("targetcode", "indicatorcode", "countrycode").agg(
        F.count("*").alias("n"), F.covar_pop("value", "y").alias("cov"),
        spread(F.col("value")).alias("vx"), spread(F.col("y")).alias("vy"))
    r = pearson_from_moments(F.col("n"), F.col("cov"), F.col("vx"), F.col("vy"))
    scores = (by_country.where(F.col("n") >= min_years).withColumn("r", r).where("r is not null")
              .groupBy("targetcode", "indicatorcode").agg(
                  F.count("*").alias("n_countries"), F.avg(F.col("r") * F.col("r")).alias("score"), F.avg("r").alias("mean_r")))
    observing = targets.groupBy("targetcode").agg(F.count_distinct("countrycode").alias("observing"))
    place = Window.partitionBy("targetcode").orderBy(F.round("score", 9).desc(), "indicatorcode")
    return (scores.join(observing, "targetcode").where(2 * F.col("n_countries") >= F.col("observing"))
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= per_target)
            .select("targetcode", "rank", "indicatorcode", "n_countries", "score", "mean_r"))


def forecast_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Five years ahead by the last value or the linear trend, whichever did better on held-out years."""
    latest = Window.partitionBy(*SERIES).orderBy(F.desc("year"))
    x, value = F.col("year") - 2000, F.col("value")
    ranked = _panel(spark, base).withColumn("back", F.row_number().over(latest))
    train = F.col("back") > HELD_OUT

    def line(rows: Column | None) -> tuple[Column, Column]:
        """Slope and intercept over the rows of a condition, or over all."""
        a, b = (x, value) if rows is None else (F.when(rows, x), F.when(rows, value))
        slope = F.covar_pop(a, b) / F.var_pop(a)
        return slope, F.avg(b) - slope * F.avg(a)

    (slope, start), (train_slope, train_start) = line(None), line(train)
    fitted = ranked.groupBy(*SERIES).agg(
        F.count("*").alias("n"), F.max("year").alias("last_year"), F.max_by("value", "year").alias("last"),
        F.max_by(F.when(train, value), F.when(train, F.col("year"))).alias("train_last"),
        F.collect_list(F.when(~train, F.struct(x.alias("x"), "value"))).alias("held"),
        F.when(F.count("*") >= LEAST_YEARS, F.struct(
            slope.alias("slope"), start.alias("start"), train_slope.alias("train_slope"),
            train_start.alias("train_start"))).alias("fit")).where(F.col("n") >= LEAST_YEARS)

    def error(guess) -> Column:
        return F.aggregate("held", F.lit(0.0), lambda total, row: total + F.abs(row["value"] - guess(row["x"]))) / HELD_OUT

    tested = fitted.withColumns({
        "last_error": error(lambda at: F.col("train_last")),
        "trend_error": error(lambda at: F.col("fit.train_start") + F.col("fit.train_slope") * at)})
    trend = F.col("trend_error") < BETTER * F.col("last_error")
    ahead = tested.withColumn("year", F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + AHEAD)))
    return ahead.select(
        *SERIES, "year", F.when(trend, "trend").otherwise("last").alias("method"),
        F.when(trend, F.col("trend_error")).otherwise(F.col("last_error")).alias("test_error"),
        F.when(trend, F.col("fit.start") + F.col("fit.slope") * x).otherwise(F.col("last")).alias("forecast"))


def series_unit_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Series with stored or posted values outside the range that their unit allows."""
    named = F.regexp_extract("indicatorname", r"(?s)\((.*)\)", 1)
    unit = F.when(F.trim("unitofmeasure") != "", F.col("unitofmeasure")).otherwise(named)
    limits = (read_table(spark, base, "series")
              .select("seriescode", F.lower(F.trim(F.replace(unit, F.lit("％"), F.lit("%")))).alias("unit"))
              .where((F.col("unit") == "%") | F.col("unit").startswith("% of") | (F.col("unit") == "number")))
    posts = ingest.posted_outcomes(read_table(spark, base, "posted_observations"))
    values = (read_observations(spark, base, ("repaired",)).where(is_value(F.col("value")))
              .select("indicatorcode", "value", F.lit(0).alias("posted"))
              .unionAll(posts.where("reason is null and value is not null")
                        .select("indicatorcode", "value", F.lit(1).alias("posted"))))
    outside = F.when(F.col("unit") == "number", F.col("value") < 0).otherwise(F.col("value") > 100)
    return (values.join(limits, F.col("indicatorcode") == F.col("seriescode")).where(outside)
            .groupBy("seriescode", "unit").agg(
                F.count_if(F.col("posted") == 0).alias("n_stored"), F.count_if(F.col("posted") == 1).alias("n_posted"),
                F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def refresh_studies(observed: DataFrame, country: DataFrame, correlations: str, predictions: str) -> DataFrame:
    """Run both studies and append the results. Each table is written by one committed job."""
    correlated, predicted = correlation_study_rows(observed, country), regression_study_rows(observed, country)
    write_table(correlated, correlations)
    write_table(predicted, predictions)
    none = F.lit(None)
    return correlated.select(
        F.lit("correlation").alias("study"), "country", "indicatorcode", "targetcode", none.cast("int").alias("year"),
        F.col("correlationvalue").alias("value")).unionAll(predicted.select(
            F.lit("regression"), "country", dashed("indicator"), none.cast("string"), "year", "prediction"))


def refresh_studies_from_posts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Take in new posts, run both studies over all observations and add their rows to the result tables.

    Later reads of the observation table include the posts, and lookups of results the studies' rows. Only
    where the tables' folder can't be written to are new posts and results kept under ``work``.
    """
    if is_writable(spark, base):
        take_in_posts(spark, base)
        observed = read_table(spark, base, "indicators")
        results = added_path(base, "correlation_result"), added_path(base, "regression_result")
    else:
        work = work or fresh_path(spark, "studies")
        results = f"{work}/correlation_result", f"{work}/regression_result"
        taken, store = posts_path(base), f"{work}/posts"
        ingest_posts(unseen_posts(read_table(spark, base, "posted_observations"), taken), store)
        indicators = read_table(spark, base, "indicators")
        observed = indicators.unionByName(unseen_posts(added_posts(spark, store), taken).select(*indicators.columns))
    return refresh_studies(observed, read_table(spark, base, "country"), *results)


def repaired_posts(posted: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    """Posts that no study sees, with the country and series they most likely meant.

    A post is lost if a name or code is missing or malformed, or if its codes are no keys. A code counts when it
    is a key without outer spaces and in capitals; a country is also found by its unique short name.
    """
    keys = country_keys(country).select("countrycode", F.lower(F.trim("shortname")).alias("name"))
    codes, series_codes = keys.select("countrycode").distinct(), series_keys(series).select("seriescode").distinct()
    names = (keys.where("name <> ''").groupBy("name").agg(F.min("countrycode").alias("by_name"), F.count("*").alias("n"))
             .where("n = 1").drop("n"))
    given = ingest.posted_fields(posted).where(
        "reason is null or reason in ('empty_field', 'bad_country', 'bad_indicator')")
    tidy = given.withColumns({
        "tidy_country": F.upper(F.trim("countrycode")),
        "tidy_series": F.translate(F.upper(F.trim("indicatorcode")), "-", "."), "name": F.lower(F.trim("countryname"))})
    found = (tidy.join(codes.withColumnRenamed("countrycode", "by_code"), F.col("tidy_country") == F.col("by_code"), "left")
             .join(names, "name", "left")
             .join(series_codes.withColumnRenamed("seriescode", "by_series"), F.col("tidy_series") == F.col("by_series"), "left"))
    known = F.col("countrycode").eqNullSafe(F.col("by_code")) & F.col("indicatorcode").eqNullSafe(F.col("by_series"))
    fields = [F.coalesce("by_code", "by_name").alias("countrycode"), F.col("by_series").alias("indicatorcode"), "year", "value"]
    lost = found.where(F.col("reason").isNotNull() | ~known | F.col("by_code").isNull() | F.col("by_series").isNull())
    repaired = lost.select("post_id", *fields)
    whole = F.expr("countrycode is not null and indicatorcode is not null and year is not null and value is not null")
    return repaired.withColumn("repaired", whole)


def repair_lost_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every lost post with its repaired codes, and whether it can be added to the observations."""
    return repaired_posts(*[read_table(spark, base, name) for name in ("posted_observations", "country", "series")])


def append_repaired_posts(spark: SparkSession, base: str) -> DataFrame:
    """Add repaired posts to the observation table with their catalog names, each post_id once.

    Returns the added rows. Whether the posts were taken in before makes no difference.
    """
    country, series, store = read_table(spark, base, "country"), read_table(spark, base, "series"), posts_path(base)
    names = country_keys(country).groupBy("countrycode").agg(F.min("shortname").alias("countryname"))
    titles = (series_keys(series).groupBy(F.col("seriescode").alias("indicatorcode"))
              .agg(F.min("indicatorname").alias("indicatorname")))
    fixed = repair_lost_posts(spark, base).where("repaired").join(names, "countrycode").join(titles, "indicatorcode")
    fresh = unseen_posts(fixed, store, repaired=True).select(*ingest.OUTCOME_COLUMNS[:-1])
    write_table(fresh.withColumns({
        "reason": F.lit(None).cast("string"), "received_at": F.lit(None).cast("timestamp"),
        "outcome": F.lit("repaired")}), store, partition_by=["outcome"])
    return fresh
