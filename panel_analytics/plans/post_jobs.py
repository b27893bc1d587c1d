"""Jobs that relate posted observations to the panel: names, versions over time and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, names, versions
from ..operators.panel import clean_values, country_keys
from ..session import fresh_path, shared_dir
from ..sources.stored import read_stored, write_table
from ..sources.tables import read_observations, read_table


def match_country_names(spark: SparkSession, base: str) -> DataFrame:
    """The country that each written name most likely means, despite misspellings."""
    stored = read_observations(spark, base, ("repaired",)).select(F.col("countryname").alias("name"))
    posted = ingest.posted_country_names(read_table(spark, base, "posted_observations")).select("name")
    shared_dir(spark)
    # The distinct names are used more than once, the tables behind them read once.
    written = stored.unionAll(posted).groupBy("name").agg(F.count("*").alias("n_rows")).checkpoint()
    return names.match_names(written, read_table(spark, base, "country"))


def mergeable_posts(posted: DataFrame, country: DataFrame) -> DataFrame:
    """Accepted posts of known countries that have a year and a value, once per post_id."""
    accepted = ingest.posted_outcomes(posted, keep=("received_at",)).where(
        "reason is null and year is not null and value is not null")
    return accepted.join(country_keys(country).select("countrycode"), "countrycode", "left_semi")


def panel_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every value the panel has held as a table, with its period of validity, and read it back.

    ``operators.versions.panel_at`` gives the panel of any moment from it. The same posts give the same table.
    """
    country, out = read_table(spark, base, "country"), out or fresh_path(spark, "panel-versions")
    panel = clean_values(read_observations(spark, base, ("repaired",)), country)
    posts = mergeable_posts(read_table(spark, base, "posted_observations"), country)
    write_table(versions.panel_versions(panel, posts), out, "overwrite")
    return read_stored(spark, out).select(*versions.COLUMNS)
