"""Typed readers for the panel's tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of part files).
Every read declares its schema, so a file never decides the types and a
missing column reads as NULL instead of failing late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import fresh_path
from .sinks import is_writable
from .stored import read_stored, stored_batches, write_table

# Folders beside the tables for rows that jobs add later; readers take both.
ADDED = {"indicators": "ingested_posts", "correlation_result": "added_correlations",
         "regression_result": "added_predictions"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def added_path(base: str, name: str) -> str:
    """Where rows added to table ``name`` at ``base`` are stored."""
    return f"{base.rstrip('/')}/{ADDED[name]}"


def posts_path(base: str) -> str:
    """Where posts taken in for the tables at ``base`` are stored."""
    return added_path(base, "indicators")


def read_posts(spark: SparkSession, store: str) -> DataFrame:
    """The outcomes in an ingest store; no rows before its first committed write."""
    return read_stored(spark, store, schemas.POST_STORE)


def added_posts(spark: SparkSession, store: str) -> DataFrame:
    """The outcomes in an ingest store that belong to the observation table: accepted and repaired posts."""
    return read_posts(spark, store).where("outcome in ('accepted', 'repaired')")


def _loaded(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_observations(spark: SparkSession, base: str, outcomes: tuple[str, ...]) -> DataFrame:
    """The observation table as loaded, and the posts taken in for it with one of ``outcomes``.

    Jobs that add the log's posts themselves leave out the accepted ones, so none counts twice.
    """
    table = _loaded(spark, base, "indicators")
    if outcomes and stored_batches(spark, posts_path(base)):
        posts = read_posts(spark, posts_path(base)).where(F.col("outcome").isin(*outcomes))
        table = table.unionByName(posts.select(*table.columns))
    return table


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the panel tables (see ``schemas.TABLES``) from ``base``.

    The observation table includes the accepted and repaired posts that were taken in for it, and the
    result tables the rows that studies added.
    """
    if name == "indicators":
        return read_observations(spark, base, ("accepted", "repaired"))
    table = _loaded(spark, base, name)
    if name in ADDED and stored_batches(spark, added_path(base, name)):
        table = table.unionByName(read_stored(spark, added_path(base, name), schemas.TABLES[name]))
    return table


def append_results(rows: DataFrame, base: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Add ``rows`` to result table ``name``, in full or not at all, and return the table afterwards.

    Later reads of the table include them. Only with ``out_dir``, or where the tables' folder can't be
    written to, is the table copied elsewhere and the copy added to.
    """
    spark = rows.sparkSession
    if out_dir is None and is_writable(spark, base):
        write_table(rows, added_path(base, name))
        return read_table(spark, base, name)
    target = out_dir or fresh_path(spark, name)
    if not stored_batches(spark, target):
        write_table(read_table(spark, base, name), target)
    write_table(rows, target)
    return read_stored(spark, target)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel, split on a numeric column such as ``year``.

    Filters and projections applied to the result are pushed into the query
    the database runs.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties)


def read_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported matrix CSV back with its header and inferred column types.

    Inference is for these exports only: their columns depend on which
    indicators a country reports, so no schema can be declared up front.
    """
    return spark.read.csv(path, header=True, inferSchema=True)
