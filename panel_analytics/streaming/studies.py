"""The correlation study kept current while observations are posted, and how it moved.

The state is a table of cells: sum and count of the values per country, indicator and year, and for
posts the UTC day they were received. Cells merge by addition and hold all that the study needs, so
after the start neither the panel nor an earlier post is read again, however many follow. Each
micro-batch adds the cells of its new posts and recomputes the study for their countries alone.

Every table under the stream's folder is only appended to, with the batch id. A batch repeated after a
stop writes the same rows under the same id again, and readers take them once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import dashed, utc_date
from ..functions.stats import round_half_away
from ..operators import correlation as corr_ops
from ..operators import ingest
from ..operators.panel import clean_observations, is_value, region_countries
from ..presets import CORRELATION_CASES, CORRELATION_REGION, study_codes
from ..session import fresh_path
from ..sources.sinks import is_committed
from ..sources.tables import read_observations, read_table
from .changelog import BATCH, run_to_end
from .sources import stream_table

INITIAL = -1
CELL = ["countrycode", "indicatorcode", "year", "day"]
_CELLS = f"countrycode string, indicatorcode string, year int, day date, total double, n bigint, {BATCH} bigint"


def _cells(observed: DataFrame, day: F.Column, batch_id: int) -> DataFrame:
    return (observed.withColumn("day", day.cast("date")).groupBy(*CELL)
            .agg(F.sum("value").alias("total"), F.count("*").alias("n"))
            .withColumn(BATCH, F.lit(batch_id).cast("bigint")))


def read_cells(spark: SparkSession, work: str) -> DataFrame:
    """All cells of the stream's state; one may appear once for each batch that added to it."""
    return spark.read.schema(_CELLS).parquet(f"{work}/cells").dropDuplicates([*CELL, BATCH])


def study_of_cells(cells: DataFrame) -> DataFrame:
    """The correlation study over the panel that the cells add up to."""
    values = cells.groupBy("countrycode", "indicatorcode", "year").agg((F.sum("total") / F.sum("n")).alias("value"))
    members, k = corr_ops.case_members(cells.sparkSession, CORRELATION_CASES), corr_ops.width(CORRELATION_CASES)
    return corr_ops.study_rows(corr_ops.case_correlations(corr_ops.case_year_matrix(values, members, k), members, k))


def start_study_refresh(spark: SparkSession, base: str, out: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start the stream; its state (cells, posts seen, results, progress) lives in ``out``."""
    countries = region_countries(read_table(spark, base, "country"), CORRELATION_REGION)
    codes = study_codes(CORRELATION_CASES)
    if not is_committed(spark, f"{out}/cells"):
        observed = clean_observations(read_observations(spark, base, ("repaired",)), countries, codes, countries)
        _cells(observed, F.lit(None), INITIAL).write.mode("append").parquet(f"{out}/cells")
    if not is_committed(spark, f"{out}/results"):
        first = read_cells(spark, out).where(F.col(BATCH) == INITIAL)
        study_of_cells(first).withColumn(BATCH, F.lit(INITIAL).cast("bigint")).write.mode("append").parquet(f"{out}/results")

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint")
        posts = (ingest.posted_outcomes(batch, keep=("received_at",))
                 .where(F.col("reason").isNull() & F.col("indicatorcode").isin(*codes))
                 .where(F.col("year").isNotNull() & is_value(F.col("value"))).join(countries, "countrycode", "left_semi"))
        if is_committed(spark, f"{out}/seen"):
            earlier = spark.read.parquet(f"{out}/seen").where(F.col(BATCH) < batch_id)
            posts = posts.join(earlier, "post_id", "left_anti")
        posts = posts.persist()
        added = _cells(posts, utc_date("received_at"), batch_id)
        added.write.mode("append").parquet(f"{out}/cells")
        posts.select("post_id", tag.alias(BATCH)).write.mode("append").parquet(f"{out}/seen")
        touched = posts.select("countrycode").distinct()
        # Results first, then the marker that makes them current: a stop in between leaves the
        # earlier rows current, and the repeated batch writes both again.
        cells = read_cells(spark, out).where(F.col(BATCH) <= batch_id).join(touched, "countrycode", "left_semi")
        study_of_cells(cells).withColumn(BATCH, tag).write.mode("append").parquet(f"{out}/results")
        touched.select(F.col("countrycode").alias("country"), tag.alias(BATCH)).write.mode("append").parquet(f"{out}/touched")
        posts.unpersist()

    source = stream_table(spark, base, "posted_observations", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_study(spark: SparkSession, work: str) -> DataFrame:
    """Current study rows: per country, those of the latest batch that recomputed it."""
    results = spark.read.parquet(f"{work}/results")
    if is_committed(spark, f"{work}/touched"):
        latest = spark.read.parquet(f"{work}/touched").groupBy("country").agg(
            F.max(BATCH).alias("_latest"))
    else:
        latest = spark.createDataFrame([], "country string, _latest bigint")
    joined = results.join(latest, "country", "left")
    current = F.coalesce(F.col("_latest"), F.lit(INITIAL)) == F.col(BATCH)
    return (joined.where(current)
            .dropDuplicates(["country", "indicatorcode", "targetcode", BATCH])
            .select("country", "indicatorcode", "targetcode", "correlationvalue"))


def _study(total: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's correlation with the target (NaN: undefined), and whether the study has a row of it.

    The arrays hold one row per code, the target first, and one column per year.
    """
    observed = n > 0
    years = observed.any(axis=0)
    with np.errstate(all="ignore"):
        x = np.where(observed, total / n, 0.0)[:, years]
        if not observed[0].any():
            return np.full(len(n) - 1, np.nan), np.zeros(len(n) - 1, bool)
        centred = x - x.mean(axis=1, keepdims=True)
        spread = (centred ** 2).sum(axis=1)
        r = np.clip((centred[1:] * centred[0]).sum(axis=1) / np.sqrt(spread[1:] * spread[0]), -1, 1)
    constant = x.min(axis=1) == x.max(axis=1)
    r = np.where(constant[1:] | constant[0], np.nan, np.where(np.isnan(r), 1.0, r))  # endless values: no row, as 1
    return r, observed[1:].any(axis=1) & ~(r > corr_ops.ONE)


def _moves(cells: pd.DataFrame, k: int) -> pd.DataFrame:
    """Every day on which posts moved one country's correlations of one case."""
    years, at = np.unique(cells["year"], return_inverse=True)
    total, n = np.zeros((k, len(years))), np.zeros((k, len(years)))

    def add(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        where = rows["pos"].to_numpy(), at[rows.index]
        np.add.at(total, where, rows["total"])
        np.add.at(n, where, rows["n"])
        return _study(total, n)

    cells = cells.reset_index(drop=True)
    posted = cells["day"].notna()
    r, exists = add(cells[~posted])
    moves = []
    for day, rows in cells[posted].groupby("day"):
        before, existed = r, exists
        r, exists = add(rows)
        for i in np.flatnonzero((exists != existed) | exists & (r != before)):
            moves.append((day, i + 1, *[v if there and not np.isnan(v) else None for v, there in
                                        ((before[i], existed[i]), (r[i], exists[i]))], existed[i], exists[i]))
    one = cells.iloc[0]
    found = pd.DataFrame(moves, columns=["day", "pos", "before", "after", "existed", "exists"])
    return found.assign(case=one["case"], targetcode=one["targetcode"], countrycode=one["countrycode"])


def history_of_cells(cells: DataFrame) -> DataFrame:
    """The days on which a correlation of the study changed, with its value before and after.

    A (case, country) is worked through day by day on its matrix of years and codes. Its cells are at
    most one for each code, year and day, however many posts they sum up.
    """
    members, k = corr_ops.case_members(cells.sparkSession, CORRELATION_CASES), corr_ops.width(CORRELATION_CASES)
    rows = cells.groupBy(*CELL).agg(F.sum("total").alias("total"), F.sum("n").alias("n")).join(F.broadcast(members), "indicatorcode")
    posted = rows.where("day is not null").select("case", "countrycode").distinct()
    moves = (rows.join(posted, ["case", "countrycode"], "left_semi").groupBy(*corr_ops.CASE_KEY).applyInPandas(
        lambda group: _moves(group, k), "day date, pos int, before double, after double, existed boolean, exists boolean, "
        "case string, targetcode string, countrycode string")
        .join(F.broadcast(members.select("case", "pos", "indicatorcode")), ["case", "pos"]))
    change = F.when(~F.col("existed"), "added").when(~F.col("exists"), "removed").otherwise("changed")
    return moves.select(
        "day", F.col("countrycode").alias("country"), dashed("indicatorcode").alias("indicatorcode"), "targetcode",
        round_half_away(F.col("before"), 4).alias("old_value"), round_half_away(F.col("after"), 4).alias("new_value"),
        change.alias("change")).where("change <> 'changed' or not old_value <=> new_value")


def correlation_study_after_posts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The correlation study over the observations plus every accepted post, kept by a stream."""
    work = work or fresh_path(spark, "study-refresh")
    run_to_end(start_study_refresh(spark, base, work))
    return read_study(spark, work)


def correlation_study_history(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Day by day, which correlations of the study the posts received by then had moved, and how far."""
    work = work or fresh_path(spark, "study-refresh")
    run_to_end(start_study_refresh(spark, base, work))
    return history_of_cells(read_cells(spark, work))
