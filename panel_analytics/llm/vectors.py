"""Searches of a query set against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024


def is_usable(vector: Column, allow_zero: bool = True) -> Column:
    """True for vectors without NULL, NaN or infinite components (and, if asked, not all zero)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vector.isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(good if allow_zero else good & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_blocks(entries: DataFrame, visits: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  k: int, score_type: str, best_first: Column) -> DataFrame:
    """Run ``search`` on every block with the queries that visit it; keep each query's k best.

    ``entries`` has a ``block`` of bounded size, ``visits`` a row for every query and ``block`` it is sent to; both
    have an ``id``. A block goes only where queries ask for it, once for every ``QUERY_ROWS`` of them. A
    search returns at most k rows (query_id, vec_id, score) per query, so what is merged grows with the visits.
    """
    groups = visits.groupBy("block").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("groups"))
    asked = visits.join(groups, "block").withColumn("query_group", F.pmod(F.xxhash64("id"), "groups")).drop("groups")
    copies = entries.join(groups, "block").withColumn(
        "query_group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1))).drop("groups")
    keys = ["block", "query_group"]
    found = copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, f"query_id bigint, vec_id bigint, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best_first, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
