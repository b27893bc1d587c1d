"""Seeded samples of labelled rows, bounded per class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, class_col: str, key_col: str, per_class: int,
                   seed: int = 11) -> DataFrame:
    """Rows of ``rows``, about ``per_class`` of each class at most and all of smaller classes.

    A row stays if the hash of its key falls below its class's share, so no rows are sorted or
    gathered and reruns agree. Rows with a NULL class are left out. ``sample_weight`` is the number
    of rows that each one stands for.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    shares = rows.groupBy(F.col(class_col).alias("_class")).agg(
        (F.lit(float(per_class)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (rows.join(F.broadcast(shares), F.col(class_col) == F.col("_class"))
            .where(place < F.col("_share"))
            .withColumn("sample_weight", F.greatest(F.lit(1.0), 1 / F.col("_share"))).drop("_class", "_share"))
