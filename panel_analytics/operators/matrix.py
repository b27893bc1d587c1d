"""Country-by-indicator matrices per year, with the regression study's gap filling.

For each year (and optional group such as a region) the rows are the
countries observing any of the codes that year. Two yearly fill rules:

* ``"zero_mean"`` -- the study's rule: a code observed by at least one row
  that year has its gaps set to 0, then every 0 (real or filled) takes the
  column mean over all the year's rows, zeros included (10, 0, 0, 30 gives
  10, 10, 10, 30).
* ``"observed"`` -- gaps take the mean of the year's observed values and
  observed values, zeros included, stay.

A code nobody observes that year stays NULL. Yearly statistics are computed
with a grouped aggregation and joined back (one row per group and year), so a
large year is never held by a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import column_name


def wide_by_year(obs: DataFrame, codes: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """One row per (group, year, country) observing any code; a column per code (mean of repeats)."""
    cells = [F.avg(F.when(F.col("indicatorcode") == F.lit(c), F.col("value"))).alias(column_name(c))
             for c in codes]
    return obs.groupBy(*group, "year", "countrycode").agg(*cells)


def fill_yearly(wide: DataFrame, codes: Sequence[str], group: Sequence[str] = (),
                rule: str = "zero_mean") -> DataFrame:
    """Apply a yearly fill rule to a wide matrix (see the module notes)."""
    if rule not in ("zero_mean", "observed"):
        raise ValueError("rule must be 'zero_mean' or 'observed'")
    names = [column_name(c) for c in codes]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for n in names:
        aggs += [F.count(n).alias(f"_o_{n}"), F.sum(n).alias(f"_s_{n}"), F.avg(n).alias(f"_m_{n}")]
    keys = [*group, "year"]
    # One row per group and year: bounded by the configured years times the groups.
    stats = F.broadcast(wide.groupBy(*keys).agg(*aggs))
    joined = wide.join(stats, keys)
    filled: list[Column] = []
    for n in names:
        x = F.col(n)
        if rule == "zero_mean":
            v = F.coalesce(x, F.lit(0.0))
            value = F.when(v == 0, F.col(f"_s_{n}") / F.col("_rows")).otherwise(v)
        else:
            value = F.coalesce(x, F.col(f"_m_{n}"))
        filled.append(F.when(F.col(f"_o_{n}") > 0, value).alias(n))
    return joined.select(*keys, "countrycode", *filled)


def year_matrix(obs: DataFrame, codes: Sequence[str], years: Sequence[int],
                group: Sequence[str] = (), rule: str = "zero_mean") -> DataFrame:
    """Filled matrix for each listed year (each once): group..., year, countrycode, code columns.

    ``obs`` holds clean observation rows (countrycode, indicatorcode, year,
    value and the group columns).
    """
    rows = obs.where(F.col("year").isin(sorted(set(years)))
                     & F.col("indicatorcode").isin(list(dict.fromkeys(codes))))
    return fill_yearly(wide_by_year(rows, codes, group), codes, group, rule)


def stack_years(matrix: DataFrame, years: Sequence[int]) -> DataFrame:
    """Union of the yearly matrices over a multiset of years: a repeated year repeats its rows."""
    spark = matrix.sparkSession
    listed = spark.createDataFrame([(int(y),) for y in years], "year int")
    return matrix.join(F.broadcast(listed), "year")


def column_means(df: DataFrame, names: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per group (or overall: one row), the mean of each column over its non-NULL cells."""
    aggs = [F.avg(n).alias(f"_mean_{n}") for n in names]
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


def fill_with_means(df: DataFrame, means: DataFrame, names: Sequence[str],
                    group: Sequence[str] = ()) -> DataFrame:
    """Replace NULLs in ``names`` by the group's mean (or the overall mean).

    Per-group means (one row per group) are broadcast and joined on the group;
    overall means are one struct-valued scalar subquery, computed once.
    """
    if group:
        joined = df.join(F.broadcast(means), list(group), "left")
        mean = {n: F.col(f"_mean_{n}") for n in names}
    else:
        # Projected once as a column, so the subquery runs once for all fields.
        row = means.select(F.struct(*[f"_mean_{n}" for n in names]).alias("m")).scalar()
        joined = df.select("*", row.alias("_means"))
        mean = {n: F.col("_means").getField(f"_mean_{n}") for n in names}
    out = [F.coalesce(F.col(n), mean[n]).alias(n) if n in names else F.col(n)
           for n in df.columns]
    return joined.select(*out)
