"""Statistics as built-in aggregate expressions.

Pearson correlation is built from Spark's central-moment aggregates
(``covar_pop``/``var_pop``), which merge partial results in a numerically stable way.
Merging still leaves rounding noise, so whether a column is constant is decided by its
smallest and largest value (``spread``), not by its variance. Spark's ``corr`` is not used because it
divides by zero on a constant column, which raises under ANSI mode; here an
undefined correlation is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread(x: Column) -> Column:
    """Population variance of the non-NULL values, exactly 0 when they are all equal."""
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.var_pop(x))


def pearson_from_moments(n: Column, cov: Column, var_x: Column, var_y: Column) -> Column:
    """r = cov / sqrt(var_x * var_y); NULL for fewer than two points or a constant side."""
    defined = (n >= 2) & (var_x > 0) & (var_y > 0)
    r = cov / F.sqrt(var_x * var_y)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(x, places)
