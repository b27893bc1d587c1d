"""Text forms of numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _positional(x: float) -> str:
    if np.isnan(x):
        return "nan"
    text = np.format_float_positional(x, unique=True, trim="-")
    return text if ("." in text or "inf" in text) else text + ".0"


@F.pandas_udf(T.StringType())
def _shortest(values: pd.Series) -> pd.Series:
    return values.astype("float64").map(_positional)


def shortest_decimal(x: Column) -> Column:
    """The shortest decimal that reads back as the double, in positional form with at least
    one digit after the point ('0.959', '-1.0', '0.0'); 'nan' for NaN, NULL for NULL.

    Spark's own cast switches to exponent form below 1e-3, so the digits come
    from NumPy's shortest round-trip formatting, a batch at a time over Arrow.
    """
    return F.when(x.isNotNull(), _shortest(x))
