"""Ordinary least squares on Spark, for one model or one per group.

The fit needs only the first and second moments of label and features. One
grouped aggregation of ``covar_pop`` and ``avg`` (merged exactly across
partitions, so numerically stable) reduces any number of rows to one row per
group; a small vectorised solve per group then gives the coefficients:

    beta = Cov(X, X)^-1 Cov(X, y),   intercept = mean(y) - mean(X) . beta

This is the normal-equation solution MLlib's ``LinearRegression`` uses for
few features, with the data centred first. Predictions are plain column
arithmetic, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import spread

INTERCEPT = "intercept"


def moment_stats(df: DataFrame, label: str, features: Sequence[str],
                 group: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, means, and the covariance of every pair of columns."""
    cols = [label, *features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            moment = spread(F.col(a)) if i == j else F.covar_pop(a, cols[j])
            aggs.append(moment.alias(f"c{i}_{j}"))
    if group:
        return df.groupBy(*group).agg(*aggs)
    return df.agg(*aggs)


def _solver(p: int, group: Sequence[str], min_rows: int, require_full_rank: bool):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                n = int(row["n"])
                k = p + 1
                cov = np.empty((k, k))
                for i in range(k):
                    for j in range(i, k):
                        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
                means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
                if n < min_rows or not np.all(np.isfinite(cov)):
                    continue
                constant = np.diag(cov) == 0  # its covariances are rounding noise
                cov[constant, :] = cov[:, constant] = 0
                sxx, sxy = cov[1:, 1:], cov[1:, 0]
                scale = np.sqrt(np.diag(sxx))
                scale[scale == 0] = 1.0
                corr = sxx / np.outer(scale, scale)
                rank = np.linalg.matrix_rank(corr) if p else 0
                if require_full_rank and rank < p:
                    continue
                beta_scaled, *_ = np.linalg.lstsq(corr, sxy / scale, rcond=None)
                beta = beta_scaled / scale
                intercept = means[0] - float(means[1:] @ beta)
                keys = {g: row[g] for g in group}
                out.append({**keys, "term_index": 0, "coefficient": intercept, "n_rows": n})
                for i, b in enumerate(beta, 1):
                    out.append({**keys, "term_index": i, "coefficient": float(b), "n_rows": n})
            yield pd.DataFrame(out, columns=[*group, "term_index", "coefficient", "n_rows"])
    return solve


def fit_ols(df: DataFrame, label: str, features: Sequence[str], group: Sequence[str] = (),
            min_rows: int = 1, require_full_rank: bool = False) -> DataFrame:
    """Least squares with intercept and no penalty, every row weighing one.

    Returns (group..., term, coefficient, n_rows): ``term`` is ``intercept`` or a
    feature column name. With ``require_full_rank`` a group whose design has
    fewer than ``min_rows`` rows or rank below ``len(features) + 1`` gives no
    rows; otherwise the minimum-norm solution is returned.
    """
    features = list(dict.fromkeys(features))
    stats = moment_stats(df, label, features, group)
    schema_fields = [df.schema[g] for g in group] + [
        T.StructField("term_index", T.IntegerType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("n_rows", T.LongType())]
    solved = stats.mapInPandas(_solver(len(features), list(group), min_rows, require_full_rank),
                               T.StructType(schema_fields))
    names = F.element_at(F.array(*[F.lit(t) for t in [INTERCEPT, *features]]),
                         F.col("term_index") + 1)
    return solved.select(*group, names.alias("term"), "coefficient", "n_rows")


def assemble_features(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Pack the feature columns into one MLlib vector column (rows with a NULL feature fail)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(dict.fromkeys(features)), outputCol=output).transform(df)


def fit_mllib(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """The same least-squares fit through MLlib's ``LinearRegression`` (normal equations).

    Returns (term, coefficient) like ``fit_ols``. MLlib aggregates the same
    moments on the executors and solves on the driver; this path keeps the
    vector-based API available for pipelines that expect a model object.
    """
    from pyspark.ml.regression import LinearRegression
    features = list(dict.fromkeys(features))
    model = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(
        assemble_features(df.select(label, *features), features))
    rows = [(INTERCEPT, float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double")


def coefficient_row(coefficients: DataFrame, features: Sequence[str],
                    group: Sequence[str] = ()) -> DataFrame:
    """One row per group with column ``_b_<term>`` per term, for joining to rows to score."""
    features = list(dict.fromkeys(features))
    aggs = [F.max(F.when(F.col("term") == F.lit(t), F.col("coefficient"))).alias(f"_b_{t}")
            for t in [INTERCEPT, *features]]
    if group:
        return coefficients.groupBy(*group).agg(*aggs)
    return coefficients.agg(*aggs)


def predict(rows: DataFrame, coefficients: DataFrame, features: Sequence[str],
            group: Sequence[str] = (), output: str = "prediction") -> DataFrame:
    """Add ``intercept + sum(b_i * x_i)``, unrounded and unclipped, to every row.

    Per-group coefficients (one row per model) are broadcast and joined on the
    group; a single model's coefficients are one scalar subquery.
    """
    features = list(dict.fromkeys(features))
    terms = [INTERCEPT, *features]
    coef_row = coefficient_row(coefficients, features, group)
    if group:
        joined = rows.join(F.broadcast(coef_row), list(group))
        b = {t: F.col(f"_b_{t}") for t in terms}
    else:
        # Projected once as a column, so the subquery runs once for all terms.
        row = coef_row.select(F.struct(*[f"_b_{t}" for t in terms]).alias("b")).scalar()
        joined = rows.select("*", row.alias("_coef"))
        b = {t: F.col("_coef").getField(f"_b_{t}") for t in terms}
    value = b[INTERCEPT]
    for f in features:
        value = value + b[f] * F.col(f)
    return joined.select(*rows.columns, value.alias(output))
