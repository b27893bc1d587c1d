"""Few indicators that together predict a label in unseen regions, by the lasso."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# Penalties tried, as tenths of a power of ten below the smallest one that leaves no feature.
PATH = 10.0 ** (-np.arange(31) / 10)
# Coefficients below this share of the label's standard deviation count as none.
LEAST = 0.001


@dataclass
class Moments:
    """Sums over rows that any least-squares fit with features ``z`` and label ``y`` needs."""

    n: float
    z: np.ndarray
    y: float
    zz: np.ndarray
    zy: np.ndarray
    yy: float

    @classmethod
    def of(cls, z: np.ndarray, y: np.ndarray) -> Moments:
        return cls(len(y), z.sum(axis=0), y.sum(), z.T @ z, z.T @ y, y @ y)

    def plus(self, other: Moments, sign: int = 1) -> Moments:
        return Moments(*[a + sign * b for a, b in zip(vars(self).values(), vars(other).values())])

    def squared_error(self, start: float, slopes: np.ndarray) -> float:
        return (self.yy - 2 * start * self.y - 2 * slopes @ self.zy + self.n * start ** 2
                + 2 * start * (slopes @ self.z) + slopes @ self.zz @ slopes)


def lasso(gram: np.ndarray, pull: np.ndarray, penalty: float, slopes: np.ndarray) -> np.ndarray:
    """The minimum of slopes'·gram·slopes / 2 - pull'·slopes + penalty · |slopes|, from a start such as a near one.

    Features in use are solved for at once. One whose slope would change sign on the way leaves, and the
    one that breaks the conditions of the minimum most joins, until none does.
    """
    slopes = slopes.copy()
    signs = np.sign(slopes)
    for _ in range(50 * (len(pull) + 1)):
        used = np.flatnonzero(signs)
        if len(used):
            aim = np.linalg.lstsq(gram[np.ix_(used, used)], pull[used] - penalty * signs[used], rcond=None)[0]
            crossing = np.flatnonzero(aim * signs[used] < 0)
            if len(crossing):
                steps = slopes[used][crossing] / (slopes[used][crossing] - aim[crossing])
                first = crossing[steps.argmin()]
                slopes[used] += steps.min() * (aim - slopes[used])
                slopes[used[first]] = signs[used[first]] = 0
                continue
            slopes[used] = aim
        left = np.where(signs == 0, pull - gram @ slopes, 0.0)
        worst = int(np.abs(left).argmax()) if len(left) else 0
        if not len(left) or abs(left[worst]) <= penalty * (1 + 1e-10) + 1e-13:
            break
        signs[worst] = np.sign(left[worst])
    return slopes


def fit_path(rows: Moments, penalties: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """(intercept, slopes) for each penalty, largest first; the intercept isn't penalised."""
    mean_z, mean_y = rows.z / rows.n, rows.y / rows.n
    gram, pull = rows.zz / rows.n - np.outer(mean_z, mean_z), rows.zy / rows.n - mean_z * mean_y
    slopes, found = np.zeros(len(mean_z)), []
    for penalty in penalties:
        slopes = lasso(gram, pull, penalty, slopes)
        found.append((mean_y - mean_z @ slopes, slopes))
    return found


def choose_slopes(regions: list[Moments]) -> tuple[np.ndarray, float]:
    """Slopes on all rows with the penalty that predicts each region best from the others, and that error."""
    rows = regions[0]
    for region in regions[1:]:
        rows = rows.plus(region)
    largest = np.abs(rows.zy / rows.n - rows.z / rows.n * rows.y / rows.n).max(initial=0.0)
    errors = np.zeros(len(PATH))
    for region in regions:
        errors += [region.squared_error(*fit) for fit in fit_path(rows.plus(region, -1), largest * PATH)]
    best = int(errors.argmin())
    return fit_path(rows, largest * PATH[:best + 1])[-1][1], float(np.sqrt(max(errors[best], 0.0) / rows.n))


def select_features(panel: DataFrame, regions: DataFrame, label: str) -> DataFrame:
    """The indicators that a lasso keeps to predict ``label`` in regions it hasn't seen.

    ``panel`` holds one value per country, indicator and year; ``regions`` the countries with a region. Rows
    are the country-years that observe the label, features the indicators observed in half of them or more;
    gaps take the feature's mean. One pass sums up each region's moments, and all fits of all penalties need
    only these. Their size is the square of the number of features, whatever the number of rows.
    """
    shared_dir(panel.sparkSession)
    rows = panel.join(regions.select("countrycode", "region"), "countrycode")
    labels = rows.where(F.col("indicatorcode") == label).select("countrycode", "year", F.col("value").alias("y")).checkpoint()
    others = rows.where(F.col("indicatorcode") != label).join(labels, ["countrycode", "year"])
    n, mean, spread = labels.agg(F.count("*"), F.avg("y"), F.stddev_pop("y")).first()
    result = "indicatorcode string, coefficient double, heldout_rmse double"
    features = others.groupBy("indicatorcode").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"),
        (F.min("value") < F.max("value")).alias("varies"))
    chosen = sorted(features.where(F.col("varies") & (2 * F.col("n") >= n)).collect()) if spread else []
    if not chosen:
        return panel.sparkSession.createDataFrame([], result)
    # Filled gaps lie at the mean, so they add nothing to the variation but count as rows.
    scales = panel.sparkSession.createDataFrame(
        [(f["indicatorcode"], at, f["mean"], float(np.sqrt(f["var"] * f["n"] / n))) for at, f in enumerate(chosen)],
        "indicatorcode string, at int, mean double, scale double")
    z = F.struct("at", ((F.col("value") - F.col("mean")) / F.col("scale")).alias("z"))
    # The list of features reaches the scan, which then reads little of a large catalog's panel.
    found = (others.where(F.col("indicatorcode").isin([f["indicatorcode"] for f in chosen]))
             .join(F.broadcast(scales), "indicatorcode").groupBy("countrycode", "year").agg(F.collect_list(z).alias("found")))
    wide = labels.join(regions, "countrycode").join(found, ["countrycode", "year"], "left").select(
        "region", ((F.col("y") - mean) / spread).alias("y"), "found")
    codes = [f["indicatorcode"] for f in chosen]

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, Moments] = {}
        for batch in batches:
            for region, some in batch.groupby("region"):
                features = np.zeros((len(some), len(codes)))
                for row, cells in zip(features, some["found"]):
                    for cell in cells if cells is not None else ():
                        row[cell["at"]] = cell["z"]
                part = Moments.of(features, some["y"].to_numpy())
                sums[region] = sums[region].plus(part) if region in sums else part
        yield pd.DataFrame({"region": list(sums), "moments": [pickle.dumps(m) for m in sums.values()]})

    def fit(parts: pd.DataFrame) -> pd.DataFrame:
        sums: dict[str, Moments] = {}
        for region, part in zip(parts["region"], map(pickle.loads, parts["moments"])):
            sums[region] = sums[region].plus(part) if region in sums else part
        if len(sums) < 2:
            return pd.DataFrame([], columns=["indicatorcode", "coefficient", "heldout_rmse"])
        slopes, error = choose_slopes([sums[region] for region in sorted(sums)])
        kept = np.flatnonzero(np.abs(slopes) >= LEAST)
        return pd.DataFrame({"indicatorcode": [codes[i] for i in kept], "coefficient": slopes[kept] * spread,
                             "heldout_rmse": error * spread})

    return wide.mapInPandas(sum_up, "region string, moments binary").groupBy().applyInPandas(fit, result)
