"""Countries whose series of an indicator took a similar course, even some years apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Paired years may lie this far apart.
SHIFT = 5
# Fewest shared years, and peers per country.
LEAST_YEARS, PEERS = 10, 3
# Pairs of countries aligned at a time.
PAIRS = 20_000


def aligned_distance(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The least sum of differences over the alignments of each pair of series.

    Pairs are columns, of which the first ``n`` rows count. A cell (i, j) is reached from the three cells
    before it; only those near the diagonal are kept.
    """
    length, pairs = x.shape
    before = np.full((2 * SHIFT + 3, pairs), np.inf)  # one row per j - i, and a border on either side
    found = np.full(pairs, np.inf)
    for i in range(length):
        now = np.full_like(before, np.inf)
        for j in range(max(0, i - SHIFT), min(length, i + SHIFT + 1)):
            k = j - i + SHIFT + 1
            best = np.minimum(np.minimum(before[k], before[k + 1]), now[k - 1]) if i or j else 0.0
            now[k] = np.abs(x[i] - y[j]) + best
        found = np.where(n == i + 1, now[SHIFT + 1], found)
        before = now
    return found


def _pair_distances(grid: np.ndarray, first: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """(a, b, distance, shared years) of all pairs of rows that may be among each other's nearest.

    Only rows of the same indicator make pairs; ``sizes`` tells how many rows each has, in turn.
    A value differs from its partner at least by its distance to the range of the other series' values
    within the allowed shift. Pairs are aligned only if that bound doesn't rule them out for both sides.
    """
    a, b = np.concatenate([np.array(np.triu_indices(size, 1)) + at for size, at in zip(sizes, np.cumsum(sizes) - sizes)], axis=1)
    start, n = np.maximum(first[a], first[b]), np.minimum(last[a], last[b]) - np.maximum(first[a], first[b]) + 1
    a, b, start, n = (part[n >= LEAST_YEARS] for part in (a, b, start, n))
    padded = np.pad(grid, ((0, 0), (SHIFT, SHIFT)), constant_values=np.nan)
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * SHIFT + 1, axis=1)
    low, high = np.fmin.reduce(near, axis=2), np.fmax.reduce(near, axis=2)
    bound, distance = np.empty(len(a)), np.full(len(a), np.inf)
    for at in range(0, len(a), PAIRS):
        some = slice(at, at + PAIRS)
        bound[some] = [0.0]
        for one, other in ((a[some], b[some]), (b[some], a[some])):
            off = np.fmax(np.fmax(grid[one] - high[other], low[other] - grid[one]), 0.0)
            shared = ~np.isnan(grid[one]) & ~np.isnan(grid[other])
            bound[some] = np.maximum(bound[some], np.where(shared, off, 0.0).sum(axis=1) / n[some])

    def align(chosen: np.ndarray) -> None:
        for at in range(0, len(chosen), PAIRS):
            some = chosen[at:at + PAIRS]
            years = np.minimum(start[some] + np.arange(n[some].max())[:, None], grid.shape[1] - 1)
            x, y = np.nan_to_num(grid[a[some], years]), np.nan_to_num(grid[b[some], years])
            distance[some] = aligned_distance(x, y, n[some]) / n[some]

    def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's rank among those of its first and of its second country."""
        ends, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
        order = np.lexsort((values[pair], ends))
        starts = np.searchsorted(ends[order], np.arange(len(grid)))
        rank = np.empty(len(ends), int)
        rank[order] = np.arange(len(ends)) - starts[ends[order]]
        return rank[:len(a)], rank[len(a):]

    if len(a):
        align(np.flatnonzero(np.minimum(*ranks(bound)) < PEERS))
        worst = np.full(len(grid), np.inf)
        for ends, rank in zip((a, b), ranks(distance)):
            worst[ends[rank == PEERS - 1]] = distance[rank == PEERS - 1]
        align(np.flatnonzero(np.isinf(distance) & (bound <= np.maximum(worst[a], worst[b]) + 1e-8)))
    return a, b, distance, n


def _peers(series: pd.DataFrame) -> pd.DataFrame:
    """The nearest countries of each country in each of the indicators, of which all series are there."""
    series = series.sort_values(["indicatorcode", "countrycode"], key=lambda codes: codes.map(str.encode)).reset_index(drop=True)
    first = series["first_year"].to_numpy() - series["first_year"].min()
    last = first + series["points"].map(len).to_numpy() - 1
    grid = np.full((len(series), last.max() + 1), np.nan)
    for row, start, points in zip(grid, first, series["points"]):
        scaled = points / np.abs(points).max()
        row[start:start + len(points)] = (scaled - scaled.mean()) / scaled.std()
    a, b, distance, n = _pair_distances(grid, first, last, series.groupby("indicatorcode", sort=False).size().to_numpy())
    both = pd.DataFrame({"one": np.concatenate([a, b]), "other": np.concatenate([b, a]),
                         "distance": np.tile(distance, 2), "n_years": np.tile(n, 2)})
    both = both[np.isfinite(both["distance"])]
    both = both.assign(close=both["distance"].round(9)).sort_values(["one", "close", "other"])
    both["rank"] = both.groupby("one").cumcount() + 1
    best, codes = both[both["rank"] <= PEERS], series["countrycode"].to_numpy()
    return pd.DataFrame({"countrycode": codes[best["one"]], "indicatorcode": series["indicatorcode"].to_numpy()[best["one"]],
                         "rank": best["rank"].to_numpy(), "peer": codes[best["other"]], "distance": best["distance"].to_numpy(),
                         "n_years": best["n_years"].to_numpy()})


def _find_peers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_peers`` of many indicators at a time; the last one of a batch waits for the rest of its series."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        whole = held["indicatorcode"] != held["indicatorcode"].iloc[-1]
        if whole.any():
            yield _peers(held[whole])
            held = held[~whole]
    if held is not None and len(held):
        yield _peers(held)


def similar_trajectories(filled: DataFrame) -> DataFrame:
    """For each country and indicator the three countries with the most similar course.

    ``filled`` holds unbroken yearly series, which are compared on their own scale. An indicator's series
    meet in one task, where they are at most one per country.
    """
    series = filled.groupBy("indicatorcode", "countrycode").agg(
        F.min("year").alias("first_year"), F.transform(F.array_sort(F.collect_list(F.struct("year", "value"))),
                                                        lambda point: point["value"]).alias("points"))
    varying = series.where(F.array_min("points") < F.array_max("points"))
    return varying.repartition("indicatorcode").sortWithinPartitions("indicatorcode").mapInPandas(
        _find_peers, "countrycode string, indicatorcode string, rank int, peer string, distance double, n_years bigint")
