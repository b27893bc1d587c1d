"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own centroids, and a row is filed under its pair. A query
walks the pairs in order of summed distance, by a heap over the two sorted lists, until the pairs
hold ``share`` of all rows. Those rows are then compared with it exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.sampling import bounded_sample
from panel_analytics.llm.storage import persist
from panel_analytics.llm.vectors import BLOCK_ROWS, is_usable, search_blocks


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """k-means from seeded random points."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = quantise(points, centroids)
        for at in range(len(centroids)):
            if (nearest == at).any():
                centroids[at] = points[nearest == at].mean(axis=0)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1), 0)


def quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def nearest_pairs(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Pairs (as i * len(second) + j) by rising first[i] + second[j] until they hold ``wanted`` rows."""
    left, right = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, pairs, held = [(first[left[0]] + second[right[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        pair = int(left[i] * len(second) + right[j])
        if sizes[pair]:
            pairs.append(pair)
            held += sizes[pair]
        # (i, j) is reached from (i, j - 1), and from (i - 1, 0) in the first column.
        if j + 1 < len(second):
            heapq.heappush(heap, (first[left[i]] + second[right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[left[i + 1]] + second[right[0]], i + 1, 0))
    return pairs


def nearest_vectors(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                    centroids: int = 32, share: float = 0.6, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query, by Euclidean distance.

    The centroids are fitted on about ``sample_rows`` vectors; every row is filed. ``share`` trades time for
    recall; directions without any clusters need about half of the rows for a recall of 0.9. Vectors that are
    NULL, empty, all zero or hold a NULL or non-finite component take no part. All must have one length.
    Equal distances go to the smaller id. Extra columns are ignored; an empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(is_usable(vector, allow_zero=False)).select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("is_query"), vector.alias("vector"))
    sample = bounded_sample(rows.withColumn("all", F.lit(1)), "all", "id", sample_rows).orderBy("id").select("vector").toPandas()
    points = np.stack(sample["vector"]) if len(sample) else np.zeros((1, 2))
    half = points.shape[1] // 2
    halves = (fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids))
    width = len(halves[1])

    def file(batches):
        for rows in batches:
            if len(rows):
                own = np.stack(rows["vector"])
                yield rows.assign(cell=quantise(own[:, :half], halves[0]) * width + quantise(own[:, half:], halves[1]))

    filed = persist(rows.mapInPandas(file, "id bigint, is_query boolean, vector array<double>, cell bigint"), "multi-index")
    sizes = np.zeros(len(halves[0]) * width, dtype=np.int64)  # at most centroids squared
    for cell, count in filed.groupBy("cell").count().collect():
        sizes[cell] = count
    total = int(sizes.sum())
    # Neighbouring cells share a block, and a large cell is spread over several.
    ends = np.cumsum(sizes)
    first_block = (ends - sizes) // BLOCK_ROWS
    last_block = np.maximum(ends - 1, ends - sizes) // BLOCK_ROWS

    def blocks_of(pairs: list[int]) -> np.ndarray:
        return np.unique(np.concatenate([np.arange(first_block[pair], last_block[pair] + 1) for pair in pairs]))

    def walk(batches):
        for rows in batches:
            if len(rows):
                own = np.stack(rows["vector"])
                first, second = squared_distances(own[:, :half], halves[0]), squared_distances(own[:, half:], halves[1])
                cells = [nearest_pairs(a, b, sizes, max(share * total, k + 1)) for a, b in zip(first, second)]
                yield rows.assign(cells=cells, blocks=[blocks_of(pairs) for pairs in cells])

    def search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        entries = entries.sort_values(["cell", "id"])
        own, ids, cells = np.stack(entries["vector"]), entries["id"].to_numpy(), entries["cell"].to_numpy()
        asked, query_ids = np.stack(queries["vector"]), queries["id"].to_numpy()
        visits = np.zeros((len(queries), len(sizes)), dtype=bool)
        for row, pairs in enumerate(queries["cells"]):
            visits[row, pairs] = True
        near = np.full((len(queries), len(entries)), np.inf)
        bounds = np.flatnonzero(np.diff(cells, prepend=-1))
        for start, end in zip(bounds, np.append(bounds[1:], len(cells))):
            visitors = np.flatnonzero(visits[:, cells[start]])
            near[visitors, start:end] = squared_distances(asked[visitors], own[start:end])
        near[query_ids[:, None] == ids] = np.inf
        parts = []
        for row, distances in enumerate(near):
            last = np.partition(distances, k - 1)[k - 1] if len(distances) >= k else np.inf
            close = np.flatnonzero((distances <= last * (1 + 1e-9) + 1e-9) & (distances < np.inf))
            exact = np.sqrt(((own[close] - asked[row]) ** 2).sum(axis=1))
            order = np.lexsort((ids[close], exact))[:k]
            parts.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[close][order], "score": exact[order]}))
        return pd.concat(parts)

    entries = filed.select("id", "vector", "cell", (
        F.lit(first_block.tolist())[F.col("cell").cast("int")]
        + F.pmod(F.xxhash64("id"), F.lit((last_block - first_block + 1).tolist())[F.col("cell").cast("int")])).alias("block"))
    queries = persist(filed.where("is_query").select("id", "vector").mapInPandas(
        walk, "id bigint, vector array<double>, cells array<bigint>, blocks array<bigint>"), "multi-index-queries")
    visits = queries.select("id", "vector", "cells", F.explode("blocks").alias("block"))
    return search_blocks(entries, visits, search, k, "double", F.asc("score"))
