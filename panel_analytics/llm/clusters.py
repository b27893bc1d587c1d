"""Centroid clustering of integer vectors, with blocks along a Hilbert curve to save comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.storage import persist
from panel_analytics.llm.vectors import is_usable

BLOCK_ROWS = 512
# Bits of each component in a vector's place on the curve.
CURVE_BITS = 4
# Larger components would make squared distances inexact in double precision.
LARGEST = 1 << 22


def hilbert_key(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places of grid cells (rows of integers below 2 ** bits) on a Hilbert curve, as bytes that sort alike.

    Works on all rows at once. From the top bit down, the curve's turns are undone by exchanging or
    mirroring the lower bits of two components; a Gray code of the result then gives the place.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            mirror = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(mirror, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirror, low, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])  # bit, component, row
    return np.packbits(planes.reshape(-1, x.shape[1]).astype(np.uint8), axis=0).T


def _points(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _curve_order(points: DataFrame) -> DataFrame:
    """``points`` (id, point) with their ``place`` on a curve through the bulk of the data."""
    part = points.select(F.posexplode("point").alias("axis", "x")).groupBy("axis").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"))
    axes = sorted(part.collect())  # one row a component
    mean, spread = np.array([a["mean"] for a in axes]), np.array([a["spread"] for a in axes])
    by_spread = np.argsort(-spread, kind="stable")  # the widest components part the data first
    step = np.where(spread > 0, spread, 1.0) / (1 << max(CURVE_BITS - 2, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor((_points(batch.column(1)) - mean) / step) + (1 << CURVE_BITS - 1)
                keys = hilbert_key(np.clip(cells, 0, (1 << CURVE_BITS) - 1)[:, by_spread])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([key.tobytes() for key in keys], pa.binary())], names=["id", "point", "place"])

    return persist(points.mapInArrow(place, "id bigint, point array<int>, place binary"), "curve-places")


def _blocks(placed: DataFrame) -> DataFrame:
    """Neighbours on the curve in blocks of at most 512, each with the box (low, high) around its vectors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                points = _points(some.column(1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([some.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([points.tobytes()], pa.binary()),
                    pa.array([points.min(axis=0)]), pa.array([points.max(axis=0)])], names=["ids", "points", "low", "high"])

    order = ["place", F.xxhash64("id")]  # copies of one vector may be many
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "point")
    return persist(ordered.mapInArrow(cut, "ids array<bigint>, points binary, low array<int>, high array<int>"),
                   "vector-blocks")


def nearest_centroids(points: np.ndarray, low: np.ndarray, high: np.ndarray,
                      centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (ties: the first) and squared distance, in exact integers.

    A centroid is compared only if the box around the points comes as near to it as the
    farthest corner lies from some other centroid.
    """
    nearest = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(np.abs(low - centroids), np.abs(high - centroids)) ** 2).sum(axis=1)
    near = np.flatnonzero(nearest <= farthest.min())
    some = centroids[near]
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * (points @ some.T) + (some ** 2).sum(axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(points)), best]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for block in batch.to_pylist():
            points = np.frombuffer(block["points"], np.int32).reshape(len(block["ids"]), -1).astype(np.float64)
            low, high = np.array(block["low"], np.float64), np.array(block["high"], np.float64)
            yield block["ids"], points, *nearest_centroids(points, low, high, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean over its vectors, rounded down; where it has none, the centroid itself."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids):
            members = np.arange(len(centroids))[:, None] == cluster
            counts += members.sum(axis=1)
            sums += (members.astype(np.float64) @ points).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids), dtype=np.int32), "n": counts, "sums": list(sums)})

    totals = (blocks.mapInArrow(add, "cluster int, n bigint, sums array<bigint>")
              .select("cluster", "n", F.posexplode("sums").alias("axis", "x"))
              .groupBy("cluster", "axis").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).where("n > 0"))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each component of each centroid
        moved[row["cluster"], row["axis"]] = row["x"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, components: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's cluster and squared distance, the cluster's and the whole inertia, and the centroid.

    Components count as floor(scale * x). The first centroids are the k vectors whose ids hash lowest
    with ``seed``; each round moves every centroid to the mean of its vectors, rounded down. All sums
    are exact, so the result doesn't depend on how the rows are spread.

    Vectors take no part if they are NULL, have another number of components, or hold a NULL, a
    non-finite number or one that exceeds 2 ** 22 once scaled. With fewer than k vectors, each is a
    first centroid. Equal vectors are kept and share a cluster; repeated ids are told apart by their rows.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = is_usable(F.col(vector_col)) & (F.size(vector_col) == components)
    fits = F.forall(F.col(vector_col), lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    points = persist(vectors.where(usable).where(fits).select(
        F.col(id_col).cast("bigint").alias("id"), scaled.cast("array<int>").alias("point")), "integer-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(hashed.asc_nulls_last(), "point").limit(k).collect()
    result = ("cluster int", "distance bigint")
    if not first:
        return spark.createDataFrame([], f"`{id_col}` bigint, {', '.join(result)}, cluster_inertia bigint, inertia bigint, "
                                         "centroid array<bigint>")
    centroids = np.array([row["point"] for row in first], dtype=np.float64)
    blocks = _blocks(_curve_order(points))
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))],
                names=["id", "cluster", "distance"])

    found = persist(blocks.mapInArrow(assign, f"id bigint, {', '.join(result)}"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row a cluster
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].astype(int).tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
