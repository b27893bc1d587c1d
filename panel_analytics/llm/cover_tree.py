"""Exact top-k by inner product with two cover trees, one over queries and one over entries.

A node holds a centre and its covering radius. No inner product between the members of two nodes
can exceed <c, d> + |c| s + |d| r + r s for centres c, d and radii r, s. A pair of nodes is
dropped when that bound is below the worst k-th score among the queries of its query node. Scores are
integers, so half of one is left for rounding in the bound; else a tie could be dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.sampling import bounded_sample
from panel_analytics.llm.storage import persist
from panel_analytics.llm.vectors import BLOCK_ROWS, is_usable, search_blocks

_LEAF = 128
# Fewer queries share a leaf, since its bound is that of the worst of them.
_QUERY_LEAF = 32
_CENTRES = 32
_MOST_CENTRES = 1_024


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)
    length: float = 0.0


def node_of(points: np.ndarray, rows: np.ndarray) -> Node:
    centre = points[rows[0]]
    radius = float(np.linalg.norm(points[rows] - centre, axis=1).max())
    return Node(centre, radius, rows, length=float(np.linalg.norm(centre)))


def build(points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None) -> Node:
    """A cover tree of ``points``: children cover their members within half the parent's radius, and
    their centres lie further apart than that. Where a few centres cover too little, as in directions without
    any clusters, the points left are cut into leaves as they stand."""
    node = node_of(points, np.arange(len(points)) if rows is None else rows)
    if len(node.rows) <= leaf_rows or not node.radius:
        return node
    left, groups = node.rows, []
    while len(left) and len(groups) < _CENTRES:
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= node.radius / 2
        groups.append(left[near])
        left = left[~near]
    if 2 * len(left) > len(node.rows):
        groups, left = [], node.rows
    node.children = [build(points, leaf_rows, group) for group in groups]
    if len(left):
        node.children += [node_of(points, part) for part in np.array_split(left, -(-len(left) // leaf_rows))]
    return node


def leaves(node: Node) -> list[Node]:
    return [leaf for child in node.children for leaf in leaves(child)] if node.children else [node]


class DualSearch:
    """The k highest inner products of every query, ties to the smaller id; a query's own id is skipped."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.entries, self.entry_ids, self.k = queries, query_ids, entries, entry_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0
        self._seeded: dict[int, int] = {}

    def run(self) -> None:
        queries, entries = build(self.queries, _QUERY_LEAF), build(self.entries, _LEAF)
        # Every query leaf first meets the entry leaf of the likeliest centre, so that pruning has a k-th score.
        others = leaves(entries)
        centres = np.stack([leaf.centre for leaf in others])
        for leaf in leaves(queries):
            likeliest = others[int((centres @ leaf.centre).argmax())]
            self._seeded[id(leaf)] = id(likeliest)
            self._compare(leaf.rows, likeliest.rows)
        self._visit(queries, entries)

    def _bound(self, query: Node, entry: Node) -> float:
        return (query.centre @ entry.centre + query.length * entry.radius
                + entry.length * query.radius + query.radius * entry.radius)

    def _visit(self, query: Node, entry: Node) -> None:
        if self._bound(query, entry) < self.scores[query.rows, -1].min() - 0.5:
            return
        if not query.children and not entry.children:
            if self._seeded[id(query)] != id(entry):
                self._compare(query.rows, entry.rows)
        elif query.children and (query.radius >= entry.radius or not entry.children):
            for child in query.children:
                self._visit(child, entry)
        else:
            for child in sorted(entry.children, key=lambda child: -self._bound(query, child)):
                self._visit(query, child)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        self.compared += len(rows) * len(others)
        scores = self.queries[rows] @ self.entries[others].T
        ids = self.entry_ids[others]
        scores[self.query_ids[rows][:, None] == ids] = -np.inf
        hit = np.flatnonzero((scores >= self.scores[rows, -1:]).any(axis=1) & (scores > -np.inf).any(axis=1))
        if len(hit):
            both = np.concatenate([self.scores[rows[hit]], scores[hit]], axis=1)
            names = np.concatenate([self.found[rows[hit]], np.broadcast_to(ids, (len(hit), len(ids)))], axis=1)
            order = np.lexsort((names, -both), axis=-1)[:, :self.k]
            self.scores[rows[hit]] = np.take_along_axis(both, order, 1)
            self.found[rows[hit]] = np.take_along_axis(names, order, 1)


def spread_centres(points: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` of the points, each the farthest from those before it; none twice."""
    chosen, apart = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def top_inner_products(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", levels: int = 64, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products with all other rows.

    The trees' top level is shared by all tasks: centres taken from about ``sample_rows`` vectors, to the nearest
    of which every row belongs. A query is first sent to one block of its likeliest centre, whose k-th score
    then tells which centres could hold better rows; only their blocks are searched.

    Components are first turned into floor(levels * x). ``is_query`` is a condition on the rows. Vectors that
    are NULL, empty or hold a NULL or non-finite component take no part. All vectors must have one length. Queries
    with fewer than k other rows get them all; rows with the query's own id are never returned. Extra
    columns are ignored and an empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = persist(vectors.where(is_usable(vector)).select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("is_query"),
        F.transform(vector, lambda x: F.floor(x * levels).cast("double")).alias("vector")), "top-k-vectors")
    sample = bounded_sample(rows.withColumn("all", F.lit(1)), "all", "id", sample_rows).orderBy("id").select("vector").toPandas()
    wanted = min(max(rows.count() // BLOCK_ROWS, _CENTRES), _MOST_CENTRES)
    centres = spread_centres(np.stack(sample["vector"]) if len(sample) else np.zeros((1, 1)), wanted)

    def assign(batches):
        for some in batches:
            if len(some):
                points = np.stack(some["vector"])
                nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(axis=1)
                yield some.assign(centre=nearest, distance=np.linalg.norm(points - centres[nearest], axis=1))

    rows = persist(rows.mapInPandas(
        assign, "id bigint, is_query boolean, vector array<double>, centre int, distance double"), "top-k-centres")
    held, radius = np.zeros(len(centres), dtype=np.int64), np.zeros(len(centres))
    for centre, count, farthest in rows.groupBy("centre").agg(F.count("*"), F.max("distance")).collect():
        held[centre], radius[centre] = count, farthest
    pieces = -(-held // BLOCK_ROWS)

    def block(piece):
        return F.shiftleft(F.col("centre").cast("bigint"), 32) + piece

    def likeliest(batches):
        for some in batches:
            if len(some):
                scores = np.stack(some["vector"]) @ centres.T
                yield some.assign(centre=np.where(held > k, scores, -np.inf).argmax(axis=1))

    def promising(batches):
        for some in batches:
            if len(some):
                points = np.stack(some["vector"])
                bounds = points @ centres.T + np.linalg.norm(points, axis=1)[:, None] * radius
                # Scores are integers, so half of one is left for rounding.
                near = (bounds >= some["least"].to_numpy()[:, None] - 0.5) & (held > 0)
                yield some[["id", "vector"]].assign(centres=[np.flatnonzero(row) for row in near])

    def search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = DualSearch(np.stack(queries["vector"]), queries["id"].to_numpy(),
                           np.stack(entries["vector"]), entries["id"].to_numpy(), k)
        found.run()
        row, place = np.nonzero(found.scores > -np.inf)
        return pd.DataFrame({"query_id": found.query_ids[row], "vec_id": found.found[row, place],
                             "score": found.scores[row, place].astype(np.int64)})

    count = F.lit(pieces.tolist())[F.col("centre")]
    own_piece = F.pmod(F.xxhash64("id"), F.greatest(count, F.lit(1)))
    entries = rows.select("id", "vector", block(own_piece).alias("block"))
    queries = rows.where("is_query").select("id", "vector")
    first = queries.mapInPandas(likeliest, "id bigint, vector array<double>, centre int").select(
        "id", "vector", block(own_piece).alias("block"))
    least = persist(search_blocks(entries, first, search, k, "bigint", F.desc("score")).where(F.col("rank") == k)
                    .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), "top-k-least")
    sent = persist(queries.join(least, "id", "left").fillna(float("-inf"), ["least"]).mapInPandas(
        promising, "id bigint, vector array<double>, centres array<int>"), "top-k-queries")
    visits = sent.select("id", "vector", F.explode("centres").alias("centre")).select(
        "id", "vector", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("piece"), "centre")
    return search_blocks(entries, visits.select("id", "vector", block(F.col("piece")).alias("block")),
                         search, k, "bigint", F.desc("score"))
