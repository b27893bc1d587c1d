"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.storage import persist


def spanning_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that join what the given links join."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if np.array_equal(low, high):
            break
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the smallest of its component.

    Alternates two steps until nothing changes, each a minimum per node and a join: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest path. Links are written to the
    shared folder between steps, so a lost executor repeats one step, and a node with very many
    links is split by adaptive execution. NULL ends and self-links are ignored.
    """
    def regroup(edges: DataFrame, larger: bool) -> DataFrame:
        # Rows (u, v): in the first step both directions, in the second v < u only.
        ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            ends = ends.union(edges.select("b", "a"))
        low = persist(ends.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "component-low")
        moved = ends.join(low, "u")
        moved = moved.where("v > u") if larger else moved
        pairs = moved.select(F.col("v").alias("a"), F.col("low").alias("b"))
        if not larger:
            pairs = pairs.union(low.select("u", "low"))
        return persist(pairs.where("a > b").distinct(), "component-links")

    edges = persist(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "component-links")
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*digest).first()
    while before[0]:
        edges = regroup(regroup(edges, larger=True), larger=False)
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
