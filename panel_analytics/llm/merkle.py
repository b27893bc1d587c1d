"""A hash tree over a table's rows, with a proof for each row.

Every group of rows has a binary tree of its own; their roots are the leaves of one more tree. A
change of any value, a lost row or a moved one changes the root, and each row can be checked against
the root with its proof alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_analytics.llm.storage import persist

# Levels that one task builds at a time, of subtrees of at most 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12

# A proof holds one step a level, from the leaf up: a byte for where the sibling stands, then its digest.
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
_DIGEST_BYTES = 32


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no two rows read the same."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``pos`` in their tree and the tree's ``size``, without gathering a tree."""
    order = ["tree", "id", "leaf", "_row"]
    ordered = leaves.withColumn("_row", F.monotonically_increasing_id())  # parts equal rows, which may be many
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    ordered = persist(ordered.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}),
                      "merkle-leaves")
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("tree", "_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
             .select("tree", "_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (ordered.join(parts, ["tree", "_part"]).withColumn("pos", F.col("_at") + F.col("shift"))
            .drop("_part", "_at", "shift"))


def _build(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The steps of all nodes in ``levels`` levels above one block of a tree's nodes, and the block's top."""
    nodes = nodes.sort_values("pos")
    tree, size, level, first = nodes["tree"].iat[0], int(nodes["size"].iat[0]), int(nodes["level"].iat[0]), int(nodes["pos"].iat[0])
    digests = nodes["digest"].tolist()
    rows = []
    top = min(level + levels, (size - 1).bit_length())
    while level < top:
        raw = [bytes.fromhex(digest) for digest in digests]
        for at in range(len(raw)):
            step = ALONE if at ^ 1 >= len(raw) else (LEFT if at & 1 else RIGHT) + raw[at ^ 1]
            rows.append((tree, size, level, first + at, step, None))
        digests = [_hash("".join(digests[at:at + 2])) for at in range(0, len(digests), 2)]
        level, first = level + 1, first >> 1
    rows.append((tree, size, level, first, None, digests[0]))
    return pd.DataFrame(rows, columns=["tree", "size", "level", "pos", "path", "digest"])


def _climb(steps: DataFrame, height: int) -> DataFrame:
    """(tree, pos, path): every leaf's steps up to the root of its tree.

    A node holds the path to an ancestor. Each round joins it to that ancestor's own path, which
    doubles the distance; only nodes at multiples of the new distance are needed from then on. So
    every round's other side is far smaller than the one before, and no node near the root, to which
    most leaves point in the end, is joined more than a few times.
    """
    span = 1
    while span < height:
        low = steps.where(F.col("level") % (2 * span) == 0).withColumns({
            "_level": F.col("level") + span, "_pos": F.shiftright("pos", span)})
        high = steps.where(F.col("level") % (2 * span) == span).select(
            "tree", F.col("level").alias("_level"), F.col("pos").alias("_pos"), F.col("path").alias("_path"))
        joined = low.join(high, ["tree", "_level", "_pos"], "left")
        path = F.concat("path", F.coalesce("_path", F.lit(b"")))
        steps = persist(joined.select("tree", "level", "pos", path.alias("path")), "merkle-paths")
        span *= 2
    return steps.select("tree", "pos", "path")


def _proven(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf and more) with the path to the root of their tree, and that root."""
    leaves = persist(_numbered(leaves), "merkle-numbered")
    largest = leaves.agg(F.max("size")).first()[0] or 1
    height = (largest - 1).bit_length()
    levels = BLOCK_LEVELS
    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "pos", F.col("leaf").alias("digest"))
    built = None
    for _ in range(max(1, -(-height // levels))):
        part = persist(nodes.groupBy("tree", F.shiftright("pos", levels)).applyInPandas(
            lambda block: _build(block, levels), "tree string, size bigint, level int, pos bigint, path binary, digest string"),
            "merkle-nodes")
        built = part if built is None else built.union(part)
        nodes = part.where("digest is not null and shiftleft(1L, level) < size").drop("path")
    steps = built.where("path is not null").select("tree", "level", "pos", "path")
    roots = built.where("digest is not null and shiftleft(1L, level) >= size").select("tree", F.col("digest").alias("top"))
    found = leaves.join(_climb(steps, height), ["tree", "pos"], "left").join(roots, "tree")
    return found.withColumn("path", F.coalesce("path", F.lit(b""))).drop("pos", "size")


def merkle_manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str,
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """Every row's id, leaf, subroot, root and proof (``path``), and the ``keep`` expressions.

    A leaf is the digest of ``columns``. The leaves of a group stand in id order; groups stand in byte
    order, rows without a group first. Two neighbours make a node, and a last one without a neighbour
    makes one alone. A group of one row has that leaf as its root.

    NULL values and ids have digests of their own, and NULL ids come first. Repeated rows and ids are
    all kept, each with its own proof. Columns not named are ignored, so their names may clash with
    results. An empty table gives an empty manifest.
    """
    group = F.col(group_col).cast("string")
    leaves = persist(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
        row_digest(*[F.col(c) for c in columns]).alias("leaf"), *[value.alias(name) for name, value in (keep or {}).items()]),
        "merkle-rows")
    proven = persist(_proven(leaves), "merkle-proofs")
    groups = proven.groupBy("tree").agg(F.first("top").alias("leaf"))
    upper = _proven(groups.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf")).select(
        F.col("id").alias("tree"), F.col("path").alias("upper"), F.col("top").alias("root"))
    return proven.join(upper, "tree").select(
        F.col("id").alias(id_col), "leaf", F.col("top").alias("subroot"), "root",
        F.concat("path", "upper").alias("path"), *(keep or {}))


def path_steps(path: bytes) -> list[tuple[bytes, str]]:
    """The steps of a proof: where the sibling stands, and its digest ('' without one)."""
    steps, at = [], 0
    while at < len(path):
        side = path[at:at + 1]
        digest = b"" if side == ALONE else path[at + 1:at + 1 + _DIGEST_BYTES]
        steps.append((side, digest.hex()))
        at += 1 + len(digest)
    return steps


def fold(leaf: str, path: bytes) -> str:
    """The root that a leaf and a proof lead to."""
    for side, sibling in path_steps(path):
        leaf = _hash(sibling + leaf if side == LEFT else leaf + sibling)
    return leaf


@F.pandas_udf(T.StringType())
def folded_root(leaf: pd.Series, path: pd.Series) -> pd.Series:
    """``fold`` of every row."""
    return pd.Series([fold(*pair) for pair in zip(leaf, path)], dtype=object)


@F.pandas_udf(T.StringType())
def proof_digest(path: pd.Series) -> pd.Series:
    """One digest of all siblings in a proof, to compare proofs without storing them."""
    return pd.Series([_hash("".join(sibling for _, sibling in path_steps(p))) for p in path], dtype=object)
