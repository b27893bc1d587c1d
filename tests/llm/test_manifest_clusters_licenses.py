"""Hash trees, clusters and licence scans beside plain Python on small tables."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panel_analytics.llm import clusters, licenses, merkle, queries


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _pairs_up(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1:(at ^ 1) + 1]
        at >>= 1
    return found


def _leaf(row: dict) -> str:
    fields = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _manifest(rows: list[dict]) -> dict:
    """doc_id to (leaf, subroot, root, proof) by building each tree in plain Python."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault((row["lang"] is not None, (row["lang"] or "").encode()), []).append(row)
    trees = [(members, _pairs_up([_leaf(r) for r in members])) for _, members in sorted(groups.items())]
    upper = _pairs_up([levels[-1][0] for _, levels in trees])
    return {row["doc_id"]: (levels[0][at], levels[-1][0], upper[-1][0],
                            _hash("".join(_siblings(levels, at) + _siblings(upper, tree))))
            for tree, (members, levels) in enumerate(trees) for at, row in enumerate(members)}


@pytest.mark.parametrize("block_levels", [2, 12])
def test_manifest_equals_trees_built_in_python(spark, docs, scratch, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    table = docs.withColumn("n_chars", F.length("text").cast("bigint")).union(
        docs.limit(1).selectExpr("999", "'é'", "'zz'", "source", "size", "score", "null"))
    table.write.parquet(f"{scratch}/documents.parquet")
    rows = [r.asDict() for r in table.collect()]
    expected = _manifest(rows)
    found = queries.document_manifest(spark, scratch).collect()
    assert len(found) == len(rows)
    chars = {r["doc_id"]: r["n_chars"] for r in rows}
    for row in found:
        assert (row["leaf"], row["subroot"], row["root"], row["proof_sha256"]) == expected[row["doc_id"]]
        changed = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and chars[row["doc_id"]] is not None
        assert row["verified"] == (row["folded_root"] == row["root"]) == (not changed)


def test_manifest_of_odd_tables(spark, docs, empty):
    columns = ["doc_id", "text"]
    assert merkle.merkle_manifest(empty, columns, "doc_id", "lang").count() == 0
    one = merkle.merkle_manifest(docs.limit(1), columns, "doc_id", "lang").first()
    assert one["leaf"] == one["subroot"] == one["root"] and bytes(one["path"]) == b""
    copies = docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")).crossJoin(spark.range(5).select("id"))
    rows = merkle.merkle_manifest(copies, columns, "doc_id", "lang").collect()
    assert len(rows) == 5 and all(merkle.fold(r["leaf"], bytes(r["path"])) == r["root"] for r in rows)


def test_curve_visits_neighbours():
    for bits, axes in [(3, 2), (2, 3), (1, 4)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = [key.tobytes() for key in clusters.hilbert_key(cells, bits)]
        assert len(set(keys)) == len(cells)
        walk = cells[np.array(sorted(range(len(cells)), key=keys.__getitem__))]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def _cluster(rows: list[tuple[int, np.ndarray]], k: int) -> dict:
    points = np.array([p for _, p in rows])
    order = sorted(range(len(rows)), key=lambda i: _hash(f"1:{rows[i][0]}"))
    centroids = points[order[:k]].copy()
    for round_ in range(4):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if round_ < 3:
            for c in set(cluster):
                centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    best = distances.min(axis=1)
    return {row[0]: (int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), _hash(",".join(map(str, centroids[c]))))
            for row, c, d in zip(rows, cluster, best)}


@pytest.mark.parametrize("count", [1500, 9])
def test_clusters_equal_plain_rounds(spark, scratch, count):
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 64))
    points = [centres[i % 20] + 0.2 * random.normal(size=64) for i in range(count)]
    points += points[:1] * 700  # copies of one vector
    odd = [None, [0.5] * 63, [float("nan")] * 64, [None] + [1.0] * 63, [float("inf")] * 64, [1e300] * 64, []]
    rows = [(i, p.tolist(), 5) for i, p in enumerate(points)] + [(9000 + i, p, 5) for i, p in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int").write.parquet(f"{scratch}/embeddings.parquet")
    expected = _cluster([(i, np.floor(p * 64).astype(int)) for i, p in enumerate(points)], 16)
    found = queries.clustered_vectors(spark, scratch).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(points)


def test_boxes_rule_out_far_centroids():
    points = np.array([[0.0, 0.0], [2.0, 1.0]])
    centroids = np.array([[50.0, 50.0], [1.0, 0.0], [1.0, 0.0], [-40.0, 0.0]])
    found, distance = clusters.nearest_centroids(points, points.min(axis=0), points.max(axis=0), centroids)
    assert found.tolist() == [1, 1] and distance.tolist() == [1, 2]


def test_no_vectors_no_clusters(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


# Notices made up for this test.
NOTICES = [
    (1, "Licensed under CC BY-NC 4.0.\nAll  rights\treserved, all rights reserved!"),
    (2, "the GNU Lesser General\nPublic License; cc-by cc by cc by"),
    (3, "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0 */\n# spdx-license-identifier: GPL-2.0 WITH Classpath-exception-2.0"),
    (4, "SPDX-License-Identifier:"), (5, "allé rights reserved, occ by"), (6, None), (7, ""), (8, "word " * 300_000 + "cc by"),
]


def test_base_notices_equal_a_word_by_word_search(spark, scratch):
    spark.createDataFrame(NOTICES, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    phrases = {tuple(phrase.split()): label for phrase, label in licenses.BASE_PHRASES.items()}
    found = {row["doc_id"]: row for row in queries.document_licenses(spark, scratch).collect()}
    assert len(found) == len(NOTICES)
    for doc_id, text in NOTICES:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for at in range(len(words)) for phrase, label in phrases.items()
                  if tuple(words[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        row = found[doc_id]
        assert row["n_words"] == len(words) and row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert found[3]["labels"] == "apache-2.0,gpl-2.0,gpl-3.0-only,mit" and found[3]["score"] == pytest.approx(0.35)
    assert found[1]["labels"] == "cc-by,cc-by-nc,reserved" and found[1]["score"] == 1


@pytest.mark.parametrize("text, tokens, score", [
    ("MIT", ["mit"], 0.1), ("MIT OR", ["mit"], 0.1), ("gpl-2.0 and mit or cc0-1.0", ["gpl-2.0", "and", "mit", "or", "cc0-1.0"], 0.0),
    ("gpl-2.0 AND (mit OR cc0-1.0)", ["gpl-2.0", "and", "(", "mit", "or", "cc0-1.0", ")"], 0.7),
    ("GPL-2.0 WITH x-exception OR Unheard-Of more words", ["gpl-2.0", "with", "x-exception", "or", "unheard-of"], 0.35),
    ("((MIT)", ["(", "(", "mit", ")"], 0.1), (") MIT", [], None), ("OR MIT", [], None)])
def test_expressions(text, tokens, score):
    assert licenses.expression_tokens(text.encode()) == tokens
    if tokens:
        assert licenses.evaluate(tokens) == pytest.approx(score)


def test_scan_keeps_other_columns(spark, docs, empty):
    found = licenses.scan_licenses(docs)
    assert found.count() == docs.count() and {"doc_id", "lang", "size", "score", "labels"} <= set(found.columns)
    assert len(found.columns) == len(set(found.columns)) and licenses.scan_licenses(empty).count() == 0
