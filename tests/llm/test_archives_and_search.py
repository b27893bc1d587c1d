"""Archives read back from any split, and vector searches against brute force."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from panel_analytics.llm import archives, cover_tree, multi_index


@pytest.mark.parametrize("split", [97, 5_000, 32 << 20])
def test_archives_round_trip(spark, scratch, split):
    long, signature = "<p>long page</p>" * 20_000, "\x1f\x8b\x08 WARC/1.1"  # looks like a record, made up
    rows = [(1, "http://a", "x" * 99), (2, "http://b", "x" * 99), (5, "u\r\nv", "é" * 50), (4, None, "é" * 50),
            (3, "http://ü", "é" * 50), (6, "c", None), (7, "c", ""), (8, "d", long), (9, "d", signature * 30)]
    rows += [(20 + i, "http://copy", "copy " * 30) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files = archives.write_archives(pages.repartition(3), scratch)
    found = archives.read_archives(spark, files, split_bytes=split).collect()
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, page)
    expected = set()
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first[html] if len(data) >= 100 and first[html] != page else None
        expected.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers,
                      None if refers else data))
    assert {(r["id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
             None if r["payload"] is None else bytes(r["payload"])) for r in found} == expected
    assert len(found) == len(rows)
    assert archives.list_archives(spark, scratch).count() == files.count()


@pytest.mark.parametrize("split", [150, 32 << 20])
def test_archives_of_other_writers(spark, scratch, split):
    # Made-up records as crawlers write them: UUID names, SHA-1 digests in base 32 or none, several types.
    body = b"<p>hello</p>"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n"
    records = [("warcinfo", b"software: crawler\r\n", "application/warc-fields", {}, b"software: crawler\r\n"),
               ("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http; msgtype=request", {}, b""),
               ("response", http + body, "application/http; msgtype=response", {"WARC-Payload-Digest": sha1}, body),
               ("response", http + body, "application/http;msgtype=response", {}, body),
               ("revisit", http, "application/http; msgtype=response",
                {"WARC-Payload-Digest": sha1, "WARC-Refers-To": "<urn:uuid:2>"}, None),
               ("conversion", body, "text/plain", {"WARC-Truncated": "length", "WARC-Payload-Digest": "sha1:OLD"}, body)]
    data = b""
    for at, (kind, block, content, more, _) in enumerate(records):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{at}>", "Content-Type": content, **more,
                  "Content-Length": len(block)}
        head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        data += gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n")
    path = Path(scratch.removeprefix("file:")) / "crawl.warc.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    found = archives.read_archives(spark, archives.list_archives(spark, str(path.parent)), split_bytes=split).collect()
    found.sort(key=lambda r: r["record_id"])
    assert [(r["record_id"], r["record_type"], r["payload"] and bytes(r["payload"])) for r in found] == [
        (f"urn:uuid:{at}", kind, payload and bytes(payload)) for at, (kind, _, _, _, payload) in enumerate(records)]
    assert found[4]["refers_to_record"] == "urn:uuid:2" and {r["id"] for r in found} == {None}
    assert found[2]["payload_digest"] == hashlib.sha256(body).hexdigest()
    with pytest.raises(ValueError, match="differs"):
        archives.parse_record(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: " + sha1.encode()
                              + b"\r\nContent-Length: 1\r\n\r\nx\r\n\r\n")


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    points = random.normal(size=(900, 16)) + 4 * random.normal(size=(6, 16))[np.arange(900) % 6]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist(), 1) for i in range(60)]
    odd = [(2000, None, 1), (2020, [0.0] * 16, 1), (2040, [float("nan")] * 16, 1), (2060, [None] + [1.0] * 15, 1),
           (2080, [float("inf")] * 16, 1)]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score int"), rows + odd[1:2]


def test_highest_inner_products_are_exact(spark, vectors):
    frame, usable = vectors
    ids, points = np.array([r[0] for r in usable]), np.floor(np.array([r[1] for r in usable]) * 64)
    expected = []
    for at in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[at]
        scores[at] = -np.inf
        best = np.lexsort((ids, -scores))[:20]
        expected += [(int(ids[at]), rank + 1, int(ids[b]), int(scores[b])) for rank, b in enumerate(best)]
    found = cover_tree.top_inner_products(frame, F.col("vec_id") % 20 == 0, 20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = cover_tree.top_inner_products(frame.where("vec_id < 3"), F.col("vec_id") == 0, 20)
    assert few.count() == 2 and cover_tree.top_inner_products(frame.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_dual_trees_prune_clustered_points():
    random = np.random.default_rng(4)
    points = np.repeat(random.normal(size=(20, 8)) * 500, 300, axis=0) + random.normal(size=(6000, 8))
    search = cover_tree.DualSearch(points[::20], np.arange(0, 6000, 20), points, np.arange(6000), 10)
    search.run()
    assert search.compared < 0.5 * 300 * 6000


def test_nearest_vectors_reach_their_recall(spark, vectors):
    frame, usable = vectors
    usable = [r for r in usable if any(r[1])]
    ids, points = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    found = {}
    for r in multi_index.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        distances = np.sqrt(((points - points[at]) ** 2).sum(1))
        assert all(abs(distances[ids == v][0] - s) < 1e-12 for v, s in found[int(ids[at])].items())
        distances[at] = np.inf
        best = np.lexsort((ids, distances))[:10]
        hits += sum(int(ids[b]) in found[int(ids[at])] for b in best)
        total += len(best)
    assert hits >= 0.9 * total
    assert multi_index.nearest_vectors(frame.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_ties_survive_rounding_of_the_bound():
    query, entries = np.ones((1, 3)), np.array([[0.0] * 3, [1.0] * 3])
    search = cover_tree.DualSearch(query, np.array([9]), entries, np.array([1, 2]), 1)
    search.scores[:], search.found[:] = 3, 5  # an equal score of a larger id was found before
    tree = cover_tree.build(query, 32)
    search._seeded[id(tree)] = 0
    search._visit(tree, cover_tree.build(entries, 128))
    assert search.found.tolist() == [[2]]
