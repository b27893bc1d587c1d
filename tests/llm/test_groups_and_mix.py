"""SimHash groups, components and source mixes against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from panel_analytics.llm import components, mixing, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(count, links):
    parent = list(range(count))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(docs, empty):
    rows = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    prints = [brute_fingerprint(text) for _, text in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = {(rows[i][0], prints[i], rows[root][0]) for i, root in enumerate(roots(len(rows), links))}
    found = simhash.near_duplicate_groups(docs).collect()
    assert {(r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in found} == expected
    assert len(found) == len(rows)
    assert simhash.near_duplicate_groups(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root for _, _, root in expected})


@pytest.mark.parametrize("rows", [20_000, 40])
def test_anchors_miss_no_pair(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "_GROUP_ROWS", rows)  # 40: most anchors are cut into parts
    random = np.random.default_rng(1)
    base = random.integers(0, 2 ** 64, 60, dtype=np.uint64)
    values = [int(b) for b in base]
    for b in base:
        for flips in (1, 2, 3, 4, 5):
            mask = sum(1 << int(i) for i in random.choice(64, flips, replace=False))
            values.append(int(b) ^ mask)
    values += [int(base[0]) ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    values = sorted(set(values))
    links = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    frame = spark.createDataFrame([(v - 2 ** 64 if v >= 2 ** 63 else v,) for v in values], "fingerprint bigint")
    at = {v: i for i, v in enumerate(values)}
    found = [(at[r["a"] % 2 ** 64], at[r["b"] % 2 ** 64]) for r in simhash.near_links(frame).collect()]
    assert roots(len(values), found) == roots(len(values), links)


def test_components_of_paths_stars_and_noise(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (301, 300), (302, 301)]
    found = {r["node"]: r["root"] for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == ({i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 50)} | {301: 300, 302: 300})
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_mix_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and mixed.columns.count("size") == 1
    sizes = {}
    for r in docs.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(WORD.findall(r["text"] or ""))
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        level = (total - sum(2 * sizes[s] for s in capped)) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    target = {s: 2 * sizes[s] if s in capped else level * weight[s] for s in order}
    for source in order:
        own = [r for r in rows if r["source"] == source]
        assert all(abs(r["target"] - target[source]) < 1e-6 * total and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[source]) <= 1
    again = {(r["doc_id"], r["taken"]) for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}
    texts = {r["doc_id"]: r["text"] for r in rows}
    copies = Counter(r["doc_id"] for r in mixing.repeat_documents(mixed).collect() if r["text"] == texts[r["doc_id"]])
    assert copies.total() == mixing.repeat_documents(mixed).count()
    assert all(abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 for r in rows)
    assert mixing.mix_sources(empty).count() == 0
