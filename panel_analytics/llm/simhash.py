"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Two 64-bit fingerprints that differ in at most four bits differ, cut into parts of 22, 22 and
20 bits, in at most one bit of the first, or one of the second, or none of the third. In the
22-bit parts the anchors are the words of a covering code: the Hamming code of length 15 with
7 free bits, every value lying within one bit of exactly one anchor, its own. A fingerprint is
sent to each anchor that can own a value one bit from its own (all within the covering radius
plus one), so both fingerprints of a pair meet at the anchor of either. In the last part every
value is its own anchor. At each anchor, all fingerprints are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.components import connected_components, spanning_stars
from panel_analytics.llm.storage import persist

MAX_DISTANCE = 4
_PARTS = ((0, 22, 1), (22, 22, 1), (44, 20, 0))  # first bit, bits, differing bits allowed
_CODE_BITS = 15
_GROUP_ROWS = 20_000
_HASHES_AT_ONCE = 1 << 16
_LINKS_AT_ONCE = 1 << 20


def _own_anchors() -> np.ndarray:
    """The Hamming codeword nearest to every 15-bit value: flip the bit its syndrome names."""
    values = np.arange(1 << _CODE_BITS)
    syndrome = np.zeros_like(values)
    for place in range(1, _CODE_BITS + 1):
        syndrome ^= np.where(values >> (place - 1) & 1, place, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


_OWN = _own_anchors()


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, anchor) for each anchor a fingerprint is sent to."""
    who, where = [], []
    for part, (first, bits, allowed) in enumerate(_PARTS):
        value = (fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
        near = value[:, None]
        if allowed:
            near = near ^ np.concatenate([[0], 1 << np.arange(bits)])
            low = (1 << _CODE_BITS) - 1
            near = np.sort((near & ~low) | _OWN[near & low], axis=1)
        new = np.ones(near.shape, dtype=bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        rows, columns = np.nonzero(new)
        who.append(rows)
        where.append(near[rows, columns] | part << 32)
    return np.concatenate(who), np.concatenate(where)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half their XXH64 hashes.

    Words are parted by ASCII white space and only A-Z are lower-cased. Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at:at + _HASHES_AT_ONCE].tolist(), ends[at:at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        hashed, f"doc_id {kind}, fingerprint bigint")


def _links(keys: np.ndarray, values: np.ndarray, sides: np.ndarray, distance: int) -> Iterator[tuple]:
    """Linked values among rows of equal key (rows sorted by key); side 1 and 2 rows of a key
    meet each other only."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    first = np.arange(len(keys))
    lag = 1
    while True:
        first = first[first + lag < len(keys)]
        first = first[keys[first] == keys[first + lag]]
        if not len(first):
            break
        a, b = values[first], values[first + lag]
        near = (np.bitwise_count(a ^ b) <= distance) & (
            (sides[first] == 0) | (sides[first] != sides[first + lag]))
        if near.any():
            found.append((a[near], b[near]))
            held += int(near.sum())
            if held > _LINKS_AT_ONCE:
                found = [spanning_stars(*map(np.concatenate, zip(*found)))]
                held = len(found[0][0])
        lag += 1
    if found:
        yield spanning_stars(*map(np.concatenate, zip(*found)))


def near_links(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values at most ``distance`` apart.

    Of the pairs that meet at an anchor only a spanning forest is returned. An anchor with
    more than 20,000 fingerprints is cut into parts, each pair of parts being a group of its own.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"the anchors are laid out for at most {MAX_DISTANCE} differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at in range(0, len(own), 1 << 13):
                some = own[at:at + (1 << 13)]
                who, where = anchors(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(some[who])],
                                                 names=["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            keys = np.concatenate([[0], np.cumsum(new)])
            for a, b in _links(keys, rows[:, 3].copy().view(np.uint64), rows[:, 2], distance):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 names=["a", "b"])

        rest = np.zeros((0, 4), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            last = np.any(rows[:, :2] != rows[-1, :2], axis=1)
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            rest = rows[cut:]
            if cut:
                yield from linked(rows[:cut])
        if len(rest):
            yield from linked(rest)

    sent = persist(values.select("fingerprint").distinct().mapInArrow(
        spread, "anchor bigint, fingerprint bigint"), "simhash-anchors")
    large = persist(sent.groupBy("anchor").count().where(F.col("count") > _GROUP_ROWS).select(
        "anchor", F.ceil(F.col("count") / (_GROUP_ROWS // 2)).alias("parts")), "simhash-large-anchors")
    # Part p meets part q in group (p, q), p <= q; within a group of two parts only they meet.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.when(F.col("parts") > 1, F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
                      .otherwise(F.array(F.lit(0).cast("bigint"))))
    split = (sent.join(large, "anchor", "left").fillna(1, ["parts"])
             .withColumn("part", part).withColumn("other", other)
             .select("anchor",
                     (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("pair"),
                     F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1)
                     .otherwise(2).cast("bigint").alias("side"), "fingerprint"))
    # A part's own group (p, p) compares its rows; in (p, q) sides 1 and 2 are compared.
    return (split.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents joined by links of at most
    ``distance`` differing bits share the smallest doc_id among them.

    NULL, empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows
    are all returned. A NULL doc_id gets a component like any other but never names one (the
    component_id is NULL if no member has an id). Other columns are ignored. An empty table gives an
    empty result.
    """
    hashed = persist(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    values = persist(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-values")
    stars = persist(connected_components(near_links(values, distance)), "simhash-components")
    rooted = persist(values.join(stars, values["fingerprint"] == stars["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    names = persist(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-names")
    named = persist(rooted.join(names, "root").select("fingerprint", "component_id"), "simhash-named")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id.

    Rows that share an id are one document and leave one row. Rows without an id all stay, since
    nothing could name the one to keep. Only ids are joined, so texts are not shuffled while the
    list of dropped documents is small enough to broadcast.
    """
    groups = persist(near_duplicate_groups(docs, id_col, text_col, shingle_words, distance)
                     .select(F.col("doc_id").alias(id_col), "component_id"), "duplicate-groups")
    dropped = persist(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "dropped")
    repeated = persist(groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
                       .select(id_col), "repeated")
    kept = docs.join(dropped, id_col, "left_anti")
    return kept.join(repeated, id_col, "left_anti").unionByName(
        kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(docs.columns)
