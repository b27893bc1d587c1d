"""Pack documents into training sequences beside texts that resemble them.

The whole table is first sorted by each document's two most telling terms, weighed by how many
documents of the table hold them, so documents that share such terms lie together wherever they were
stored. Every task cuts its part of that order into shards and builds a BM25 inverted index over each
shard's token ids. The document that opens a window is its seed: the unused neighbours that the index
ranks highest for it fill the window. The last of them is cut where the window ends, and its rest
opens the next one, so nothing is padded on the way. What remains at the end of a task is cut into
sequences whose lengths are powers of two, which need no padding either.

A seed is compared with the documents of its own shard. A relative whose two most telling terms are
others usually lies in another shard and is not found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panel_analytics.llm.storage import persist, task_count
from panel_analytics.llm.tokens import encoder_for, tokenizer_json

_SHARD_DOCS = 1_024
_SHARD_TOKENS = 4 << 20
_QUERY_TERMS = 24
_SATURATION, _LENGTH_SHARE = 1.2, 0.75
_BATCH_BYTES = 8 << 20
# What BM25 gives a term's second occurrence in a document of mean length, as a factor.
_REPEATED = 2 * (_SATURATION + 1) / (2 + _SATURATION)
# Rows of the term counts that hold the number of documents and of ids instead.
_DOCS, _IDS = -1, -2


class ShardIndex:
    """BM25 postings over the token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray]):
        count = len(docs)
        lengths = np.array([len(d) for d in docs])
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * count + np.repeat(np.arange(count), lengths),
                                return_counts=True)
        term, self.docs = keys // count, keys % count
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        held = np.diff(np.append(starts, len(term)))  # documents with the term
        rarity = np.log1p((count - held + 0.5) / (held + 0.5))
        norm = _SATURATION * (1 - _LENGTH_SHARE + _LENGTH_SHARE * lengths / max(lengths.mean(), 1))
        self.weights = np.repeat(rarity, held) * times * (_SATURATION + 1) / (times + norm[self.docs])
        self.spans = np.repeat(np.stack([starts, starts + held], axis=1), held, axis=0)
        self.count = count
        # The postings again, by document. Small numbers sort much faster.
        self.by_doc = np.argsort(self.docs.astype(np.min_scalar_type(count)), kind="stable")
        self.first = np.searchsorted(self.docs[self.by_doc], np.arange(count + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of every document for the terms that tell most about ``doc``."""
        mine = self.by_doc[self.first[doc]:self.first[doc + 1]]
        mine = mine[np.argsort(-self.weights[mine], kind="stable")[:_QUERY_TERMS]]
        spans = [slice(a, b) for a, b in self.spans[mine].tolist()]
        if not spans:
            return np.zeros(self.count)
        return np.bincount(np.concatenate([self.docs[s] for s in spans]),
                           np.concatenate([self.weights[s] for s in spans]), self.count)


def packing_order(docs: list[np.ndarray], filled: int, window: int) -> list[int]:
    """Order in which documents fill windows, the first of which already holds ``filled`` tokens."""
    index, unused = ShardIndex(docs), np.ones(len(docs), dtype=bool)
    order: list[int] = []
    scores, at, following = None, filled, 0
    while len(order) < len(docs):
        chosen = -1
        if scores is not None:
            scores[~unused] = 0
            chosen = int(scores.argmax())
        if chosen < 0 or scores[chosen] <= 0:  # no seed yet, or no neighbour left
            while not unused[following]:
                following += 1
            chosen = following
        order.append(chosen)
        unused[chosen] = False
        end = at + len(docs[chosen])
        if scores is None or end // window > at // window:
            scores = index.scores(chosen) if end % window else None
        at = end
    return order


def _repeats(ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which ids occur again later; ``last`` is scratch space with a place for every id."""
    at = np.arange(len(ids))
    last[ids] = at
    return last[ids] != at


def telling_terms(ids: np.ndarray, rarity: np.ndarray, last: np.ndarray) -> int:
    """The two ids that tell most about a document, as one number to sort by."""
    weights = rarity[ids]
    weights[_repeats(ids, last)] *= _REPEATED
    first = ids[weights.argmax()]
    weights[ids == first] = 0
    return int(first) << 32 | int(ids[weights.argmax()])


def _encoded(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int, code: str) -> DataFrame:
    """Rows of doc_id and ids, the last of which is ``end_id``, as numbers of type ``code``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(vocabulary), np.array([end_id], code).tobytes()
        for batch in batches:
            start, ids, held = 0, [], 0
            for at, found in enumerate(encoder.encode(batch.column(1)), 1):
                ids.append(np.frombuffer(found, "<u4").astype(code).tobytes() + end)
                held += len(ids[-1])
                if held > _BATCH_BYTES or at == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:at], pa.array(ids, pa.binary())], names=["doc_id", "ids"])
                    start, ids, held = at, [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(encode, f"doc_id {kind}, ids binary")


def _gathered(encoded: DataFrame, code: str, size: int) -> DataFrame:
    """The same rows, sorted over the whole table by their telling terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, docs, total = np.zeros(size, np.int64), np.zeros(size, np.int64), 0, 0
        for batch in batches:
            every = [np.frombuffer(i, code) for i in batch.column(0).to_pylist()]
            if every:
                held += np.bincount(np.concatenate([ids[~_repeats(ids, last)] for ids in every]), minlength=size)
            docs, total = docs + len(every), total + sum(map(len, every))
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [_DOCS, _IDS])),
                                          pa.array(np.append(held[terms], [docs, total]))], names=["term", "held"])

    counts = encoded.select("ids").mapInArrow(count, "term bigint, held bigint").groupBy("term").agg(F.sum("held").alias("held"))
    found = {row["term"]: row["held"] for row in counts.collect()}
    n_docs, n_ids = found.pop(_DOCS, 0), found.pop(_IDS, 0)
    terms, held = np.array(list(found), np.int64), np.array(list(found.values()), np.int64)
    rarity = np.zeros(size)
    # A term of one document relates it to no other. Of equally rare ones, the highest id counts.
    rarity[terms] = np.where(held > 1, np.log1p(n_docs / np.maximum(held, 1)) + 1e-9 * terms, 0)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(size, np.int64)
        for batch in batches:
            keys = [telling_terms(np.frombuffer(i, code), rarity, last) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=["doc_id", "ids", "terms"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    keyed = encoded.mapInArrow(key, f"doc_id {kind}, ids binary, terms bigint")
    shards = max(-(-n_docs // _SHARD_DOCS), -(-n_ids // _SHARD_TOKENS), 1)
    # The hash splits terms that very many documents share among tasks.
    order = ["terms", F.xxhash64("doc_id")]
    return (keyed.repartitionByRange(min(shards, task_count(encoded.sparkSession)), *order)
            .sortWithinPartitions(*order).select("doc_id", "ids"))


def pack_documents(docs: DataFrame, end_id: int, window: int = 2_048, id_col: str = "doc_id",
                   text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's ids before it), length,
    doc_tokens, sequence_id, offset (within the sequence) and ids (little-endian unsigned 32-bit).

    A document's ids are those of its text and ``end_id``; each lies in exactly one piece. Sequences
    hold ``window`` ids, but for at most log2(window) shorter ones per task whose lengths are powers of
    two. NULL texts count as empty. Repeated rows and NULL ids are packed like any other. Other columns
    are ignored. An empty table gives an empty result. The documents' ids are stored once in the shared
    folder.
    """
    vocabulary = tokenizer_json(tokenizer_path)
    size = max(end_id, *Tokenizer.from_str(vocabulary).get_vocab().values()) + 1
    code = "<u2" if size <= 1 << 16 else "<u4"
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        open_window: list[tuple] = []  # pieces (id, start, ids, doc_tokens) of the window being filled
        filled, rows, held = 0, [], 0
        shard: list[tuple] = []
        id_type = None

        def emit() -> pa.RecordBatch:
            nonlocal rows, held
            columns = list(zip(*rows))
            rows, held = [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:6]),
                 pa.array(columns[6], pa.binary())], names=["doc_id", *names, "ids"])

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence, held
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            held += 4 * offset
            sequence += 1

        def fill() -> Iterator[pa.RecordBatch]:
            nonlocal open_window, filled, shard
            for at in packing_order([ids for _, ids in shard], filled, window):
                doc_id, ids = shard[at]
                start = 0
                while start < len(ids):
                    piece = ids[start:start + window - filled]
                    open_window.append((doc_id, start, piece, len(ids)))
                    start += len(piece)
                    filled += len(piece)
                    if filled == window:
                        close(open_window)
                        open_window, filled = [], 0
                        if held > _BATCH_BYTES:
                            yield emit()
            shard = []

        tokens = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard.append((doc_id, np.frombuffer(ids, code).astype("<u4")))
                tokens += len(shard[-1][1])
                if len(shard) == _SHARD_DOCS or tokens >= _SHARD_TOKENS:
                    yield from fill()
                    tokens = 0
        if shard:
            yield from fill()
        while open_window:  # the rest, in sequences of falling powers of two
            room = 1 << (filled.bit_length() - 1)
            filled -= room
            now = []
            while room:
                doc_id, start, ids, total = open_window.pop(0)
                now.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    open_window.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(now[-1][2])
            close(now)
        if rows:
            yield emit()

    encoded = persist(_encoded(docs, id_col, text_col, vocabulary, end_id, code), "packing-ids")
    return _gathered(encoded, code, size).mapInArrow(
        pack, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names) + ", ids binary")
