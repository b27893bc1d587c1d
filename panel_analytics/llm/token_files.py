"""Token ids on disk: frequency-ranked ids in byte-aligned variable-length coding.

A file is a run of blocks of about two million tokens. A block lists its distinct ids by
falling frequency and stores each token as its position in that list, in one to four
little-endian bytes. The byte counts lie apart from the bytes, two bits a token and four
tokens to a control byte, so numpy decodes a block by table lookup, without a loop over
tokens. Because each block carries its own list, one pass over the texts is enough and any
block can be read alone.

Block layout, integers little-endian: header (magic ``TOKB``, documents, tokens, distinct
ids, data bytes; four 64-bit counts), document ids (64-bit), 0/1 marks of known document
ids (8-bit), tokens per document (64-bit), ids by rank (32-bit), control bytes, data bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panel_analytics.llm.storage import attempt_path, open_filesystem, persist, task_count
from panel_analytics.llm.tokens import encoder_for, tokenizer_json

_HEADER = struct.Struct("<4s4q")
_BLOCK_TOKENS = 1 << 21
_BATCH_BYTES = 16 << 20
_MANIFEST = ("shard int, block int, path string, offset bigint, length bigint, "
             "n_docs bigint, n_tokens bigint")
# Byte counts of the four tokens of each control byte, lowest bits first.
_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def pack_block(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """One block holding documents of ``counts`` tokens each, ``ids`` being all their tokens."""
    frequency = np.bincount(ids, minlength=1)
    by_rank = np.argsort(-frequency, kind="stable")[:np.count_nonzero(frequency)].astype("<u4")
    rank_of = np.zeros(len(frequency), dtype="<u4")
    rank_of[by_rank] = np.arange(len(by_rank), dtype="<u4")
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    quads[:len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(1, dtype=np.uint8)
    return b"".join((
        _HEADER.pack(b"TOKB", len(counts), len(ids), len(by_rank), len(data)),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
        np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes(),
        np.array(counts, dtype="<i8").tobytes(),
        by_rank.tobytes(), control.tobytes(), data.tobytes()))


def unpack_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, tokens per document and all token ids of a block."""
    magic, n_docs, n_tokens, n_ids, n_data = _HEADER.unpack_from(block)
    if magic != b"TOKB":
        raise ValueError("not a token block")
    at = _HEADER.size

    def take(dtype: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(block, dtype=dtype, count=n, offset=at)
        at += part.nbytes
        return part

    doc_ids, known, counts = take("<i8", n_docs), take("u1", n_docs), take("<i8", n_docs)
    by_rank, control, data = take("<u4", n_ids), take("u1", -(-n_tokens // 4)), take("u1", n_data)
    lengths = _LENGTHS[control].reshape(-1)[:n_tokens]
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[start].astype(np.uint32) if n_tokens else np.zeros(0, np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= data[start[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return [int(d) if k else None for d, k in zip(doc_ids, known)], counts, by_rank[ranks]


def write_token_files(docs: DataFrame, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, write the ids in ascending document order.

    Returns the manifest, one row per block (shard, block, path, offset, length, n_docs,
    n_tokens); it lists the committed files and is what ``read_token_files`` takes.

    NULL texts count as empty and hold the end id alone. NULL document ids come first.
    Repeated ids or rows are all kept, next to one another. Other columns are ignored.
    An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    vocabulary = tokenizer_json(tokenizer_path)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_for(vocabulary)
        shard, path, out, rows = TaskContext.get().partitionId(), None, None, []
        doc_ids: list[int | None] = []
        pending: list[bytes] = []
        size = 0

        def flush() -> None:
            nonlocal doc_ids, pending, size, out, path
            if out is None:
                path = attempt_path(folder, ".tok")
                system, inner = open_filesystem(path)
                system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(inner, compression=None)
            ids = np.frombuffer(b"".join(pending), dtype="<u4")
            block = pack_block(doc_ids, [len(p) // 4 for p in pending], ids)
            rows.append((shard, len(rows), path, out.tell(), len(block), len(doc_ids), len(ids)))
            out.write(block)
            doc_ids, pending, size = [], [], 0

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                pending.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= _BLOCK_TOKENS:
                    flush()
        if pending:
            flush()
        if out is not None:
            out.close()
            names = [field.split()[0] for field in _MANIFEST.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
                [("shard", pa.int32()), ("block", pa.int32()), ("path", pa.string())]
                + [(n, pa.int64()) for n in names[3:]]))

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    return persist(ordered.mapInArrow(write, _MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (tokens of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    shards = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = manifest.join(shards, "shard").select(
        "path", "offset", "length",
        (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"))

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_filesystem(block["path"])
            with system.open_input_file(path) as file:
                doc_ids, counts, ids = unpack_block(file.read_at(block["length"], block["offset"]))
            ends = np.cumsum(counts)
            starts = ends - counts
            first = 0
            while first < len(doc_ids):  # small batches, however long the block
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BATCH_BYTES // 4)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[first:last], pa.int64()),
                    pa.array(starts[first:last] + block["start"]), pa.array(counts[first:last]),
                    pa.array([ids[s:e].tobytes() for s, e in zip(starts[first:last], ends[first:last])],
                             pa.binary())], schema=schema)
                first = last

    return blocks.repartition(task_count(spark)).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
