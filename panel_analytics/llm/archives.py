"""WARC archives: one gzip member per record, repeated payloads stored once.

The reader splits every file into byte ranges. A task looks for the gzip signature in its
range, decodes the start of each candidate to see whether it is a record, and from the first
one on reads member after member. It owns the records that start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panel_analytics.llm.storage import attempt_path, open_filesystem, persist, task_count

_SIGNATURE = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_URN = "urn:record:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(row: dict, date: str) -> bytes:
    """One record as a gzip member: the HTTP response, or its headers alone for a revisit."""
    payload, first = row["payload"] or b"", row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": None if row["id"] is None else f"<{_URN}{row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", row["url"] or "") or None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": None if first is None else f"<{_URN}{first}>",
        "WARC-Profile": None if first is None else _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 100,
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row and return the files, rows of (path, length).

    Among records whose payloads are equal and at least ``min_revisit_bytes`` long, the one with the
    smallest id holds the payload and the others refer to it. NULL payloads count as empty, a
    NULL url or id leaves its header out, and rows that repeat the smallest id hold the payload
    too. Payloads reach only the task that writes them, so one payload that fills a third of
    the table is written by many tasks. An empty table gives no files.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = persist(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                     .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                     "archive-repeats")
    marked = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first"))).drop("first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = attempt_path(folder, ".warc.gz")
                    system, inner = open_filesystem(path)
                    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(inner, compression=None)
                out.write(_member(row, date))
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([length], pa.int64())],
                                             names=["path", "length"])

    return persist(marked.mapInArrow(write, "path string, length bigint"), "archive-files")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The (path, length) of every ``.warc.gz`` file in a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("path", "length"))


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in [start, end) does."""
    while start < end:
        data = file.read_at(_READ_BYTES + 2, start)  # a signature may straddle two reads
        at = data.find(_SIGNATURE)
        while at >= 0 and start + at < end:
            try:
                head = zlib.decompressobj(31).decompress(file.read_at(_READ_BYTES, start + at), 512)
                if re.match(rb"WARC/\d\.\d\r\n[\w-]+:", head):
                    return start + at
            except zlib.error:
                pass  # the signature occurred by chance inside a member
            at = data.find(_SIGNATURE, at + 1)
        start += _READ_BYTES
    return None


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start in [start, end), decompressed; the last may end beyond."""
    at = first_record(file, start, end)
    data = b""
    read = at
    while at is not None and at < end:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                data = file.read_at(_READ_BYTES, read)
                read += len(data)
                if not data:
                    raise ValueError(f"the archive ends inside the record at byte {at}")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        yield b"".join(parts)
        at = read - len(data)


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with a space continues the one before."""
    joined = re.sub(r"\r?\n[ \t]+", " ", lines.decode(errors="replace"))
    parts = (line.partition(":") for line in re.split("\r?\n", joined)[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in parts if colon}


def _digest_agrees(payload: bytes, declared: str) -> bool:
    """Whether ``algorithm:value``, in base 16 or 32, is the payload's digest; unknown algorithms pass."""
    name, _, value = declared.partition(":")
    try:
        found = hashlib.new(name.lower().replace("-", ""), payload).digest()
    except (TypeError, ValueError):
        return True
    return value.lower().rstrip("=") in (found.hex(), base64.b32encode(found).decode().lower().rstrip("="))


def parse_record(record: bytes) -> tuple:
    """A record's values, in the order of the columns that ``read_archives`` returns.

    The payload is what follows the HTTP headers, or the whole block of a record without any, such as
    ``warcinfo``. It is held against the declared digest unless it was cut short or stored in
    transfer coding, since writers then differ in what they digest.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    payload, http = rest[:int(fields["content-length"])], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(lines)
    kind, declared = fields["warc-type"].lower(), fields.get("warc-payload-digest", "")
    name, refers_to = (fields[f].strip("<>") if f in fields else None for f in ("warc-record-id", "warc-refers-to"))
    length, digest = len(payload), None
    if kind == "revisit":  # the payload is in another record
        length = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
        digest = declared.removeprefix("sha256:") if re.fullmatch("sha256:[0-9a-f]{64}", declared) else None
        payload = None
    else:
        digest = hashlib.sha256(payload).hexdigest()
        whole = "warc-truncated" not in fields and "transfer-encoding" not in http
        if declared not in ("", f"sha256:{digest}") and whole and not _digest_agrees(payload, declared):
            raise ValueError(f"payload of {name} differs from its digest")
    number = lambda urn: int(urn.removeprefix(_URN)) if re.fullmatch(_URN + r"-?\d+", urn or "") else None
    return (number(name), fields.get("warc-target-uri"), kind, number(refers_to), length, digest, payload,
            name, refers_to)


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the files, whoever wrote them: id, url, record_type, refers_to, payload_bytes,
    payload_digest (hex SHA-256), payload, record_id and refers_to_record.

    The last two are the names that records have in the archive; id and refers_to are the numbers in
    names given by ``write_archives``, else NULL. A revisit has no payload; its payload_bytes and
    payload_digest are those it declares, NULL where it doesn't.
    """
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary()),
                        ("record_id", pa.string()), ("refers_to_record", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for part in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_filesystem(part["path"])
            with system.open_input_file(path) as file:
                for record in records_in_range(file, part["start"], min(part["start"] + split_bytes, part["length"])):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint"))
    ranges = files.where("length > 0").select("path", "length", F.explode(starts).alias("start"))
    return ranges.repartition(task_count(spark)).mapInArrow(
        read, "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary, record_id string, refers_to_record string")
