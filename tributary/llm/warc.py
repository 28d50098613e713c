"""WARC archives written and read by Spark tasks, with payloads as chunk rows.

`write_archives` appends one gzip member per record, so an archive can be read
from any record on. `read_chunks` streams each stretch of an archive and
returns a payload as rows of (record, chunk number, bytes), each with the
digest of all bytes so far: no record is ever held whole in memory by it, and a
consumer that keeps only the last chunk of a record has its length and digest.

Archives lie in a folder that every executor can reach: a local path that all
share, or a store that pyarrow opens by URI (hdfs, s3, gs).
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import stored

#: Compressed bytes after which a new stretch of an archive begins; a stretch is read by one task.
STRETCH_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

STRETCHES = "file string, start long, stop long, n_records long"
CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
    "declared_bytes long, chunk_no int, chunk binary, n_bytes long, digest string, is_last boolean"
)


def mark_revisits(pages: DataFrame, id_column: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """Add `digest`, `n_bytes` and `refers_to` to `pages`.

    Of the rows with equal payloads of at least `least_bytes`, the one with the
    largest id is archived in full and the others refer to it. A null payload
    is empty; a row without an id is never a revisit, nor are rows that repeat
    the largest id. The join that finds them moves digests, not payloads.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    marked = pages.withColumns({"digest": F.sha1(body), "n_bytes": F.octet_length(body).cast("long")})
    large = marked.where(F.col("n_bytes") >= least_bytes).select(id_column, "digest")
    kept = large.groupBy("digest").agg(F.max(id_column).alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (
        large.join(kept.where("n > 1").drop("n"), "digest")
        .where(F.col(id_column) < F.col("refers_to"))
        .distinct()
    )
    return marked.join(revisits, [id_column, "digest"], "left")


def write_archives(records: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write `records` as WARC files below `folder`; returns the stretches written.

    `records` has record_id, target_uri, payload (text or binary), digest
    (SHA-1 in hex), n_bytes and refers_to (a record id, or null for a full
    record). Each task writes files of its own; those of a task that failed or
    was repeated are not among the stretches returned, which are stored.
    """
    when = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        out, at, stretches = None, 0, []
        for batch in batches:
            for row in zip(*(batch.column(x) for x in _WRITTEN), strict=True):
                if out is None:
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                if not stretches or at - stretches[-1][0] >= STRETCH_BYTES:
                    stretches.append([at, 0])
                stretches[-1][1] += 1
                for part in _record(when, *row):
                    at += out.write(part)
        if out is not None:
            out.close()
            starts = [s for s, _ in stretches]
            yield pa.RecordBatch.from_pydict({
                "file": [name] * len(starts), "start": starts, "stop": [*starts[1:], at], "n_records": [n for _, n in stretches],
            })

    return stored(records.select(*_WRITTEN).mapInArrow(write, STRETCHES), "warc-stretches")


_WRITTEN = ("record_id", "target_uri", "payload", "digest", "n_bytes", "refers_to")


def _record(when, record_id, target_uri, payload, digest, n_bytes, refers_to) -> Iterator[bytes]:
    """One record as a gzip member, in pieces."""
    full = not refers_to.is_valid
    size = n_bytes.as_py() or 0
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if full else 'revisit'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {when}"]
    if target_uri.is_valid:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in target_uri.as_py()))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if not full:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + (size if full else 0)}", "", ""]
    gzip = zlib.compressobj(1, zlib.DEFLATED, 31)
    yield gzip.compress("\r\n".join(head).encode() + http)
    if full and payload.is_valid:
        body = memoryview(payload.as_buffer())
        for i in range(0, len(body), CHUNK_BYTES):
            yield gzip.compress(body[i : i + CHUNK_BYTES])
    yield gzip.compress(b"\r\n\r\n") + gzip.flush()


class _Members:
    """The uncompressed bytes of an archive from one record on, read as needed."""

    def __init__(self, source, start: int, stop: int):
        self.source, self.left, self.buffer = source, stop - start, b""
        self.raw, self.gzip = b"", zlib.decompressobj(31)
        source.seek(start)

    def more(self) -> bool:
        if self.gzip.eof:
            self.raw, self.gzip = self.gzip.unused_data, zlib.decompressobj(31)
        raw = self.gzip.unconsumed_tail or self.raw
        if not raw:
            raw = self.source.read(min(CHUNK_BYTES, self.left))
            self.left -= len(raw)
        self.raw = b""
        if not raw:
            return False
        self.buffer += self.gzip.decompress(raw, CHUNK_BYTES)
        return True

    def line(self) -> bytes | None:
        while (end := self.buffer.find(b"\n")) < 0:
            if not self.more():
                return None
        line, self.buffer = self.buffer[: end + 1], self.buffer[end + 1 :]
        return line

    def take(self, most: int) -> bytes:
        while not self.buffer:
            if not self.more():
                raise EOFError("an archive ends within a record")
        out, self.buffer = self.buffer[:most], self.buffer[most:]
        return out


def _headers(source: _Members) -> tuple[dict[str, str], int]:
    found, size = {}, 0
    while line := source.line():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def _chunks(source: _Members, with_bytes: bool) -> Iterator[tuple]:
    while (version := source.line()) is not None:
        if not version.startswith(b"WARC/"):
            continue
        head, _ = _headers(source)
        left = int(head["content-length"])
        declared = None
        if head.get("content-type", "").startswith("application/http") and left:
            http, size = _headers(source)
            left -= size
            declared = int(http["content-length"]) if "content-length" in http else None
        same = (
            head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
            head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None, declared,
        )
        digest, n, number = hashlib.sha1(), 0, 0
        while True:
            chunk = source.take(min(left, CHUNK_BYTES)) if left else b""
            left -= len(chunk)
            n += len(chunk)
            digest.update(chunk)
            yield *same, number, chunk if with_bytes else None, n, digest.hexdigest(), not left
            number += 1
            if not left:
                break


def read_chunks(stretches: DataFrame, folder: str, with_bytes: bool = True) -> DataFrame:
    """The payloads of the archives as chunk rows, in order within each record.

    An empty payload has one empty chunk. `n_bytes` and `digest` are those of
    the payload up to and with the chunk; `declared_*` are what the record's
    headers say of the full payload, which a revisit does not hold. Without
    `with_bytes` the chunks themselves are left out.
    """
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    rows, size = [], 0
                    for chunk in _chunks(_Members(source, row["start"], row["stop"]), with_bytes):
                        rows.append(chunk)
                        size += len(chunk[7] or b"")
                        if len(rows) >= 10_000 or size >= 8 * CHUNK_BYTES:
                            yield _batch(names, rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(names, rows)

    # the rows are few and small, but each stands for a stretch of an archive: a task of its own
    return stretches.repartition(max(1, stretches.count())).mapInArrow(read, CHUNKS)


_TYPES = [pa.string()] * 5 + [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=names)
