"""Web archives written and read as a table of payload chunks.

Payloads are compressed, hashed and read back chunk by chunk, so a record
larger than a task's memory passes through.  Tasks write their own files to
shared storage; only files in the returned list count, so a lost or repeated
task leaves nothing in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.llm.staging import staged

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-record:"
CHUNK_COLUMNS = (
    "id long, record_type string, uri string, refers_to long, chunk int, data binary, "
    "bytes_so_far long, digest_so_far string, payload_bytes long, last boolean"
)


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _chunks(buffer: pa.Buffer | None, size: int) -> Iterator[memoryview]:
    view = memoryview(buffer or b"")
    for k in range(0, len(view), size):
        yield view[k:k + size]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_base32(hashlib.sha1(memoryview(p.as_buffer() or b""))) for p in batch.column(1)]
        sizes = pa.array([len(p.as_buffer() or b"") for p in batch.column(1)], pa.int64())
        yield pa.record_batch({"id": batch.column(0), "print": batch.column(2), "size": sizes, "digest": pa.array(found, pa.string())})


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = [f"{k}: {str(v).translate({10: '%0A', 13: '%0D'})}" for k, v in fields if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _write(folder: str, date: str, chunk_bytes: int, file_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one task's records; yields path and record count of each finished file."""
    store, root = _open_store(folder)
    out, path, records = None, "", 0
    for batch in batches:
        for key, uri, first, payload in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
            if out is None:
                store.create_dir(root, recursive=True)
                path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(path, compression=None)
            body, digest = payload.as_buffer(), hashlib.sha1()
            for chunk in _chunks(body, chunk_bytes):
                digest.update(chunk)
            length = len(body or b"")
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
            name = f"<{ID_PREFIX}{key}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>"
            pack = zlib.compressobj(1, wbits=31)
            out.write(pack.compress(_header([
                ("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", name), ("WARC-Date", date),
                ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
                ("WARC-Refers-To", None if first is None else f"<{ID_PREFIX}{first}>"), ("WARC-Profile", None if first is None else PROFILE),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + (length if first is None else 0)),
            ]) + http))
            for chunk in _chunks(body if first is None else None, chunk_bytes):
                out.write(pack.compress(chunk))
            out.write(pack.compress(b"\r\n\r\n") + pack.flush())
            records += 1
            if out.tell() >= file_bytes:
                out.close()
                out = None
                yield pa.record_batch({"path": pa.array([path]), "records": pa.array([records])})
    if out is not None:
        out.close()
        yield pa.record_batch({"path": pa.array([path]), "records": pa.array([records])})


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html",
                   least_revisit_bytes: int = 0, chunk_bytes: int = 1 << 20, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a WARC record per row into new ``.warc.gz`` files of ``folder``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is a ``response``; the others become ``revisit``
    records that refer to it and hold no payload.  A null payload is empty; a
    row with a null id is always a response.  Rows that repeat an id are
    written once each, with their own payloads.  Returns the written files
    (``path``, ``records``).
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(uri_column).cast("string").alias("uri"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("print", F.xxhash64("payload"))
    digests = staged(
        rows.where("id is not null").select("id", "payload", "print").mapInArrow(_digests, "id long, print long, size long, digest string")
        .where(F.col("size") >= least_revisit_bytes), "digests",
    )
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Staged, so that Spark moves the payloads only if there are too many copies to broadcast.
    revisits = staged(digests.join(first, "digest").where("id <> first").select("id", "print", "first").distinct(), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows.join(revisits, ["id", "print"], "left").select("id", "uri", "first", "payload").mapInArrow(
        partial(_write, folder, date, chunk_bytes, file_bytes), "path string, records long"
    )
    return staged(written, "archives")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the next empty line, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def _record_id(name: str | None) -> int | None:
    inner = (name or "").strip("<>")
    return int(inner.removeprefix(ID_PREFIX)) if inner.startswith(ID_PREFIX) else None


def _read_file(folder: str, path: str, chunk_bytes: int, payloads: bool) -> Iterator[tuple]:
    store, _ = _open_store(folder)
    with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) as stream:
        while stream.readline():  # the version line
            fields = _fields(stream)
            before, http = int(fields["content-length"]), {}
            line = stream.readline()
            head = len(line)
            while (line := stream.readline()).strip():
                head += len(line)
                name, _, value = line.partition(b":")
                http[name.decode().lower()] = value.strip().decode()
            left, length = before - head - len(line), int(http["content-length"])
            about = (_record_id(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), _record_id(fields.get("warc-refers-to")))
            if fields["warc-type"] == "revisit":
                yield *about, 0, None, 0, fields["warc-payload-digest"].removeprefix("sha1:"), length, True
            else:
                digest, done, chunk = hashlib.sha1(), 0, 0
                while True:
                    data = stream.read(min(chunk_bytes, left - done))
                    digest.update(data)
                    done += len(data)
                    yield *about, chunk, data if payloads else None, done, _base32(digest), length, done == left
                    chunk += 1
                    if done == left:
                        break
                    if not data:
                        raise EOFError(f"{path} ends within a record")
            stream.read(4)


def _read(folder: str, chunk_bytes: int, payloads: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            for row in _read_file(folder, path, chunk_bytes, payloads):
                rows.append(row)
                held += len(row[5] or b"")
                if len(rows) >= 5_000 or held >= 8 * chunk_bytes:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = 1 << 20, payloads: bool = True) -> DataFrame:
    """The archives' records as rows of at most ``chunk_bytes`` of payload.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-1, base32) cover the payload up
    to and with the chunk, so a reader can check a record without holding it;
    those of the row marked ``last`` cover all of it.  A revisit is one row with
    the payload digest and ``payload_bytes`` that its record states.  Without
    ``payloads``, ``data`` is null.
    """
    schema = pa.schema([
        ("id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
        ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("payload_bytes", pa.int64()), ("last", pa.bool_()),
    ])
    files = archives.count()
    return archives.select("path").repartition(max(1, files)).mapInArrow(
        partial(_read, folder, chunk_bytes, payloads, schema), CHUNK_COLUMNS
    )
