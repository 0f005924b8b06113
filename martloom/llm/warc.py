"""WARC archives as a table of record chunks.

Payloads travel as rows of record identifier and chunk number, so no oversized record is
ever held whole: the writer streams the chunks of a record into its archive, and the
reader gives them back chunk by chunk, each with the digest of the payload up to there.
Records whose payload was archived already are written as revisits that refer to it.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.tables import saved

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
PREFIX = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "record_id string, uri string, record_type string, refers_to string, chunk int, data binary, payload_bytes bigint, payload_digest string, last boolean"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_archives(records: DataFrame, folder: str, id_col: str, uri_col: str, payload_col: str, least_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write every row as a WARC record to gzipped archives under folder; (path, records) of the archives.

    Of rows with equal payloads of at least least_revisit bytes, the one with the smallest
    id is the response and the others revisit it. A NULL payload is empty; text is written
    in UTF-8. Repeated rows are written once each; those with the smallest id are all
    responses. A NULL address is replaced by the record's own name; a NULL id is the name's
    empty part. Only listed archives count: those of failed tasks are not listed.
    """
    rows = records.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(uri_col).cast("string").alias("uri"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "same": F.sha2("payload", 256), "digest": F.unhex(F.sha1("payload"))})
    repeated = (
        rows.where(F.col("size") >= least_revisit).groupBy("same")
        .agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    known = rows.join(repeated, "same", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("order")) & (F.col("size") >= least_revisit)
    final = F.when(revisit, F.lit(0)).otherwise(F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk_bytes).cast("int"))
    # Only chunk numbers are multiplied out; each chunk is then cut from the one payload, so its chunks never exist together.
    numbered = known.withColumn("refers_to", F.when(revisit, F.col("first").cast("string"))).withColumn("chunk", F.explode(F.sequence(F.lit(0), final)))
    data = F.substring(F.col("payload"), F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    chunks = numbered.select(
        "id", "uri", "size", "digest", "refers_to", "chunk", F.when(F.col("refers_to").isNull(), data).otherwise(F.lit(b"")).alias("data")
    )
    moment = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        archive, path, count, listed = None, "", 0, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                id_, uri, size, digest, refers_to, chunk, data = (x.as_py() for x in row)
                if chunk == 0:
                    if archive and archive.tell() > ARCHIVE_BYTES:
                        archive.close()
                        listed.append((path, count))
                        archive = None
                    if archive is None:
                        path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        archive = store.open_output_stream(path, compression=None)
                    count += 1
                    member = gzip.GzipFile(fileobj=archive, mode="wb", compresslevel=3, mtime=0)
                    member.write(_heads(id_ or "", uri, size, digest, refers_to, moment))
                member.write(data)
                if refers_to is not None or chunk == max(size - 1, 0) // chunk_bytes:
                    member.write(b"\r\n\r\n")
                    member.close()
        if archive:
            archive.close()
            listed.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in listed], pa.string()), pa.array([n for _, n in listed], pa.int64())], ["path", "records"])

    store, root = _storage(folder)
    store.create_dir(root, recursive=True)
    return saved(chunks.mapInArrow(run, "path string, records bigint"), "archives")


def _heads(id_: str, uri: str | None, size: int, digest: bytes, refers_to: str | None, moment: str) -> bytes:
    """The record's header and the HTTP header that its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PREFIX}{quote(id_)}>",
        f"WARC-Target-URI: {quote(uri, safe="%/:=&?~#+!$,;'@()*[]") if uri else PREFIX + quote(id_)}", f"WARC-Date: {moment}",
        f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PREFIX}{quote(refers_to)}>", f"WARC-Profile: {PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name up to the empty line, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunks of every HTTP record in an unzipped archive, as rows of CHUNKS."""
    def name(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, _ = _fields(stream)
        http, used = _fields(stream)
        left, at, chunk, digest = int(head["content-length"]) - used, 0, 0, sha1()
        own = name(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], name(head.get("warc-refers-to"))
        if head["warc-type"] == "revisit":
            yield *own, 0, b"", int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), True
            continue
        while left or not chunk:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends inside record {own[0]}")
            left, at = left - len(data), at + len(data)
            digest.update(data)
            yield *own, chunk, data, at, b32encode(digest.digest()).decode(), not left
            chunk += 1


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The record chunks of the archives named by the column path.

    payload_bytes and payload_digest (bare base32 SHA-1) cover the payload up to the end of
    the chunk; in the row marked last they are those of the whole payload. A revisit is one
    row without data that has the figures of the payload it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, inner = _storage(path)
            rows, size = [], 0
            with store.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in read_records(stream, chunk_bytes):
                    rows.append(row)
                    size += len(row[5]) + 200
                    if size > 4 * CHUNK_BYTES:
                        yield pack(rows)
                        rows, size = [], 0
            if rows:
                yield pack(rows)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, CHUNKS)


def record_key(name: str) -> F.Column:
    """The id that a record was written for, as text, from its name in a column; NULL for none."""
    return F.nullif(F.url_decode(F.substring_index(F.col(name), PREFIX, -1)), F.lit(""))
