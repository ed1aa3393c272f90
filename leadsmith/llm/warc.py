"""WARC archives written and read as rows of payload chunks.

A payload never has to fit in memory at once: it travels as (record, chunk
number) rows. Rows to be written have the digest of the whole payload, which the
writer compares with that of the bytes it wrote. Rows that are read have the
digest of all bytes up to them, so the last chunk's is the payload's. Records are gzip members of .warc.gz files. A payload
that several pages share is stored with the page of the largest id; the others
refer to it (revisit records).

Null payloads are empty. Rows that repeat an id and its payload are all stored
in full. Null ids and addresses are allowed; an empty table gives no files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import GzipFile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from .arrow import BATCH_BYTES, map_task, open_folder, stored

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
#: A payload is hot if more than this share, one in so many, of the pages with shared payloads has it.
MOST_HOT = 1000
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """Base32 of a 160-bit hexadecimal digest: five hex digits make four letters."""
    groups = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: int | None) -> str:
    """A URN that holds the page id; pages without one get a random URN."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=bits >> 16 << 80 | 8 << 76 | (bits >> 4 & 0xFFF) << 64 | 2 << 62 | bits & 0xF)}>"


def page_id_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>"))
    if number.version != 8:
        return None
    bits = number.int >> 80 << 16 | (number.int >> 64 & 0xFFF) << 4 | number.int & 0xF
    return bits - (1 << 64) if bits >> 63 else bits


def payload_chunks(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int = 0) -> DataFrame:
    """One row per chunk: id, url, digest, size, refers_to, chunk, data. A page's chunks follow each other."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    keyed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.sha1(payload).alias("sha1"), payload.alias("payload")
    ).withColumn("size", F.octet_length("payload").cast("long"))
    shared = keyed.groupBy("sha1", "size").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.filter((F.col("n") > 1) & (F.col("size") >= min_revisit_bytes)), "shared-payloads")
    # Fewer than MOST_HOT payloads are shared so often. Their pages find them first and leave copies behind.
    least = (shared.agg(F.sum("n")).first()[0] or 0) // MOST_HOT
    hot = shared.filter(F.col("n") > least).select("sha1", "size", F.struct("first").alias("hot"))
    known = keyed.join(F.broadcast(hot), ["sha1", "size"], "left")
    copy = F.col("hot").isNotNull() & ~F.col("hot.first").eqNullSafe(F.col("id"))
    # A key of its own, which matches nothing, keeps them from meeting in one task.
    own = F.concat(F.lit("-"), F.monotonically_increasing_id())
    known = known.withColumns({
        "payload": F.when(~copy, F.col("payload")),
        "key": F.when(F.col("hot").isNull(), F.col("sha1")).otherwise(own),
    })
    rare = shared.filter(F.col("n") <= least).select(F.col("sha1").alias("key"), "size", F.struct("first").alias("rare"))
    joined = known.join(rare, ["key", "size"], "left").withColumn("first", F.coalesce("hot", "rare")["first"])
    joined = joined.withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")))
    kept_bytes = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.lit(0), F.expr(f"(kept_bytes - 1) div {CHUNK_BYTES}"))
    chunks = joined.withColumn("kept_bytes", kept_bytes).select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    data = F.expr(f"substring(payload, cast(chunk * {CHUNK_BYTES} + 1 as int), {CHUNK_BYTES})")
    return chunks.select(
        "id",
        "url",
        base32(F.col("sha1")).alias("digest"),
        "size",
        "refers_to",
        "chunk",
        F.when(F.col("kept_bytes") > 0, data).otherwise(F.lit(b"")).alias("data"),
    )


def _heads(row: dict, date: str) -> bytes:
    """WARC and HTTP headers of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(row["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Refers-To": record_id(row["refers_to"]) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as .warc.gz files below ``folder``; returns the stored list of finished files."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        target, date = open_folder(folder), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out, member, record, digest = None, None, None, None, None

        def end_record() -> None:
            if record["refers_to"] is None and base64.b32encode(digest.digest()).decode() != record["digest"]:
                raise ValueError(f"{record_id(record['id'])}: the payload doesn't match its digest")
            out.write(member.compress(b"\r\n\r\n") + member.flush())

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if member:
                        end_record()
                    if out and out.tell() >= FILE_BYTES:
                        out.close()
                        yield [[name]]
                        out = None
                    if not out:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = target.open_output_stream(name, compression=None)
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(_heads(row, date)))
                    record, digest = {k: row[k] for k in ("id", "refers_to", "digest")}, hashlib.sha1()
                digest.update(row["data"])
                out.write(member.compress(row["data"]))
        if member:
            end_record()
            out.close()
            yield [[name]]

    files = map_task(chunks, {"file": "string"}, work)
    files.write.parquet(f"{folder}/files.parquet")
    return chunks.sparkSession.read.schema(files.schema).parquet(f"{folder}/files.parquet")


def _header(stream: GzipFile) -> dict[str, str]:
    """Fields up to the next empty line, under lower-case names."""
    fields = {}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream: GzipFile, with_data: bool, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of an archive, read piece by piece; see ``read_archives``."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        warc = _header(stream)
        start = stream.tell()
        stream.readline()  # the status line
        http = _header(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        revisit = warc["warc-type"] == "revisit"
        refers = page_id_of(warc["warc-refers-to"]) if revisit else None
        known = page_id_of(warc["warc-record-id"]), warc["warc-type"], refers, int(http["content-length"])
        declared, digest, chunk = warc["warc-payload-digest"].removeprefix("sha1:"), hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            digest.update(data)
            so_far = declared if revisit else base64.b32encode(digest.digest()).decode()
            last = not left or not data
            if last and so_far != declared:
                raise ValueError(f"{warc['warc-record-id']}: the payload doesn't match its digest")
            yield *known, chunk, last, so_far, data if with_data else None
            if last:
                break
            chunk += 1


def read_archives(files: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Chunk rows of the listed archives.

    Columns: id, record_type, refers_to, payload_bytes (of the whole payload),
    chunk, last, digest (of all bytes up to this chunk; a revisit's is that of
    the payload it refers to) and data.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        source = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with source.open_input_stream(name, compression=None) as raw, GzipFile(fileobj=raw) as stream:
                    for row in read_records(stream, with_data, CHUNK_BYTES):
                        rows.append(row)
                        size += 200 + len(row[-1] or b"")
                        if size >= BATCH_BYTES:
                            yield [list(c) for c in zip(*rows, strict=True)]
                            rows, size = [], 0
                if rows:
                    yield [list(c) for c in zip(*rows, strict=True)]

    columns = {
        "id": "bigint",
        "record_type": "string",
        "refers_to": "bigint",
        "payload_bytes": "bigint",
        "chunk": "int",
        "last": "boolean",
        "digest": "string",
        "data": "binary",
    }
    return map_task(files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2), columns, work)


def round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archive the pages in the shared work folder and read the records back, one row each."""
    folder = work_path(pages.sparkSession, "archives")
    files = write_archives(payload_chunks(pages, id_col, url_col, payload_col), folder)
    return read_archives(files, folder, with_data=False).filter("last").drop("last", "data")
