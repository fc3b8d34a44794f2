"""Web archives (WARC 1.1): writing pages as records, and reading archives back even where they are damaged.

Each record is a gzip member of its own. The reader checks every record's frame,
length and digest. Where a check fails it looks for the next gzip member or
version line that starts a valid record, carries on there and reports the bytes
in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.session import fits_broadcast, materialize

_VERSION, _VERSION_LINE = b"WARC/1.", re.compile(rb"WARC/1\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
# An empty gzip member: it stands between records, where Spark's text writer needs a separator.
_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_LINE_BREAKS = re.compile(r"[\x00-\x1f\x7f]+")
_CONTENT_LENGTH = re.compile(rb"content-length: *(\d+)", re.IGNORECASE)
# Bytes of a member unpacked first; the following steps double.
_FIRST_BYTES = 2 << 10
# Bytes of payloads handed to Spark at a time.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Record:
    """A valid record, or a gap of damaged bytes (``kind`` is then None)."""
    start: int
    end: int
    kind: str | None
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int  # of the full payload, which a revisit does not hold


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = _HTTP % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
             f"WARC-Record-ID: <{_RECORD_ID}{page_id}>".encode(), f"WARC-Date: {date}".encode(),
             f"WARC-Payload-Digest: sha256:{digest}".encode(), b"Content-Type: application/http; msgtype=response"]
    if url:
        lines.append(b"WARC-Target-URI: " + _LINE_BREAKS.sub("%20", url).encode())
    if refers_to is not None:
        lines += [b"WARC-Profile: " + _REVISIT_PROFILE, f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>".encode()]
    lines.append(b"Content-Length: %d" % len(block))
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _copies(pages: DataFrame, least: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload of at least ``least`` bytes a smaller page_id has too."""
    long_ones = materialize(pages.where(F.octet_length("payload") >= least).select("page_id", "digest"))
    firsts = materialize(long_ones.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where(
        "n > 1").drop("n"))
    if fits_broadcast(firsts):
        firsts = F.broadcast(firsts)
    return materialize(long_ones.join(firsts, "digest").where("page_id > refers_to").distinct())


def write_archives(pages: DataFrame, path: str, least: int = 100, date: str | None = None) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to archives under ``path``, one archive per task.

    Where a payload of at least ``least`` bytes occurs again, only the page with
    the smallest id stores it, and the others are revisits that name it. A null
    html is an empty payload, and a null url is left out. Rows without a page_id
    cannot be referred to and are not written. An empty table writes no record.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary").alias("payload")).where("page_id IS NOT NULL").withColumn("digest", F.sha2("payload", 256))
    copies = _copies(rows, least)
    rows = rows.join(F.broadcast(copies) if fits_broadcast(copies) else copies, ["page_id", "digest"], "left")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            members = []
            for row in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                members.append(zlib.compress(_record(*row, date), 5, wbits=31))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    # The text writer passes bytes through unchanged, to any file system that Spark knows.
    rows.mapInArrow(compress, "member binary").select(F.col("member").cast("string")).write.option(
        "encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(path)


def _parse(data: bytes, start: int = 0) -> tuple[dict[str, str], int, int] | None:
    """A record's headers, and where its block begins and ends, if it is whole."""
    head_end = data.find(b"\r\n\r\n", start, start + (1 << 16))
    if not _VERSION_LINE.match(data, start) or head_end < 0:
        return None
    headers = {}
    for line in data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if not colon or name in headers and name != "warc-concurrent-to":  # a cut-off head runs into the next record's
            return None
        headers[name] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdecimal() or "warc-type" not in headers:
        return None
    end = head_end + 4 + int(length)
    return (headers, head_end + 4, end) if data[end:end + 4] == b"\r\n\r\n" else None


def _checked(start: int, end: int, headers: dict[str, str], block: bytes) -> Record | None:
    """The record, unless its payload is not what its digest says."""
    size, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = _CONTENT_LENGTH.search(head)
    revisit = headers["warc-type"] == "revisit"
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha256" and not revisit and hashlib.sha256(payload).hexdigest() != digest:
        return None
    return Record(start, end, headers["warc-type"], headers, payload, int(size[1]) if revisit and size else len(payload))


def _member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, if it is whole and empty or a record."""
    unpack, out, at, step = zlib.decompressobj(31), b"", start, _FIRST_BYTES
    parts = []
    try:
        while not unpack.eof:
            chunk = data[at:at + step]
            if not len(chunk):
                return None
            parts.append(unpack.decompress(chunk))
            at, step = at + len(chunk), 2 * step
            out = out or parts[-1]
            if out and not out.startswith(_VERSION[:len(out)]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def read_records(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, compressed or not, and the gaps between them."""
    view, at, gap = memoryview(data), 0, -1
    while at < len(data):
        found, after = None, at
        if data.startswith(_GZIP, at):
            member = _member(view, at)
            if member and not member[0]:
                after = member[1]
            elif member and (parsed := _parse(member[0])) and parsed[2] + 4 == len(member[0]):
                found = _checked(at, member[1], parsed[0], member[0][parsed[1]:parsed[2]])
        elif parsed := _parse(data, at):
            found = _checked(at, parsed[2] + 4, parsed[0], data[parsed[1]:parsed[2]])
        if found:
            after = found.end
        if after > at:
            if gap >= 0:
                yield Record(gap, at, None, {}, b"", 0)
                gap = -1
            if found:
                yield found
            at = after
        else:
            gap = at if gap < 0 else gap
            starts = [p for p in (data.find(_GZIP, at + 1), data.find(_VERSION, at + 1)) if p >= 0]
            at = min(starts, default=len(data))
    if gap >= 0:
        yield Record(gap, len(data), None, {}, b"", 0)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record and every damaged gap of the archives under ``path``.

    Columns: archive, start, length (of the bytes in the archive), record_type
    (null for a gap), record_id, url, refers_to, payload_bytes and payload_digest
    (bare SHA-256, both of the full payload, for revisits as their record states
    them) and payload (null for revisits, gaps and without ``with_payload``).
    One task holds one archive at a time, so archives must fit a task's memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                rows, size = [], 0
                for r in read_records(b.column("content")[i].as_py()):
                    rows.append(_row(b.column("path")[i].as_py(), r, with_payload))
                    size += len(r.payload) if with_payload else 100
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
                        ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(read, "archive string, start long, length long, record_type string, record_id string, url string, "
                            "refers_to string, payload_bytes long, payload_digest string, payload binary")


def _row(archive: str, r: Record, with_payload: bool) -> dict:
    row = {"archive": archive, "start": r.start, "length": r.end - r.start, "record_type": r.kind}
    if r.kind is None:
        return row
    revisit = r.kind == "revisit"
    return row | {
        "record_id": r.headers.get("warc-record-id", "").strip("<>"), "url": r.headers.get("warc-target-uri"),
        "refers_to": r.headers["warc-refers-to"].strip("<>") if revisit and "warc-refers-to" in r.headers else None,
        "payload_bytes": r.payload_bytes,
        "payload_digest": r.headers.get("warc-payload-digest", "").rpartition(":")[2] if revisit
        else hashlib.sha256(r.payload).hexdigest(),
        "payload": r.payload if with_payload and not revisit else None}


def page_id_of(record_id: str) -> Column:
    """The page_id in a record id that :func:`write_archives` gave, as a column."""
    return F.substring(F.col(record_id), len(_RECORD_ID) + 1, 20).cast("long")
