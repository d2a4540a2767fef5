"""WARC archives with an index first: written once, read back by coalesced byte ranges."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm import shared_files
from panelrisk.llm.texts import column_pieces

# Neighbouring records closer than this are fetched together, up to so many bytes.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
# Archive bytes that one task reads.
TASK_BYTES = 16 << 20
INDEX = ["page_id", "file", "offset", "length", "url", "digest"]


def _record(page_id: object, url: str | None, when: str, payload: bytes, refers_to: object | None) -> tuple[bytes, str]:
    """A gzip member with one record, and the digest of its full payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {when}",
        "WARC-Target-URI: " + "".join((url or "").split()),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush(), digest


def write_archive(
    pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, written_at: str = "2000-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per ``page_id, url, html`` row and return the saved index.

    Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` is stored as a response and the others as revisits of
    it; rows that repeat this page are responses too, and so are pages without an id.
    Null html is an empty payload. The index has the file, offset, length, URL and
    payload digest of each record. Files of failed attempts are in no index.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    last = rows.where("page_id is not null").groupBy("sha").agg(F.max("page_id").alias("last"), F.count("*").alias("copies"))
    rows = rows.join(last.where("copies > 1").drop("copies"), "sha", "left")
    revisit = (F.octet_length("html") >= min_revisit_bytes) & (F.col("page_id") < F.col("last"))
    rows = rows.select("page_id", "url", "html", F.when(revisit, F.col("last")).alias("refers_to"))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for piece in column_pieces(batches, "html"):
            if stream is None:
                (name, stream), at = shared_files.create(folder, ".warc.gz"), 0
            index = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in piece.columns)):
                record, digest = _record(page_id, url, written_at, html.encode(), refers_to)
                stream.write(record)
                index.append((name, at, len(record), url, digest))
                at += len(record)
            columns = [pa.array(c, t) for c, t in zip(zip(*index), [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), *columns], INDEX)
        if stream is not None:
            stream.close()

    written = rows.mapInArrow(write, f"page_id {id_type}, file string, offset long, length long, url string, digest string")
    return shared_files.saved(written, "warc-index")


def _ranges(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Group sorted (file, offset, length) rows into reads."""
    group: list[tuple] = []
    for row in rows:
        if group and (
            row[0] != group[0][0]
            or row[1] - (group[-1][1] + group[-1][2]) > MAX_GAP
            or row[1] + row[2] - group[0][1] > MAX_READ
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of the given index rows (all, or any selection of them).

    Returns what the records say: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to`` and
    the stored ``payload`` (null for revisits).
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def parse(raw: bytes) -> tuple:
        record = zlib.decompress(raw, 31)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
        page = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
        kind = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        own = page("WARC-Record-ID")
        return (
            None if own == "None" else own,
            fields["WARC-Target-URI"],
            kind,
            size,
            digest,
            page("WARC-Refers-To"),
            payload if kind == "response" else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for batch in batches:
            for group in _ranges(list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))):
                if group[0][0] != name:
                    name, source = group[0][0], shared_files.reader(folder, group[0][0])
                first = group[0][1]
                source.seek(first)
                raw = source.read(group[-1][1] + group[-1][2] - first)
                found = [parse(raw[at - first : at - first + size]) for _, at, size in group]
                types = [*[pa.string()] * 3, pa.int64(), *[pa.string()] * 2, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    rows = shared_files.in_file_order(index.select("file", "offset", "length"), ["file", "offset"], "length", TASK_BYTES)
    shape = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return rows.mapInArrow(read, shape).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
