"""Write pages to WARC archives and read them back.

Archives are plain text-source output and input of Spark, so they work on any
storage Spark reaches, and no file has to fit into memory: the end of a record
followed by the next record's version line separates the rows. Long records are
split into segments; reading puts these together again, checks their length and
decodes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .workers import ready_workers

_VERSION = b"WARC/1.1\r\n"
_END = "\r\n\r\n"
_BOUNDARY = _END.encode() + _VERSION
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
#: Shorter payloads are stored again instead of pointing to an equal one.
REVISIT_BYTES = 1000

_RECORD = ("record_id string, origin_id string, segment int, total_bytes long, record_type string, url string, "
           "doc_id long, refers_to long, digest string, block binary")
_NAMES = [c.split()[0] for c in _RECORD.split(", ")]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked framing. Chunks also end inside any text that looks like a
    record boundary, so that an archive can be split at its boundaries."""
    out, at = [], 0
    while at < len(payload):
        end = min(at + size, len(payload))
        found = payload.find(_BOUNDARY, at, min(end + len(_BOUNDARY), len(payload)))
        if found >= 0:
            end = min(end, found + len(_END) + 1)
        out += [b"%x\r\n" % (end - at), payload[at:end], b"\r\n"]
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _records(doc_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, segment: int) -> Iterator[bytes]:
    """Records of one page, without their closing line ends."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http;msgtype=response", "X-Document-ID": "" if doc_id is None else str(doc_id)}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    else:
        fields |= {"WARC-Profile": _REVISIT, "X-Refers-To-Document-ID": str(refers_to)}
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
    n = max(1, -(-len(block) // segment))
    for k in range(n):
        part = block[k * segment:(k + 1) * segment]
        own = dict(fields)
        if k:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                   "WARC-Target-URI": fields["WARC-Target-URI"], "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        if n > 1:
            own["WARC-Segment-Number"] = str(k + 1)
            if k == n - 1:
                own["WARC-Segment-Total-Length"] = str(len(block))
        own["Content-Length"] = str(len(part))
        yield _VERSION + "".join(f"{a}: {b}\r\n" for a, b in own.items()).encode() + b"\r\n" + part


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row to gzip-compressed archives in the new folder ``path``.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` the one with the
    largest id holds it, the others are revisits of that id. Repeated rows with
    the largest id all hold it, and so do all rows of a payload without any id.
    A null payload is written as an empty one.
    """
    ready_workers(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("doc_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= REVISIT_BYTES, F.sha1(payload)).alias("digest"))
    holders = (rows.filter("digest is not null").groupBy("digest").agg(F.max("doc_id").alias("holder"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").drop("n"))
    long = rows.filter("digest is not null").join(holders, "digest", "left")
    short = rows.filter("digest is null").withColumn("holder", F.lit(None).cast("long"))
    found = long.unionByName(short).select("doc_id", "url", "payload", F.when(~F.col("doc_id").eqNullSafe(F.col("holder")), F.col("holder")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [r for row in zip(*batch.columns) for r in _records(*(x.as_py() for x in row), date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    (found.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def parse_records(value: bytes) -> Iterator[tuple]:
    """Records of a row of an archive. Spark may leave a boundary undivided if
    it lies across its read buffers, so a row can hold several records."""
    rest = value.removeprefix(_VERSION)
    while rest.strip(b"\r\n"):
        head, _, rest = rest.partition(b"\r\n\r\n")
        fields = {a.strip().lower(): b.strip() for a, _, b in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
        size = int(fields["content-length"])
        block, rest = rest[:size], rest[size:]
        if len(block) < size or rest.strip(b"\r\n") and not rest.startswith(_BOUNDARY):
            raise ValueError(f"record {fields['warc-record-id']} does not have {size} bytes")
        rest = rest.removeprefix(_BOUNDARY)
        number = lambda name: int(fields[name]) if fields.get(name) else None
        yield (fields["warc-record-id"], fields.get("warc-segment-origin-id", fields["warc-record-id"]), number("warc-segment-number"),
               number("warc-segment-total-length"), fields["warc-type"], fields.get("warc-target-uri"), number("x-document-id"),
               number("x-refers-to-document-id"), fields.get("warc-payload-digest"), block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        rows = [r for value in batch.column(0) for r in parse_records(value.as_py())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)


def join_segments(segments: list[tuple[int, int | None, bytes]]) -> bytes:
    """Block of a segmented record from its (number, total length, bytes) in any order."""
    segments = sorted(segments, key=lambda s: s[0])
    block = b"".join(s[2] for s in segments)
    if [s[0] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1][1] != len(block):
        raise ValueError(f"segments {[s[0] for s in segments]} hold {len(block)} bytes, not {segments[-1][1]}")
    return block


def http_payload(block: bytes) -> tuple[int, bytes]:
    """(length announced or found, payload) of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {a.strip().lower(): b.strip() for a, _, b in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunked(body)
    return int(fields.get(b"content-length", len(body))), body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: ``doc_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload`` (binary, empty for revisits),
    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) of the full payload.

    A missing segment or a wrong length raises an error.
    """
    ready_workers(spark)
    lines = spark.read.option("lineSep", _BOUNDARY.decode()).text(path)
    records = lines.select(F.col("value").cast("binary")).mapInArrow(_parse, _RECORD)
    first = F.col("segment") == 1
    joined = records.filter("segment is not null").groupBy("origin_id").agg(  # the parts of one record
        *(F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "url", "doc_id", "refers_to", "digest")),
        F.collect_list(F.struct("segment", "total_bytes", "block")).alias("parts"))
    whole = records.filter("segment is null").withColumn("parts", F.array(F.struct("segment", "total_bytes", "block")))
    columns = ["record_type", "url", "doc_id", "refers_to", "digest", "parts"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*batch.columns):
                kind, url, doc_id, refers_to, digest, parts = (x.as_py() for x in row)
                parts = [(p["segment"], p["total_bytes"], p["block"]) for p in parts]
                size, payload = http_payload(parts[0][2] if parts[0][0] is None else join_segments(parts))
                sha1 = base64.b32decode(digest.removeprefix("sha1:")).hex() if kind == "revisit" else hashlib.sha1(payload).hexdigest()
                out.append(dict(doc_id=doc_id, url=url, record_type=kind, refers_to=refers_to, payload=payload, payload_bytes=size, payload_digest=sha1))
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return whole.select(columns).unionByName(joined.select(columns)).mapInArrow(
        decode, "doc_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def page_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and return what reading them gives."""
    path = os.path.join(checkpoint_root(spark), "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(F.col("doc_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
