"""Conversion of legacy ARC archives to WARC, and reading and writing of WARC files.

An ARC file begins with a version block that names the fields of its header
lines: version 1 gives address, IP, date, type and length, version 2 also the
result code, a checksum, a redirect's target, offset and file name.  Each
record is such a line and as many bytes as it declares.  A WARC record needs
more, which is made from what there is: an identifier, an ISO timestamp, a
record type and digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.joins import join_small
from helixframe.session import checkpointed, ship_package

ARC_FIELDS = {"1": ["url", "ip", "date", "type", "length"],
              "2": ["url", "ip", "date", "type", "code", "checksum", "location", "offset", "filename", "length"]}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
CONVERTED = ("archive string, place long, record_id string, uri string, ip string, date string, mime string, "
             "head binary, payload binary, payload_bytes long, payload_digest string")


class ArcRecord(NamedTuple):
    """One record of an ARC file: the fields of its header line, where it begins, and its bytes."""

    fields: dict[str, str]
    offset: int
    content: bytes


def arc_file(name: str, version: str, records: list[tuple[str, str, str, str, bytes]]) -> bytes:
    """An ARC file of records (url, ip, 14-digit date, type, content)."""
    names = {"1": "URL IP-address Archive-date Content-type Archive-length",
             "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 helixframe\n{names[version]}\n".encode()
    extra = f" 200 - - 0 {name}" if version == "2" else ""
    out = [f"filedesc://{name} 0.0.0.0 {records[0][2] if records else '0' * 14} text/plain{extra} {len(about)}\n".encode(),
           about, b"\n"]
    for url, ip, date, kind, content in records:
        extra = f" 200 - - {sum(map(len, out))} {name}" if version == "2" else ""
        out += [f"{url.replace(' ', '%20')} {ip} {date} {kind}{extra} {len(content)}\n".encode(), content, b"\n"]
    return b"".join(out)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2, without the version block.

    Raises ``ValueError`` where a header line doesn't fit the version, or a
    record is shorter than it declares.
    """
    at, fields = 0, None
    while at < len(data):
        if data[at:at + 1] == b"\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"a header line at byte {at} doesn't end")
        parts = data[at:end].decode("utf-8", "replace").split(" ")
        length = int(parts[-1]) if parts[-1].isdigit() else -1
        content = data[end + 1:end + 1 + length]
        if length < 0 or len(content) < length:
            raise ValueError(f"the record at byte {at} is cut off or declares no length")
        if fields is None:
            version = content[:1].decode("ascii", "replace")
            if not parts[0].startswith("filedesc://") or version not in ARC_FIELDS:
                raise ValueError("the file has no ARC version block of version 1 or 2")
            fields = ARC_FIELDS[version]
        elif len(parts) != len(fields):
            raise ValueError(f"the header line at byte {at} has {len(parts)} fields, not {len(fields)}")
        else:
            yield ArcRecord(dict(zip(fields, parts, strict=True)), at, content)
        at = end + 1 + length


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [f.strip().split(" ")[0] for f in CONVERTED.split(",")]
    for batch in batches:
        rows = []
        for name, data in zip(batch["archive"].to_pylist(), batch["content"], strict=True):
            for record in read_arc(data.as_py() or b""):
                own, body = record.fields, record.content
                head = b""
                if body.startswith(b"HTTP/") and (cut := body.find(b"\r\n\r\n")) >= 0:
                    head, body = body[:cut + 4], body[cut + 4:]
                d = own["date"].ljust(14, "0")
                rows.append((name, record.offset, f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{record.offset}')}",
                             own["url"], own["ip"], f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                             own["type"], head, body, len(body), hashlib.sha1(body).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.binary() if f in ("head", "payload") else pa.int64()
                      if f in ("place", "payload_bytes") else pa.string()) for k, f in enumerate(fields)], fields)


def convert_arc(archives: DataFrame) -> DataFrame:
    """Every record of ARC files (``archive``, their name, and ``content``) with all that a WARC record needs.

    Identifiers follow from archive and offset, so a second run gives the
    same.  Null contents have no records; damaged files raise ``ValueError``.
    """
    ship_package(archives.sparkSession)
    return archives.select("archive", "content").mapInArrow(_convert, CONVERTED)


def mark_revisits(records: DataFrame, order: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``, the record_id of the record with the same payload and the greatest ``order``.

    It is null for that record itself and for payloads under ``min_bytes``.
    Only identifiers and digests are compared and shuffled, not payloads.
    """
    about = checkpointed(records.where(F.col("payload_bytes") >= min_bytes).select(
        "payload_digest", "record_id", F.col(order).alias("at")))
    last = about.groupBy("payload_digest").agg(F.max(F.struct("at", "record_id")).alias("last"), F.count("*").alias("n"))
    repeated = about.join(last.where("n > 1"), "payload_digest").where("record_id != last.record_id") \
        .select("record_id", F.col("last.record_id").alias("refers_to"))
    return join_small(records, checkpointed(repeated), "record_id", "left")


def _warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["head"] + (b"" if revisit else r["payload"])
            digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
            lines = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{r['record_id']}>",
                     f"WARC-Date: {r['date']}", f"WARC-Target-URI: {r['uri']}", f"WARC-IP-Address: {r['ip']}",
                     f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
                     f"Source-Archive: {r['archive']}", f"Source-Payload-Length: {r['payload_bytes']}"]
            if revisit:
                lines += [f"WARC-Refers-To: <{r['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
            lines += [f"Content-Type: {'application/http; msgtype=response' if r['head'] else r['mime']}",
                      f"Content-Length: {len(block)}"]
            out.append("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n")
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records, with ``refers_to``, as gzipped WARC files of at most 2,000 records."""
    # the line separator is the last of the two line ends that close a record
    (records.mapInArrow(_warc, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict((k.lower(), v.strip()) for k, _, v in
                    (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]))
        start = end + 4
        at = start + int(head["content-length"])
        if data[at:at + 4] != b"\r\n\r\n":
            raise ValueError("a WARC record doesn't end where it declares")
        yield head, data[start:at]
        at += 4


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["archive", "record_id", "record_type", "uri", "payload_bytes", "payload_digest", "refers_to"]
    for batch in batches:
        for data in batch["content"]:
            raw, rows = data.as_py(), []
            for head, block in parse_warc(gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw):
                digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                size = int(head["source-payload-length"])
                if head["warc-type"] == "response":
                    body = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    if len(body) != size or hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"the payload of {head['warc-record-id']} isn't what its digest says")
                rows.append((head["source-archive"], head["warc-record-id"].strip("<>"), head["warc-type"],
                             head["warc-target-uri"], size, digest, head.get("warc-refers-to", "").strip("<>") or None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64() if f == "payload_bytes" else pa.string())
                 for k, f in enumerate(fields)], fields)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the records of WARC files say; payloads of responses are held against their digests."""
    ship_package(spark)
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInArrow(
        _records, "archive string, record_id string, record_type string, uri string, payload_bytes long, "
                  "payload_digest string, refers_to string")


def _page_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, files = [], []
        for page_id, url, html in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html")), strict=True):
            body = (html or "").encode("utf-8")
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
            names.append(f"page-{page_id}.arc")
            address = "".join((url or "about:blank").split()) or "about:blank"
            files.append(arc_file(names[-1], "12"[(page_id or 0) % 2], [(address, "0.0.0.0", "20250101000000", "text/html",
                                                                         head.encode() + body)]))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(files, pa.binary())], ["archive", "content"])


def pages_as_arc(pages: DataFrame) -> DataFrame:
    """One ARC file for each page (``page_id``, ``url``, ``html``), in turn of version 1 and 2, named after the page."""
    ship_package(pages.sparkSession)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _page_archives, "archive string, content binary")
