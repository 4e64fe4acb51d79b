"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of the header
lines to come: version 1 has the URL, IP address, date, type and length, version
2 adds the result code, checksum and more.  Each record is such a line and as
many bytes as it declares.  The converter derives what WARC asks for besides:
record ids, ISO timestamps, record types and SHA-256 payload digests.  Repeated
payloads become revisit records that refer to the first one.

Archives are read a file at a time, so a task needs memory for one file; both
formats are customarily cut at about 100 MB (``gzip`` files are read as well).
Defined results: an archive cut off in a record raises an error; a record of
length 0 has an empty payload; dates shorter than 14 digits are completed with
the earliest time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = "record_id string, target_uri string, ip string, date string, media_type string, is_http boolean, payload_digest string, payload_bytes long, block binary"
WARC_FIELDS = "record_id string, record_type string, target_uri string, date string, refers_to string, refers_to_uri string, payload_digest string, payload_bytes long"


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _take(file, length: int, what: str) -> bytes:
    block = file.read(length)
    if len(block) != length:
        raise ValueError(f"archive ends inside the record {what!r}: {len(block)} of {length} bytes")
    return block


def _payload(block: bytes) -> tuple[bool, bytes]:
    """Whether the block is an HTTP response, and its body."""
    if not block.startswith(b"HTTP/"):
        return False, block
    head = re.search(rb"\r?\n\r?\n", block)
    return True, block[head.end():] if head else b""


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of one ARC file."""
    file = _open(content)
    names: list[str] = []
    offset = 0
    while line := file.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        text = line.rstrip(b"\r\n").decode("utf-8", "replace")
        block = _take(file, int(text.rsplit(" ", 1)[1]), text)
        offset += len(block)
        if text.startswith("filedesc://"):
            # Second line of the version block: the names of the fields.
            names = block.decode("utf-8", "replace").splitlines()[1].split()
            continue
        if not names:
            raise ValueError("archive doesn't begin with a version block")
        # Only the URL, the first field, can hold blanks.
        yield start, dict(zip(names, text.rsplit(" ", len(names) - 1))), block


def read_arc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """Records of all ARC files under ``path``, with the fields a WARC record
    needs.  Without ``blocks`` that column is null."""

    def convert(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                held = 0
                for offset, header, block in arc_records(content.as_buffer().to_pybytes()):
                    http, body = _payload(block)
                    key = hashlib.sha256(f"{name}:{offset}".encode()).hexdigest()
                    digits = header["Archive-date"]
                    d = digits + "10000101000000"[len(digits):]
                    rows.append({
                        "record_id": f"<urn:uuid:{key[:8]}-{key[8:12]}-5{key[13:16]}-a{key[17:20]}-{key[20:32]}>",
                        "target_uri": header["URL"], "ip": header["IP-address"], "media_type": header["Content-type"], "is_http": http,
                        "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        "payload_digest": hashlib.sha256(body).hexdigest(), "payload_bytes": len(body), "block": block if blocks else None,
                    })
                    held += len(block)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        *((n, pa.string()) for n in ("record_id", "target_uri", "ip", "date", "media_type")), ("is_http", pa.bool_()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("block", pa.binary()),
    ])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(convert, ARC_FIELDS)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column, least_bytes: int = 100) -> None:
    """Write the records of all ARC files as gzipped WARC files.

    Of records with equal payloads of at least ``least_bytes``, the first by
    ``order`` (over the columns of ``read_arc``) keeps its payload.
    """
    known = read_arc(spark, arc_path, blocks=False).where(F.col("payload_bytes") >= least_bytes)
    narrow = known.select("record_id", "payload_digest", F.struct(order.alias("order"), "record_id", "target_uri", "date").alias("self"))
    firsts = narrow.groupBy("payload_digest").agg(F.min("self").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = narrow.join(firsts, "payload_digest").where(F.col("record_id") != F.col("first.record_id")).select("record_id", "first")
    records = read_arc(spark, arc_path).join(revisits, "record_id", "left")

    revisit = F.col("first").isNotNull()
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("block"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def optional(name: str, value: Column) -> Column:
        return F.coalesce(line(name, value), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.col("is_http"), "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("target_uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        # Not in the standard, which lets archives add fields: a revisit has no payload to measure.
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        optional("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        optional("WARC-Refers-To", F.col("first.record_id")), optional("WARC-Refers-To-Target-URI", F.col("first.target_uri")),
        optional("WARC-Refers-To-Date", F.col("first.date")),
        line("Content-Type", F.when(F.col("is_http"), "application/http; msgtype=response").otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    # The writer adds the last line feed of the two line ends that close a record.
    record = F.concat(header.cast("binary"), block, F.lit(b"\r\n\r")).cast("string")
    records.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(warc_path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each WARC record."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, _take(file, int(header["content-length"]), header.get("warc-record-id", ""))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``, without their payloads.  Digest
    and length are measured, for revisits taken from the header."""

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for header, block in warc_records(content.as_buffer().to_pybytes()):
                    digest, size = header.get("warc-payload-digest", "").removeprefix("sha256:"), int(header.get("payload-length", 0))
                    if header["warc-type"] != "revisit":
                        body = _payload(block)[1]
                        if digest != (digest := hashlib.sha256(body).hexdigest()):
                            raise ValueError(f"payload of {header['warc-record-id']} doesn't match its digest")
                        size = len(body)
                    rows.append((
                        header["warc-record-id"], header["warc-type"], header.get("warc-target-uri"), header["warc-date"],
                        header.get("warc-refers-to"), header.get("warc-refers-to-target-uri"), digest, size,
                    ))
                columns = list(zip(*rows)) or [[]] * 8
                yield pa.record_batch([*(pa.array(c, pa.string()) for c in columns[:7]), pa.array(columns[7], pa.int64())], WARC_NAMES)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_FIELDS)


WARC_NAMES = [f.split()[0] for f in WARC_FIELDS.split(", ")]
