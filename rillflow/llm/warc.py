"""Conversion of legacy ARC archives to WARC, and reading of WARC archives.

An ARC archive starts with a version block that says which fields the one-line
header of every record has; the last field is always the length of the content,
which alone tells where a record ends. ARC has no record identifiers, types or
digests. They are made here: the identifier from the archive's name and the
record's place in it, so that a repeated conversion gives the same ones.

Records whose payload another record holds as well become revisits, which refer
to that record and leave the payload out.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.shared import written

# Header fields by version, in order.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20
RECORD = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("http_header", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("refers_to", T.StringType()),
])


def parse_arc(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC archive, its version block left out.

    Content may be compressed. A damaged header or a length beyond the end of
    the archive raises ``ValueError``.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = content.index(b"\n", at)
        line = content[at:line_end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc:")
        values = line.split(" ")
        names = ARC_FIELDS[1] if first and len(values) == len(ARC_FIELDS[1]) else fields
        if first and len(values) == len(ARC_FIELDS[2]):
            names = ARC_FIELDS[2]
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"{archive}: no ARC header at byte {at}: {line[:80]!r}")
        end = line_end + 1 + int(values[-1])
        if end > len(content):
            raise ValueError(f"{archive}: the record at byte {at} is longer than the archive")
        block = content[line_end + 1 : end]
        if first:
            fields = ARC_FIELDS[int(block.split(b" ", 1)[0])]
        else:
            yield {"place": at, "block": block, **dict(zip(names, values, strict=True))}
        at = end


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Header, with the blank line that ends it, and payload of an HTTP response.

    Lines may end with or without a carriage return. Without a blank line all is header.
    """
    blank = re.search(rb"\r?\n\r?\n", block)
    end = blank.end() if blank else len(block)
    return block[:end], block[end:]


def as_warc(archive: str, record: dict) -> dict:
    """What a WARC record says beyond an ARC record: identifier, type, time and digest."""
    block = record["block"]
    is_http = block.startswith(b"HTTP/")
    header, payload = split_response(block) if is_http else (b"", block)
    date = record["date"].ljust(14, "0")
    return {
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{record['place']}").urn,
        "record_type": "response" if is_http else "resource",
        "url": record["url"],
        "ip": record["ip"],
        "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "content_type": "application/http; msgtype=response" if is_http else record["content_type"],
        "http_header": header.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "refers_to": None,
    }


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Records in batches of bounded size."""
    schema = pa.schema([
        (f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in RECORD
    ])
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"] or b"") + 500
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def convert(archives: DataFrame) -> DataFrame:
    """WARC records, without revisits, of ARC archives given as ``archive`` (a name) and ``content``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(
            as_warc(name.as_py(), record)
            for batch in batches
            for name, content in zip(batch.column("archive"), batch.column("content"), strict=True)
            for record in parse_arc(name.as_py(), content.as_py() or b"")
        )

    return archives.select("archive", "content").mapInArrow(run, RECORD)


def with_revisits(records: DataFrame, order: Column, least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Turn records into revisits of the one with the same payload that comes last by ``order``.

    Payloads of fewer than ``least`` bytes stay where they are. ``records`` is
    read twice. Ties of ``order`` go to the greater identifier.
    """
    small = written(
        records.where(F.col("payload_bytes") >= least).select(
            "payload_digest", "record_id", F.struct(order.alias("order"), "record_id").alias("rank")
        ),
        "payload-digests",
    )
    kept = small.groupBy("payload_digest").agg(F.max("rank").alias("last"), F.count("*").alias("n")).where("n > 1")
    kept = written(kept.select("payload_digest", F.col("last.record_id").alias("original")), "repeated-payloads")
    revisits = small.join(kept, "payload_digest").where("record_id <> original").select("record_id", "original")
    revisit = F.col("original").isNotNull()
    changed = {
        "record_type": F.when(revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(~revisit, F.col("payload")),
        "refers_to": F.col("original"),
    }
    joined = records.join(written(revisits, "revisits"), "record_id", "left")
    return joined.select(*(changed.get(c, F.col(c)).alias(c) for c in RECORD.names))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC archives, one for each partition.

    The last line feed of a record is the line end that the text writer adds.
    """

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    http = F.encode("http_header", "ISO-8859-1")
    payload = F.coalesce("payload", F.lit(b""))
    refers = F.col("refers_to")
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Refers-To", F.concat(F.lit("<"), refers, F.lit(">"))),
        line(
            "WARC-Profile",
            F.when(refers.isNotNull(), F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(payload)).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), http, payload, F.lit(b"\r\n\r"))
    records.select(record.cast("string").alias("value")).write.option("compression", "gzip").text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed WARC archive; digests are worked out anew where there is a payload."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:80]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{fields.get('warc-record-id')}: the record is longer than the archive")
        header, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            header, payload = split_response(block)
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"),
            "http_header": header.decode("latin-1"),
            "payload": None if revisit else payload,
            "payload_bytes": int(fields["warc-payload-length"]) if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")
            if revisit
            else hashlib.sha1(payload).hexdigest(),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC archives in a folder, whether compressed or not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for batch in batches:
                for content in batch.column("content"):
                    data = io.BytesIO(content.as_py())
                    packed = data.getbuffer()[:2] == b"\x1f\x8b"
                    yield from parse_warc(io.BufferedReader(gzip.GzipFile(fileobj=data)) if packed else data)

        yield from _batches(records())

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)
