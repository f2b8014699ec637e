"""Convert legacy ARC archives to WARC, write WARC files and read them back.

An ARC archive starts with a version block that names the fields of its record lines;
each record is such a line, as many bytes as the line declares, and a line end. The
converter gives every record what WARC asks for and ARC lacks: an identifier, an ISO
timestamp, a record type and a payload digest.

WARC records are rows of a text file whose line separator is the blank lines that end a
record, so any file system that Spark can write to will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("record_id string, url string, date string, ip string, content_type string, "
          "http_head string, payload binary, payload_bytes long, payload_digest string")
READ = ("record_id string, record_type string, refers_to string, url string, date string, "
        "http_head string, payload binary, payload_bytes long, payload_digest string")
RECORDS_PER_FILE = 20_000
ROWS_AT_ONCE = 500


def sha1_base32(data: bytes) -> str:
    """Digest as WARC writes it: upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """Records of one ARC archive, in the order of :data:`RECORD`.

    Version 1 lines end in content type and length; version 2 lines also carry result
    code, checksum, location, offset and file name. Field names are read from the version
    block. A record cut short by the end of the data keeps what is there.
    """
    line, _, rest = data.partition(b"\n")
    if not line:
        return
    size = int(line.rsplit(b" ", 1)[1])
    fields = [x.lower() for x in rest[:size].split(b"\n")[1].split()]
    at = len(line) + 1 + size
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        if end == at:
            at += 1
            continue
        values = data[at:end].rstrip(b"\r").split(b" ")
        # Only the address may hold spaces, so the other fields count from the end.
        late = len(fields) - 1
        row = dict(zip(fields, [b" ".join(values[:-late]), *values[-late:]]))
        size = int(row[b"archive-length"])
        body = data[end + 1:end + 1 + size]
        head, payload = b"", body
        if body.startswith(b"HTTP/"):
            head, gap, payload = body.partition(b"\r\n\r\n")
            head += gap
        when = row[b"archive-date"].decode().ljust(14, "0")
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
               row[b"url"].decode("utf-8", "replace"),
               f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
               row[b"ip-address"].decode(), row[b"content-type"].decode(),
               head.decode("utf-8", "replace"), payload, len(payload), sha1_base32(payload))
        at = end + 1 + size


def warc_records(data: bytes) -> Iterator[tuple]:
    """Records of one WARC file, in the order of :data:`READ`, by their declared lengths."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start) + 4
        head = dict(x.split(": ", 1) for x in data[start:end - 4].decode().split("\r\n")[1:])
        at = end + int(head["Content-Length"])
        block = data[end:at]
        http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        yield (head["WARC-Record-ID"].strip("<>"), head["WARC-Type"],
               head.get("WARC-Refers-To", "").strip("<>") or None, head.get("WARC-Target-URI"),
               head["WARC-Date"], (http + gap).decode("utf-8", "replace"), payload,
               int(head["WARC-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:"))


def _rows(records: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])


def convert_arc(archives: DataFrame) -> DataFrame:
    """WARC-ready records (:data:`RECORD`) of ARC archives given as ``name``, ``content``.

    Empty and null archives have no records.
    """
    schema = _arrow(RECORD)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns):
                yield from _rows(arc_records(name.as_py(), data.as_py() or b""), schema)

    return archives.select("name", "content").mapInArrow(work, RECORD)


def mark_revisits(records: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the record whose equal payload came first by ``order``.

    It is null for that record itself, for payloads of fewer than ``least_bytes`` bytes,
    and for records that share the first one's ``order``. A record without an ``order``
    refers to none, and none refers to it.
    """
    first = (records.where((F.col("payload_bytes") >= least_bytes) & F.col(order).isNotNull()).groupBy("payload_digest")
             .agg(F.min(F.struct(order, "record_id")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("payload_digest", "first"))
    return (records.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when((F.col(f"first.{order}") < F.col(order))
                                            & (F.col("payload_bytes") >= least_bytes),
                                            F.col("first.record_id"))).drop("first"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as gzipped WARC files below ``path``.

    Records that refer to another are revisits and carry no payload.
    """
    revisit = F.col("refers_to").isNotNull()
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    size = F.octet_length("http_head") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), clean),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), size.cast("string")), F.lit("\r\n"))
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    (records.select(F.concat(head.cast("binary"), F.col("http_head").cast("binary"), body).cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records (:data:`READ`) of the WARC files below ``path``; one task reads a whole file.

    Without ``payload`` that column is null.
    """
    schema = _arrow(READ)
    place = schema.names.index("payload")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                found = warc_records(data.as_py())
                yield from _rows(found if payload else (
                    (*x[:place], None, *x[place + 1:]) for x in found), schema)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInArrow(work, READ))
