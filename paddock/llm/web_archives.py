"""Converts legacy ARC archives of web captures to WARC, and reads WARC archives.

An ARC file begins with a version block. It names the fields of the lines that stand before
every capture, which differ between versions 1 and 2, and the last field is the length of
what follows. WARC records need more than ARC has. Identifiers are derived from a capture's
place, timestamps and types from its header line, and digests from its bytes. Of captures
with the same payload, the first one becomes a response. The others become revisits, which
refer to it and leave the payload out.

Archives are read as whole files, unpacked while reading, and written by Spark as text whose
line separator is the end of a WARC record. A task that is run again leaves no half file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VERSION_FIELDS = {  # of an ARC header line, where the version block doesn't name them
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
RECORDS_PER_FILE = 20_000
BATCH_BYTES = 8_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("record_id string, uri string, ip string, date string, content_type string, head binary, payload binary, "
           "payload_digest string, block_digest string")
RECORD = ("record_id string, type string, uri string, date string, refers_to string, payload_digest string, "
          "head binary, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unpacked(content: bytes) -> io.BufferedIOBase:
    """A stream over an archive file, whether it is compressed or not."""
    packed = content[:2] == b"\x1f\x8b"
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if packed else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its empty line, and the payload. Anything else is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, at + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    end = min(ends)[1] if ends else len(block)
    return block[:end], block[end:]


def arc_captures(stream: io.BufferedIOBase, place: str) -> Iterator[tuple]:
    """The captures of one ARC file as rows of ``CAPTURE``. ``place`` tells the file from all others.

    Lines that are no header line are passed over, so that reading goes on after a capture with
    a wrong length. A capture that ends early is kept as far as it goes.
    """
    fields = VERSION_FIELDS[b"1"].split()
    number = 0
    while line := stream.readline():
        if line.startswith(b"filedesc:"):
            version, *names = stream.read(int(line.split()[-1])).split(b"\n")
            named = next((n for n in names if n.startswith(b"URL ")), None)
            fields = (named or VERSION_FIELDS.get(version[:1], VERSION_FIELDS[b"1"])).split()
            continue
        known = dict(zip(fields, line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)))
        if not known.get(b"Archive-length", b"").isdigit() or not known[b"Archive-date"].isdigit():
            continue
        block = stream.read(int(known[b"Archive-length"]))
        head, payload = split_http(block)
        known = {name: value.decode("utf-8", "replace") for name, value in known.items()}
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{place}#{number}')}", known[b"URL"], known[b"IP-address"],
               warc_date(known[b"Archive-date"]), known[b"Content-type"], head, payload,
               digest(payload), digest(block))
        number += 1


def warc_date(digits: str) -> str:
    """The 14 digits of an ARC date as a timestamp. Missing digits at the end give the earliest time."""
    d = digits[:14] + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def warc_records(stream: io.BufferedIOBase, place: str) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``RECORD``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        known = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            known[name.strip().lower()] = value.strip()
        head, payload = split_http(stream.read(int(known.get("content-length", 0))))
        ids = (known[k].strip("<>") if k in known else None for k in ("warc-record-id", "warc-refers-to"))
        record_id, refers_to = ids
        yield (record_id, known.get("warc-type"), known.get("warc-target-uri"), known.get("warc-date"), refers_to,
               known.get("warc-payload-digest", "").removeprefix("sha1:") or None, head, payload)


def read_archives(spark: SparkSession, folder: str, parse: Callable[..., Iterator[tuple]], row: str) -> DataFrame:
    """Rows of all archive files below a folder."""
    schema = to_arrow_schema(StructType.fromDDL(row))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, content in zip(files.column(0), files.column(1)):
                held, size = [], 0
                for one in parse(unpacked(content.as_py()), path.as_py()):
                    held.append(one)
                    size += sum(len(v) for v in one if isinstance(v, bytes)) + 500
                    if size > BATCH_BYTES:
                        yield _rows(held, schema)
                        held, size = [], 0
                yield _rows(held, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInArrow(work, row)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder of ARC files, compressed or not: ``CAPTURE``."""
    return read_archives(spark, folder, arc_captures, CAPTURE)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records in a folder of WARC files, compressed or not: ``RECORD``. A revisit's payload is empty."""
    return read_archives(spark, folder, warc_records, RECORD)


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None,
            least_bytes: int = 0) -> None:
    """Writes the captures of a folder of ARC files as a new folder of compressed WARC files.

    Captures whose payload has ``least_bytes`` or more are written once. The first one is the
    response: the least in ``order``, a column over ``CAPTURE`` (the date, if not given), null
    last, then by identifier. An empty folder gives no records.
    """
    captures = read_arc(spark, arc_folder)
    order = F.col("date") if order is None else order
    placed = captures.where(F.length("payload") >= least_bytes).select(
        "payload_digest", F.struct(order.isNull().alias("none"), order.alias("order"), "record_id", "uri", "date").alias("own"))
    first = placed.groupBy("payload_digest").agg(F.min("own").alias("first"))
    again = placed.join(first, "payload_digest").where(F.col("own.record_id") != F.col("first.record_id"))
    again = again.select(F.col("own.record_id").alias("record_id"), "first")
    _as_text(captures.join(again, "record_id", "left")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_folder)


def _as_text(captures: DataFrame) -> DataFrame:
    """Each capture as a WARC record without its end. Lines whose value is null are left out."""
    again, http = F.col("first").isNotNull(), F.length("head") > 0
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = {
        "WARC-Type": F.when(again, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-IP-Address": F.when(~F.col("ip").isin("", "-", "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.when(~again, F.concat(F.lit("sha1:"), "block_digest")),
        "WARC-Profile": F.when(again, SAME_PAYLOAD),
        "WARC-Refers-To": F.concat(F.lit("<"), "first.record_id", F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("first.uri"),
        "WARC-Refers-To-Date": F.col("first.date"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.length(block).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()))
    whole = F.concat(F.concat(header, F.lit("\r\n\r\n")).cast("binary"), block)
    return captures.select(whole.cast("string").alias("value"))  # the writer passes the bytes on as they are
