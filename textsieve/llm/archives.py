"""Convert legacy ARC web archives to WARC.

An ARC file opens with a ``filedesc://`` record whose body declares the file's
version and the names of the header fields; each later record is one header
line with those fields and a body of exactly the declared length.  Version 1
has five fields, version 2 ten, so records are cut by the declaration and by
lengths, never by searching the payload.

``convert`` gives each capture what WARC asks for: a record id derived from
the capture itself (so a rerun writes the same id), an ISO timestamp, a
payload digest (SHA-1 in base32) and a type.  Among captures with equal
payloads the first one is a ``response``; the others become ``revisit``
records that name it and do not store the payload again.

Defined results: an ARC date that is no valid time becomes 1970-01-01; a
capture without an HTTP head is a ``resource`` whose whole body is payload and
is never made a revisit; a file cut off inside a record yields the records
before it; lines that are no header, such as one without a length, are passed
over up to the next header.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.storage import materialize

RECORDS_PER_FILE = 2000
RECORDS_PER_BATCH = 64
ARC_HEADER = re.compile(r"(.*?) ([0-9A-Fa-f]*[.:][0-9A-Fa-f.:]*|-) (\S+) (.*)")
RECORD_END = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

CAPTURE = pa.schema([
    ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
    ("head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("record_id", pa.string())])
CAPTURE_DDL = ("url string, ip string, date string, mime string, head binary, payload binary, "
               "payload_digest string, record_id string")
WARC_RECORD = pa.schema([
    ("headers", pa.map_(pa.string(), pa.string())), ("head", pa.binary()), ("payload", pa.binary())])
WARC_RECORD_DDL = "headers map<string,string>, head binary, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP head (with its blank line) and payload; no head: None and all."""
    if block.startswith(b"HTTP/"):
        end = block.find(b"\r\n\r\n")
        if end >= 0:
            return block[:end + 4], block[end + 4:]
    return None, block


def iso_time(arc_date: str) -> str:
    """``YYYYMMDDhhmmss`` (older files stop earlier) as an ISO timestamp."""
    try:
        digits = (arc_date + "00000101000000"[len(arc_date):])[:14]
        return datetime.datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def header_values(line: str, n: int) -> list[str]:
    """The ``n`` values of an ARC header line; none if the line is no header.
    URL and content type may hold spaces; address and date lie between them."""
    start, *rest = line.rsplit(" ", n - 4)
    found = ARC_HEADER.fullmatch(start)
    return [*found.groups(), *rest] if found and len(rest) == n - 4 and rest[-1].isdecimal() else []


def arc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """The captures of one ARC file, read record by record."""
    fields: list[str] = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while line := file.readline():
        values = header_values(line.rstrip(b"\r\n").decode("utf-8", "replace"), len(fields))
        if not values:
            continue
        body = file.read(int(values[-1]))
        if len(body) < int(values[-1]):
            return
        if values[0].startswith("filedesc://"):
            named = body.decode("utf-8", "replace").split("\n")[1:2]
            fields = named[0].split() if named and len(named[0].split()) >= 5 else fields
            continue
        record = dict(zip(fields, values))
        head, payload = split_http(body)
        digest, date = sha1_base32(payload), iso_time(record["Archive-date"])
        name = "\0".join((record["URL"], date, digest, sha1_base32(head or b"")))
        yield {"url": record["URL"], "ip": record["IP-address"], "date": date, "mime": record["Content-type"],
               "head": head, "payload": payload, "payload_digest": digest,
               "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"}


def warc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, cut by their declared lengths."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name] = value.strip()
        length = next((v for name, v in headers.items() if name.lower() == "content-length"), "")
        if not length.isdecimal():
            continue
        length = int(length)
        block = file.read(length)
        if len(block) < length:
            return
        head, payload = split_http(block)
        yield {"headers": list(headers.items()), "head": head, "payload": payload}


def read_archives(spark: SparkSession, path: str, parse, schema: pa.Schema, ddl: str) -> DataFrame:
    """One row per record of the archives under ``path``; each file is read
    as a stream inside one task."""

    def of_files(batches):
        for batch in batches:
            for content in batch.column(0):
                file = io.BytesIO(content.as_py())
                if file.getbuffer()[:2] == b"\x1f\x8b":
                    file = gzip.GzipFile(fileobj=file)
                rows = []
                for record in parse(file):
                    rows.append(record)
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("content").mapInArrow(of_files, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of ARC files (gzip or plain, versions 1 and 2)."""
    return read_archives(spark, path, arc_records, CAPTURE, CAPTURE_DDL)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files: their ``headers``, HTTP ``head`` and ``payload``."""
    return read_archives(spark, path, warc_records, WARC_RECORD, WARC_RECORD_DDL)


def http_header(head: Column, name: str) -> Column:
    """Value of one header of an HTTP head; NULL when absent or empty."""
    found = F.regexp_extract(head.cast("string"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert(captures: DataFrame, order: Column) -> DataFrame:
    """WARC records of ``captures``, one column ``record`` of record text.

    ``order`` (a number) decides which of several equal payloads is stored:
    the least, ties to the least record id."""
    web = F.col("head").isNotNull()
    numbered = captures.withColumn("_order", order)
    # One slim row per distinct payload that several captures share.
    first = (numbered.filter(web).groupBy("payload_digest")
             .agg(F.min(F.struct(F.col("_order").isNull(), "_order", "record_id", "url", "date")).alias("_first"),
                  F.count(F.lit(1)).alias("_n"))
             .filter("_n > 1").select("payload_digest", "_first"))
    first = materialize(first, "payloads")
    joined = numbered.join(first, "payload_digest", "left")
    revisit = web & F.col("_first").isNotNull() & (F.col("_first.record_id") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    kind = F.when(revisit, "revisit").when(web, "response").otherwise("resource")
    head = F.coalesce(F.col("head").cast("string"), F.lit(""))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload").cast("string")))
    refers = F.when(revisit, F.concat(
        line("WARC-Refers-To", F.col("_first.record_id")),
        line("WARC-Refers-To-Target-URI", F.col("_first.url")),
        line("WARC-Refers-To-Date", F.col("_first.date")),
        F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}\r\n"))).otherwise("")
    mime = F.when(web, F.concat(F.lit("application/http;msgtype=response"))).otherwise(F.col("mime"))
    return joined.select(F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.octet_length("payload").cast("string")), refers,
        line("Content-Type", mime), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzip files.  Every record ends with two line
    breaks, so Spark's text writer produces valid files by itself."""
    (records.write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
