"""Legacy ARC archives converted to WARC, and WARC archives read back."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import columns, map_arrow, stored

#: Names of the fields in an ARC header line that the conversion uses, as version blocks spell them.
URL, ADDRESS, DATE, KIND, LENGTH = b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"
#: The fields of archives whose version block doesn't name them.
FIELDS = {
    b"1": [URL, ADDRESS, DATE, KIND, LENGTH],
    b"2": [URL, ADDRESS, DATE, KIND, b"Result-code", b"Checksum", b"Location", b"Offset", b"Filename", LENGTH],
}
#: Payload bytes that leave a Python worker at once.
BATCH_BYTES = 8 << 20
RECORD_END = "\r\n\r\n"


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for at in range(batch.num_rows):
            content = batch["content"][at].as_py()
            yield batch["path"][at].as_py(), gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _batched(rows: Iterator[dict]) -> Iterator[dict]:
    held: list[dict] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 500 + sum(len(value) for value in row.values() if isinstance(value, bytes))
        if size > BATCH_BYTES:
            yield {name: [r[name] for r in held] for name in row}
            held, size = [], 0
    if held:
        yield {name: [r[name] for r in held] for name in held[0]}


def _header(line: bytes, names: list[bytes]) -> dict[bytes, bytes] | None:
    """The fields of an ARC header line, or None if it isn't one. Only the URL may hold spaces."""
    values = line.rstrip(b"\r").rsplit(b" ", len(names) - 1)
    fields = dict(zip(names, values))
    if len(values) == len(names) and fields[LENGTH].isdigit() and fields[DATE].isdigit():
        return fields
    return None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], bytes]]:
    """Place, header fields and block of each record after an archive's version block.

    The version block tells the version and names the fields of all later header lines.
    Blocks have the length that their header declares, whatever they contain; the last one
    may be cut short. Lines between records that aren't headers are skipped.
    """
    names, at = None, 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end]
        if names is None:
            fields = _header(line, FIELDS[b"2"]) or _header(line, FIELDS[b"1"])
        else:
            fields = _header(line, names)
        if fields is None:
            at = end + 1
            continue
        block = content[end + 1:end + 1 + int(fields[LENGTH])]
        if names is None and line.startswith(b"filedesc:"):
            version, _, named = block.partition(b"\n")
            named = named.split(b"\n", 1)[0].split()
            names = named if {URL, DATE, LENGTH} <= set(named) else FIELDS.get(version[:1], FIELDS[b"1"])
        else:
            names = names or list(fields)
            yield at, fields, block
        at = end + 1 + len(block)


def _time(digits: bytes) -> str:
    """An ARC date (``yyyymmddhhmmss``, perhaps without the last parts) as WARC writes it."""
    text = digits.decode()[:14]
    text += "00000101000000"[len(text):]
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP message, with the empty line that ends it, and the payload."""
    ends = [(at + len(end), end) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    cut = min(ends)[0] if ends else len(block)
    return block[:cut], block[cut:]


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC archives in a folder, compressed or not, with their WARC identity.

    Returns ``record_id``, ``target_uri``, ``ip``, ``date``, ``content_type``, ``type``
    (``response`` for an HTTP message, else ``resource``), ``http_header``, ``payload``,
    ``digest`` (SHA-1) and ``content_key`` (SHA-256). The same archives give the same identifiers
    each time. Every archive has to fit into a task's memory.
    """
    schema = columns(record_id="string", target_uri="string", ip="string", date="string", content_type="string",
                     type="string", http_header="binary", payload="binary", digest="binary", content_key="binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, content in _contents(batches):
            for at, fields, block in arc_records(content):
                is_http = block.startswith(b"HTTP/")
                header, payload = http_parts(block) if is_http else (b"", block)
                uri = fields[URL].decode(errors="replace")
                yield {
                    "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit('/', 1)[-1]}/{at}/{uri}')}",
                    "target_uri": uri, "ip": fields.get(ADDRESS, b"").decode(errors="replace"), "date": _time(fields[DATE]),
                    "content_type": fields.get(KIND, b"").decode(errors="replace"), "type": "response" if is_http else "resource",
                    "http_header": header, "payload": payload,
                    "digest": hashlib.sha1(payload).digest(), "content_key": hashlib.sha256(payload).digest()}

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return map_arrow(files, schema, lambda batches: _batched(rows(batches)))


def repeated_payloads(records: DataFrame, prefer: Column, min_bytes: int) -> DataFrame:
    """``record_id`` of records whose payload another one keeps: ``refers_to``, ``refers_uri``, ``refers_date``.

    Of equal payloads of at least ``min_bytes`` the record with the greatest ``prefer`` keeps it.
    Groups are reduced before they are shuffled; only identifiers and digests travel.
    """
    slim = stored(records.where(F.octet_length("payload") >= min_bytes).select(
        "record_id", "content_key", F.struct(prefer.alias("prefer"), "record_id", "target_uri", "date").alias("own")), "payloads")
    kept = slim.groupBy("content_key").agg(F.max("own").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    return slim.join(kept, "content_key").where(F.col("record_id") != F.col("kept.record_id")).select(
        "record_id", F.col("kept.record_id").alias("refers_to"), F.col("kept.target_uri").alias("refers_uri"),
        F.col("kept.date").alias("refers_date"))


def _warc_record(row: dict) -> bytes:
    """A WARC record without the empty lines that end it."""
    revisit = row["refers_to"] is not None
    is_http = row["type"] == "response"
    block = row["http_header"] + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else row["type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Target-URI": row["target_uri"],
        "WARC-Date": row["date"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response" if is_http else row["content_type"],
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{row['refers_to']}>",
            "WARC-Refers-To-Target-URI": row["refers_uri"],
            "WARC-Refers-To-Date": row["refers_date"],
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, prefer: Column | None = None,
                min_bytes: int = 1000) -> None:
    """Write every record of the ARC archives in a folder as WARC, compressed, to a new folder.

    Of records with equal payloads of at least ``min_bytes``, the one with the greatest
    ``prefer`` (an expression over the columns of ``read_arc``; by default the latest) keeps the
    payload and the others become revisits of it. An empty archive gives no records.
    """
    records = read_arc(spark, arc_folder)
    repeats = stored(repeated_payloads(records, F.col("date") if prefer is None else prefer, min_bytes), "revisits")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _batched({"value": _warc_record(row)} for batch in batches for row in batch.to_pylist())

    lines = map_arrow(records.drop("content_key").join(repeats, "record_id", "left"), columns(value="binary"), encode)
    (lines.select(F.col("value").cast("string")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").text(warc_folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC archive."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        block = content[end + 4:end + 4 + int(fields["Content-Length"])]
        yield fields, block
        at = end + 4 + len(block)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC archives in a folder.

    Returns ``record_id``, ``type``, ``target_uri``, ``date``, ``refers_to``, ``payload_digest`` (the
    stated SHA-1 in hexadecimal digits), ``http_header``, ``payload_bytes``, ``payload`` (null for revisits,
    or if not wanted) and ``intact``: whether the payload has its stated digest.
    """
    schema = columns(record_id="string", type="string", target_uri="string", date="string", refers_to="string",
                     payload_digest="string", http_header="string", payload_bytes="bigint", payload="binary", intact="boolean")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, content in _contents(batches):
            for fields, block in warc_records(content):
                is_http = fields.get("Content-Type", "").startswith("application/http")
                header, payload = http_parts(block) if is_http else (b"", block)
                revisit = fields["WARC-Type"] == "revisit"
                digest = base64.b32decode(fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"))
                yield {
                    "record_id": fields["WARC-Record-ID"].strip("<>"), "type": fields["WARC-Type"],
                    "target_uri": fields.get("WARC-Target-URI"), "date": fields["WARC-Date"],
                    "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
                    "payload_digest": digest.hex(), "http_header": header.decode(errors="replace"),
                    "payload_bytes": None if revisit else len(payload), "payload": payload if with_payload and not revisit else None,
                    "intact": revisit or hashlib.sha1(payload).digest() == digest}

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return map_arrow(files, schema, lambda batches: _batched(rows(batches)))
