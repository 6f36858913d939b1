"""ARC archives of both versions, made up for the test, through the conversion and back."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from martforge.llm import archives as A

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def archive(version: bytes, records: list[tuple[bytes, bytes, bytes]]) -> bytes:
    """An ARC file of records (URL, date, block)."""
    extra, names = (b"", V1) if version == b"1" else (b" 200 - - 0 a.arc", V2)

    def line(url: bytes, date: bytes, kind: bytes, block: bytes) -> bytes:
        return b" ".join([url, b"192.0.2.7", date, kind]) + extra + b" %d\n" % len(block) + block + b"\n"

    return line(b"filedesc://a.arc", b"19990101000000", b"text/plain", version + b" 0 test\n" + names + b"\n") + b"".join(
        line(url, date, b"text/html", block) for url, date, block in records)


def page(body: bytes, line_end: bytes = b"\r\n") -> bytes:
    return line_end.join([b"HTTP/1.0 200 OK", b"Server: test", b"", b""]) + body


LONG = "Grüße ".encode() * 300
TRICKY = b"text\n\nhttp://x.test/ 192.0.2.7 20000101000000 text/html 5\nWARC/1.1\r\n\r\n\r\n\r\nend"
FIRST = [
    (b"http://a.test/one", b"20000102030405", page(LONG)),
    (b"http://a.test/with space", b"200001020304", page(TRICKY, b"\n")),
    (b"http://a.test/empty", b"20000102030406", page(b"")),
    (b"dns:a.test", b"20000102030407", b"20000102030407\na.test. 60 IN A 192.0.2.7\n"),
]
SECOND = [
    (b"http://b.test/copy", b"20010102030405", page(LONG)),
    (b"http://b.test/image", b"99999999999999", page(bytes(range(256)))),
    (b"http://b.test/short copy", b"20010102030406", page(TRICKY)),
]


@pytest.fixture()
def arc_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "arc")
    os.mkdir(folder)
    first, second = archive(b"1", FIRST), archive(b"2", SECOND)
    with open(f"{folder}/a.arc", "wb") as file:
        file.write(first.replace(b"dns:a.test 1", b"not a header\n\ndns:a.test 1"))
    with open(f"{folder}/b.arc.gz", "wb") as file:
        file.write(gzip.compress(second[:200]) + gzip.compress(second[200:]))
    with open(f"{folder}/c.arc", "wb"):
        pass
    return folder


def test_every_payload_survives_and_copies_become_revisits(spark, arc_folder, scratch_dir):
    A.convert_arc(spark, arc_folder, f"{scratch_dir}/warc")
    found = {r["target_uri"].encode(): r for r in A.read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == len(FIRST + SECOND)
    for url, _, block in FIRST + SECOND:
        record = found[url]
        payload = A.http_parts(block)[1] if block.startswith(b"HTTP") else block
        assert record["payload_digest"] == hashlib.sha1(payload).hexdigest() and record["intact"]
        if url != b"http://a.test/one":
            assert bytes(record["payload"]) == payload and record["payload_bytes"] == len(payload)
    copy = found[b"http://a.test/one"]
    assert (copy["type"], copy["refers_to"], copy["payload"]) == ("revisit", found[b"http://b.test/copy"]["record_id"], None)
    assert copy["http_header"] == "HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
    assert found[b"dns:a.test"]["type"] == "resource"
    assert [found[url]["date"] for url in (b"http://a.test/with space", b"http://b.test/image", b"http://b.test/copy")] == [
        "2000-01-02T03:04:00Z", "1970-01-01T00:00:00Z", "2001-01-02T03:04:05Z"]


def test_the_preferred_copy_keeps_the_payload(spark, arc_folder, scratch_dir):
    A.convert_arc(spark, arc_folder, f"{scratch_dir}/warc", prefer=-F.unix_timestamp(F.to_timestamp("date")), min_bytes=10)
    revisits = A.read_warc(spark, f"{scratch_dir}/warc").where("refers_to is not null").select("target_uri").collect()
    assert {r[0] for r in revisits} == {"http://b.test/copy", "http://b.test/short copy"}


def test_an_archive_cut_short_keeps_what_it_holds():
    content = archive(b"1", FIRST[:1])[:-100]
    (_, fields, block), = A.arc_records(content)
    assert fields[A.URL] == b"http://a.test/one" and page(LONG).startswith(block) and len(block) > 1000


def test_archives_without_a_version_block_are_read():
    record = archive(b"2", SECOND[:1]).split(b"\n", 3)[3]
    (_, _, block), = A.arc_records(record)
    assert block == page(LONG)


def test_identifiers_are_the_same_each_time(spark, arc_folder):
    ids = [{r[0] for r in A.read_arc(spark, arc_folder).select("record_id").collect()} for _ in range(2)]
    assert ids[0] == ids[1] and len(ids[0]) == len(FIRST + SECOND)
