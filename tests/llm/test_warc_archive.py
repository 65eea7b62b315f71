"""Archived pages and records come back byte for byte, and each payload is stored once. All pages are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import warc_archive
from starmart.llm.queries import archived_pages
from tests.llm.tables import folder_of

PAGES = "page_id long, url string, html string, payload_bytes string"  # a column that clashes with a result
LONG, EDGE, SHORT = "é" * 600, "x" * 1000, "x" * 999


def pages():
    html = [LONG, None, "", SHORT, LONG, EDGE, SHORT, EDGE, "own " * 500, LONG, LONG + " "]
    return ([(i, f"http://a.example/{i}\r\nWARC-Type: none", h, "x") for i, h in enumerate(html)]
            + [(9, "http://a.example/again", LONG, "x"), (None, None, LONG, "x")])


def test_each_page_has_its_payload_and_reference(spark, tmp_path):
    got = archived_pages(spark, folder_of(spark, tmp_path, pages=(pages(), PAGES))).collect()
    rows = [(k, (h or "").encode()) for k, _, h, _ in pages()]
    last = {p: max(k for k, q in rows if k is not None and q == p) for _, p in rows}
    want = [(k, len(p), hashlib.sha1(p).hexdigest(), *(("response", None) if len(p) < 1000 or last[p] == k else ("revisit", last[p])))
            for k, p in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert archived_pages(spark, folder_of(spark, tmp_path / "none", pages=([], PAGES))).count() == 0


def record(kind, uri, http, payload):
    block = http + (b"" if kind == "revisit" else payload)
    content = "application/http;msgtype=response" if http else "text/plain"
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {uri}\r\nContent-Type: {content}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_records_come_back_byte_for_byte(spark, tmp_path):
    http, folder = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n", str(tmp_path / "archive")
    records = [record("response", "u:1", http, b"\xff\x00\r\n\r\nbody"), record("response", "u:2", http, b"\xff\x00\r\n\r\nbody"),
               record("response", "u:3", http, b""), record("revisit", "u:4", http, b""), record("metadata", "u:5", b"", b"\xff\x00\r\n\r\nbody")]
    for part in (records[:2], records[1:]):  # one record arrives again with a later batch
        warc_archive.archive_records(spark.createDataFrame([(r, "x") for r in part] + [(None, "x")], "record binary, header string"), folder)
    back = warc_archive.read_archive(spark, folder)
    got = [bytes(r[0]) for r in back.select(warc_archive.whole_record(F.col("header"), F.col("payload"))).collect()]
    assert sorted(got) == sorted(records + [records[1]])
    assert spark.read.parquet(f"{folder}/payloads").count() == 2


def test_page_records_are_valid(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc_archive.archive_pages(spark.createDataFrame(pages(), PAGES), folder, "2024-05-01T00:00:00Z")
    for r in warc_archive.read_archive(spark, folder).withColumn("whole", warc_archive.whole_record(F.col("header"), F.col("payload"))).collect():
        warc, block = bytes(r.whole).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in warc.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(block) - 4 and fields[b"WARC-Payload-Digest"][5:].decode() == r.payload_sha1


def test_a_damaged_payload_is_not_handed_out(spark, tmp_path):
    folder = str(tmp_path / "archive")
    spark.createDataFrame([("0" * 64, b"changed")], "digest string, payload binary").write.parquet(f"{folder}/payloads")
    spark.createDataFrame([("WARC/1.1", "0" * 64)], "header string, digest string").write.parquet(f"{folder}/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_archive(spark, folder).collect()
