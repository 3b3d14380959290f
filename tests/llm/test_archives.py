"""Archived pages read back; all pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm import archives

PAYLOADS = [
    None, "", "<p>short</p>", "same page " * 400, "same page " * 400, "same page " * 400, "é\U0001f600ß" * 3000,
    "an archive inside a page:\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 30,
    "\nWARC/1.\nWARC/1.0\r\n\r\n" * 200, "0\r\n\r\n", "\r\n" * 3000, "x" * 300_000,
]
COLUMNS = "page_id long, url string, html string, record_type string, sha1 string"


def pages_of(spark, payloads):
    urls = [None, "https://example.org/a b\r\nWARC-Type: x", "http://example.org/é"]
    rows = [(2**60 + i, urls[i % 3], p, "clash", "clash") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_round_trip(spark, scratch):
    archives.write_archives(pages_of(spark, PAYLOADS), f"{scratch}/warc")
    read = archives.read_archives(spark, f"{scratch}/warc").withColumn("key", archives.record_key(F.col("record_id")))
    found = {int(r["key"]) - 2**60: r for r in read.collect()}
    assert sorted(found) == list(range(len(PAYLOADS)))
    original = {(p or ""): i for i, p in enumerate(PAYLOADS)}
    for i, payload in enumerate(PAYLOADS):
        raw = (payload or "").encode()
        r = found[i]
        assert r["problem"] is None
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        if original[payload or ""] == i:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, raw)
        else:
            assert (r["record_type"], r["payload"]) == ("revisit", None)
            assert r["refers_to"] == found[original[payload or ""]]["record_id"]
    sizes = archives.record_sizes(read, f"{scratch}/sizes").collect()
    assert {int(r["key"]) - 2**60: r["payload_bytes"] for r in sizes} == {
        i: len((p or "").encode()) for i, p in enumerate(PAYLOADS)
    }


def test_rows_without_id_and_repeated_rows(spark, scratch):
    rows = [(None, "u", "one" * 900), (None, "u", "two" * 900), (7, "u", "three" * 900), (7, "u", "three" * 900)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(df, f"{scratch}/warc")
    read = archives.read_archives(spark, f"{scratch}/warc").withColumn("key", archives.record_key(F.col("record_id")))
    assert sorted((r["key"] or "", bytes(r["payload"])) for r in read.collect()) == [
        ("", b"one" * 900), ("", b"two" * 900), ("7", b"three" * 900)
    ]


def test_empty_table(spark, scratch):
    archives.write_archives(pages_of(spark, PAYLOADS).filter(F.lit(False)), f"{scratch}/warc")
    assert archives.read_archives(spark, f"{scratch}/warc").isEmpty()


def segment(number, total, block):
    return {
        "record_type": "response", "content_type": "application/http;msgtype=response", "segment": number,
        "total_bytes": total, "block": block, "problem": None,
    }


@pytest.mark.parametrize(
    ("segments", "problem"),
    [
        ([segment(1, None, b"a\r\n\r\n"), segment(2, 7, b"bc")], None),
        ([segment(1, None, b"a\r\n\r\n"), segment(3, 7, b"bc")], "a segment is missing"),
        ([segment(1, None, b"a\r\n\r\n"), segment(2, None, b"bc")], "the segments do not add up to the total length"),
        ([segment(None, None, b"Transfer-Encoding: chunked\r\n\r\n5\r\nabc\r\n0\r\n\r\n")], "broken chunked framing"),
        ([segment(None, None, b"Transfer-Encoding: chunked\r\n\r\n3;x=y\r\nabc\r\n0\r\n\r\n")], None),
    ],
)
def test_damaged_segments_are_reported(segments, problem):
    payload, found = archives.joined_segments(segments)
    assert found == problem
    assert (payload is None) == (problem is not None)


def test_archives_of_other_writers(spark, scratch):
    """Made-up archives with one gzip member per record, other record types and a truncated end."""
    body = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\npage"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nx=y\r\n\r\n"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <%b>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    with open(f"{scratch}/crawl.warc.gz", "wb") as out:
        for record in (info, head % (b"b", len(body)) + body + b"\r\n\r\n", head % (b"c", 99) + body):
            out.write(gzip.compress(record))
    read = {r["record_id"]: r for r in archives.read_archives(spark, f"{scratch}/crawl.warc.gz").collect()}
    assert bytes(read["<a>"]["payload"]) == b"x=y"
    assert bytes(read["<b>"]["payload"]) == b"page"
    assert (read["<c>"]["payload"], read["<c>"]["problem"]) == (None, "cut short")
