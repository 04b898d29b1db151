"""Web archives: every page reads back, and lookups find the right captures."""

import base64
import gzip
import hashlib

import pytest

from spendlens.llm import warc

PAGES = [
    (5, "http://www.Example.com/a?x=1", "<p>é</p>"), (3, "https://sub.example.com/", "<p>é</p>"), (4, None, None), (6, "http://[bad", ""),
    (7, "http://example.com/a?x=1", "long " * 50_000), (8, "http://example.org/\r\nX: y", "HTTP/1.1\r\n\r\nContent-Length: 5"), (9, "http://example.com/a", "é"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    return warc.write_archive(pages, f"file://{tmp_path_factory.mktemp('warc')}/new")


def test_round_trip(archive):
    digest = lambda x: base64.b32encode(hashlib.sha1((x or "").encode()).digest()).decode()
    first = {}
    for page, _, html in sorted(PAGES):
        first.setdefault(html or "", page)
    expected = []
    for page, _, html in PAGES:
        refers = None if first[html or ""] == page else first[html or ""]
        payload = (html or "").encode() if refers is None else None
        expected.append((page, len((html or "").encode()), digest(html), "response" if refers is None else "revisit", refers, payload))
    rows = warc.read_archive(archive).drop("url").collect()
    assert sorted([(*r[:5], None if r.payload is None else bytes(r.payload)) for r in rows], key=lambda r: r[0]) == sorted(expected)


def test_look_up(archive):
    assert {r.page_id for r in warc.look_up(archive, ["https://example.com/a?x=1"]).collect()} == {5, 7}
    assert warc.look_up(archive, ["https://example.com/none"]).count() == 0


def test_files_are_gzip_members(archive):
    from pathlib import Path

    files = list(Path(archive.folder.removeprefix("file://")).glob("*.warc.gz"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\nWARC-Type") for f in files) == len(PAGES)


def test_empty_and_small(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", ""), (2, "b", ""), (2, "b", "")], "page_id long, url string, html string")
    assert warc.read_archive(warc.write_archive(pages.limit(0), f"file://{tmp_path}/none")).count() == 0
    rows = warc.read_archive(warc.write_archive(pages, f"file://{tmp_path}/small", least_bytes=1)).collect()
    assert [r.record_type for r in rows] == ["response"] * 3
