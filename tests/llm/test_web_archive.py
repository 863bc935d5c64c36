"""The web archive: what is stored once, and the exact way back to every page."""

from __future__ import annotations

import base64
import hashlib

import pytest
from starforge.llm.web_archive import list_records, restore_records, write_web_archive

#: Made-up pages with equal payloads, an accent, a null and an empty page, and a repeated row.
PAGES = [(1, "u1", "<p>é</p>", 0), (5, "u5", "<p>é</p>", 0), (3, None, "<p>é</p>", 0), (2, "u2", None, 0), (4, "u4", "", 0), (6, "u6", "x" * 300_000, 0), (7, "u7", "z", 0), (7, "u7", "z", 0)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, payload int")


def test_records_follow_equal_payloads(spark, pages, scratch) -> None:
    write_web_archive(pages, scratch + "/a")
    rows = sorted(map(tuple, list_records(spark, scratch + "/a").collect()), key=lambda r: r[0])
    largest = {html or "": max(i for i, _, h, _ in PAGES if (h or "") == (html or "")) for _, _, html, _ in PAGES}
    expected = []
    for i, _, html, _ in sorted(PAGES, key=lambda p: p[0]):
        data, top = (html or "").encode(), largest[html or ""]
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if i == top else "revisit", None if i == top else top))
    assert rows == expected
    assert spark.read.parquet(scratch + "/a/payloads").count() == len(largest)


def test_every_record_comes_back_whole(spark, pages, scratch) -> None:
    write_web_archive(pages, scratch + "/a")
    rows = restore_records(spark, scratch + "/a").collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in rows) == sorted((i, (h or "").encode()) for i, _, h, _ in PAGES)
    for r in rows:
        warc, http, end = r.headers.split("\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in warc.split("\r\n")[1:])
        body = len(r.payload) if fields["WARC-Type"] == "response" else 0
        assert end == "" and int(fields["Content-Length"]) == len(http) + 4 + body


def test_small_payloads_are_all_responses(spark, pages, scratch) -> None:
    write_web_archive(pages, scratch + "/a", min_bytes=1)
    kinds = {r.page_id: r.record_type for r in list_records(spark, scratch + "/a").collect()}
    assert kinds == {1: "revisit", 3: "revisit", 5: "response", 2: "response", 4: "response", 6: "response", 7: "response"}


def test_empty_table(spark, pages, scratch) -> None:
    write_web_archive(pages.limit(0), scratch + "/a")
    assert list_records(spark, scratch + "/a").count() == 0


def test_line_breaks_in_an_address_add_no_headers(spark, scratch) -> None:
    # An address made up to look like a header of its own.
    rows = [(1, "http://a/\r\nWARC-Refers-To: <urn:page:99>\r\n", "x"), (2, "http://b/\n", "y")]
    write_web_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    assert {(r.page_id, r.record_type, r.refers_to) for r in list_records(spark, f"{scratch}/archive").collect()} == {(1, "response", None), (2, "response", None)}
