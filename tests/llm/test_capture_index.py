"""Archives and their index: exact round trips, single look-ups, damaged records."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from entitywatch.llm import capture_index, queries


def expected(rows, least_bytes=0):
    payloads = {page: (html or "").encode() for page, html in rows}
    largest = {}
    for page, payload in payloads.items():
        largest[payload] = max(page, largest.get(payload, page))
    out = set()
    for page, payload in payloads.items():
        again = len(payload) >= least_bytes and largest[payload] != page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.add((page, len(payload), digest, "revisit" if again else "response", largest[payload] if again else None))
    return out


def test_all_pages_come_back(spark, tables_dir):
    pages = queries.read_table(spark, tables_dir, "pages").select("page_id", "html").collect()
    rows = queries.archived_pages(spark, tables_dir).collect()
    assert len(rows) == len(pages)
    assert set(map(tuple, rows)) == expected(pages)


@pytest.fixture()
def odd_pages(spark):
    rows = [(1, None, None), (2, "http://a.example/x y", ""), (3, "http://b.example:8080/é", "<p>é</p>"), (4, "no url", "<p>é</p>"),
            (5, "http://b.example/\r\nX: 1", "x" * 3_000_000), (6, "HTTP://A.Example/x", "a\r\n\r\nb")]
    rows += [(100 + i, "http://one.example/", f"page {i % 7}") for i in range(50)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, key string")


def test_odd_pages_in_small_blocks_and_archives(odd_pages, monkeypatch):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 3)
    rows = capture_index.archive_and_read_back(odd_pages).collect()
    assert set(map(tuple, rows)) == expected([(r["page_id"], r["html"]) for r in odd_pages.collect()])
    assert capture_index.archive_and_read_back(odd_pages.limit(0)).count() == 0


def test_repeated_rows_and_small_payloads(spark, odd_pages, scratch_dir):
    twice = odd_pages.where("page_id < 5").unionByName(odd_pages.where("page_id = 4"))
    rows = capture_index.archive_and_read_back(twice).collect()
    assert sorted(r["page_id"] for r in rows) == [1, 2, 3, 4, 4]
    entries = capture_index.write_archives(twice, f"{scratch_dir}/plain", least_bytes=1000)
    assert {r["record_type"] for r in capture_index.read_captures(entries, f"{scratch_dir}/plain").collect()} == {"response"}


def test_one_capture_is_found_by_its_url(spark, odd_pages, scratch_dir):
    files = capture_index.write_index(capture_index.write_archives(odd_pages, scratch_dir), scratch_dir)
    key = odd_pages.where("page_id = 6").select(capture_index.capture_key(odd_pages["url"], odd_pages["page_id"]).alias("key"))
    assert key.first()["key"] == "example,a)/x 6"
    capture = capture_index.read_captures(capture_index.look_up(key, scratch_dir, files), scratch_dir).collect()
    assert [(r["page"], bytes(r["payload"])) for r in capture] == [("6", b"a\r\n\r\nb")]
    missing = spark.createDataFrame([("zzz",), ("",)], "key string")
    assert capture_index.look_up(missing, scratch_dir, files).count() == 0
    assert any(name.endswith(".warc.gz") for name in os.listdir(scratch_dir))


def test_a_damaged_payload_is_noticed():
    record = capture_index.warc_record(1, "http://a.example/", b"content", None, False, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        capture_index.read_record(record.replace(b"content\r\n", b"CONTENT\r\n"))
