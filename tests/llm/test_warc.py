"""Archive round trips on pages made up for the test."""

import hashlib
import os

import pytest

from clientele.llm.warc import chunked, http_payload, join_segments, parse_records, read_archives, unchunked, write_archives

BOUNDARY = "\r\n\r\nWARC/1.1\r\n"


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"ab" * 9000, (BOUNDARY * 700).encode(), b"y" * 8185 + BOUNDARY.encode()):
        framed = chunked(payload)
        assert unchunked(framed) == payload and BOUNDARY.encode() not in framed
    assert http_payload(b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n") == (7, b"")


def test_segments_are_checked():
    assert join_segments([(2, 4, b"cd"), (1, None, b"ab")]) == b"abcd"
    for wrong in ([(1, None, b"ab"), (3, 4, b"cd")], [(1, None, b"ab"), (2, 5, b"cd")]):
        with pytest.raises(ValueError):
            join_segments(wrong)


def test_undivided_records_are_all_read():
    record = b"WARC-Type: response\r\nWARC-Record-ID: %d\r\nContent-Length: 4\r\n\r\n\r\n\r\n"
    assert [r[0] for r in parse_records(BOUNDARY.encode().join(record % k for k in range(3)) + b"\r\n\r\n")] == ["0", "1", "2"]
    with pytest.raises(ValueError):
        list(parse_records(record % 1 + b"more"))


def test_many_records_cross_read_buffers(spark, tmp_path):
    path = os.path.join(tmp_path, "many")
    write_archives(spark.range(0, 60_000, 1, 2).selectExpr("id page_id", "'u' url", "repeat('x', cast(id % 97 as int)) html"), path)
    assert read_archives(spark, path).selectExpr("count(distinct doc_id)", "count(*)").first() == (60_000, 60_000)


def test_pages_survive_the_archive(spark, tmp_path):
    long, hard = "é<p>" * 60_000, ("a" + BOUNDARY) * 3000
    pages = [(1, "http://a/", long), (2, "http://a/ b\r\nX: 1", hard), (3, None, long), (4, "u", None), (5, "u", ""), (6, "u", "short"),
             (7, "u", "short"), (None, "u", long), (8, "u", "w" * 1000), (9, "u", "w" * 1000), (10, "u", "w" * 999), (11, "u", "w" * 999)]
    path = os.path.join(tmp_path, "archives")
    write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string"), path)
    got = {r.doc_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        want = {1: 3, None: 3, 8: 9}.get(page_id)
        assert (r.refers_to, r.record_type) == (want, "response" if want is None else "revisit")
        assert bytes(r.payload) == (raw if want is None else b"")


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
