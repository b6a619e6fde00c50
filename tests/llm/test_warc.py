import base64
import hashlib

from shopledger.llm import warc
from tests.llm.small_tables import sentence


def test_pages_round_trip(spark, scratch):
    # Made up: one payload looks like the start of a record, one is larger than a segment.
    html = {1: "<p>one</p>", 2: sentence(1, 900), 3: "<p>one</p>", 4: None, 5: "", 6: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
            7: "ü" * 700, None: "no id"}
    rows = [(k, "http://example.com/\r\nx" if k == 1 else None, v, "clash") for k, v in html.items()] + [(2, None, html[2], "clash")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    path = scratch + "/warc"
    warc.write_archives(pages, path, segment_bytes=500, chunk_bytes=64)
    found = warc.read_pages(spark, path).collect()
    assert len(found) == len(rows) and all(r.whole for r in found)
    first = {3: 1, 5: 4}
    for row in found:
        payload = (html[row.page_id] or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("revisit" if row.page_id in first else "response")
        assert row.refers_to == first.get(row.page_id)
        assert row.payload is None if row.page_id in first else bytes(row.payload) == payload


def test_missing_segment_is_reported(spark, scratch):
    pages = spark.createDataFrame([(1, "http://example.com", sentence(2, 400))], "page_id bigint, url string, html string")
    path = scratch + "/warc"
    warc.write_archives(pages, path, segment_bytes=300)
    records = warc.read_records(spark, path)
    assert warc.join_segments(records).first().whole
    assert not warc.join_segments(records.where("segment <> 2")).first().whole


def test_empty_table_gives_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(pages, scratch + "/warc")
    assert warc.read_pages(spark, scratch + "/warc").count() == 0


def test_broken_chunk_framing_is_no_payload():
    assert warc.unchunk(b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.unchunk(b"4\r\nabc\r\n0\r\n\r\n") is None
    assert warc.unchunk(b"zz\r\n") is None
