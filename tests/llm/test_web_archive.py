"""Archives: an exact round trip of pages made up for the test."""

import gzip
import hashlib

from pyspark.sql import functions as F

from curvelab.llm.web_archive import archive_records, http_payload, page_records, read_archive, write_archive

TRAP = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_round_trip(spark, tmp_dir):
    long, same = "é<p>" * 40_000, "x" * 100
    rows = [(5, "u", same), (3, "http://a/ b\r\nX: y", same), (9, None, same), (4, "v", "x" * 99), (2, "v", "x" * 99), (1, "n", None), (7, "t", TRAP * 3), (8, "l", long)]
    rows += [(6, "l", long), (None, "z", "no id"), (3, "again", same)]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_dir}/a", segment_bytes=1000)
    got = read_archive(spark, f"{tmp_dir}/a").collect()
    assert all(r.complete for r in got)
    html = {i: (h or "").encode() for i, _, h in rows}
    first = {3: None, 5: 3, 9: 3, 8: 6}
    want = []
    for i, _, h in rows:
        target = first.get(i)
        body = (h or "").encode()
        want.append((str(i), "revisit" if target else "response", target, len(body), hashlib.sha256(body).hexdigest(), b"" if target else html[i]))
    key = lambda x: tuple(map(str, x))
    assert sorted(((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got), key=key) == sorted(want, key=key)


def test_damaged_and_foreign_archives(spark, tmp_dir):
    page = {"page_id": 1, "url": "u", "payload": b"abc" * 500, "payload_digest": "d", "record_type": "response", "refers_to": None}
    records = [r + b"\r\n\r\n" for r in page_records(page, "00000000-0000-0000-0000-000000000001", "2000-01-01T00:00:00Z", 400)]
    assert len(records) > 3
    files = {"whole": records, "shuffled": records[::-1], "gap": records[:1] + records[2:], "cut": records[:-1]}
    plain = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: 43\r\n\r\nHTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    import os

    for name, parts in (files | {"foreign": [info, plain]}).items():
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/a.warc.gz", "wb") as f:
            f.write(b"".join(gzip.compress(p) for p in parts))
    read = lambda name: read_archive(spark, f"{tmp_dir}/{name}").collect()
    assert [(r.complete, bytes(r.payload)) for r in read("whole")] == [(True, page["payload"])]
    assert [(r.complete, bytes(r.payload)) for r in read("shuffled")] == [(True, page["payload"])]
    assert [r.complete for r in read("gap") + read("cut")] == [False, False]
    assert [(r.complete, bytes(r.payload), r.page_id) for r in read("foreign")] == [(True, b"hello", None)]


def test_no_pages(spark, tmp_dir):
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_dir}/a")
    assert read_archive(spark, f"{tmp_dir}/a").select(F.col("page_id")).collect() == []


def test_chunks():
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\nabc\r\n0\r\n\r\n") == (b"abc", 3, True)
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n") == (b"abc", 3, False)
    assert list(archive_records(b"")) == []
