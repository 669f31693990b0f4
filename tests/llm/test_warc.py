"""Web archives: exact round trips, however the files are cut."""

from __future__ import annotations

import base64
import gzip
import hashlib

from revpulse.llm import warc
from revpulse.llm.staging import Workspace


def test_every_record_is_read_once(spark):
    # Made-up pages: empty, null, equal and long payloads, and line ends in an address.
    texts = ["", None, "a", "a", "a", "é" * 50_000, "\r\n\r\nWARC/1.1", "b"] + [f"page {i} " * (i % 40) for i in range(300)]
    pages = [(i - 3, None if i % 5 == 0 else f"http://a.example/{i}\n x", t) for i, t in enumerate(texts)]
    latest = {(t or ""): p for p, _, t in pages}
    work = Workspace(spark, "test")
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work.path}/warc", work)
    for size in (97, 4096, 1 << 24):
        got = {r.record_id: r for r in warc.read_archives(files, size).collect()}
        assert len(got) == len(pages) == warc.read_archives(files, size).count()
        for page, _, text in pages:
            r, raw = got[warc.record_id(page)], (text or "").encode()
            last = latest[text or ""]
            assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if last == page else ("revisit", warc.record_id(last)))
            assert r.payload == (raw if last == page else None)


def test_false_magic_is_passed_over():
    whole = warc.record(1, None, b"x", None)
    assert warc.first_record(warc.GZIP + b"junk" + whole, 50) == 7
    assert warc.first_record(warc.GZIP * 9, 20) is None


def test_no_pages(spark):
    work = Workspace(spark, "test")
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{work.path}/warc", work)
    assert warc.read_archives(files).count() == 0


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records of the usual types, some without a digest or a space after the colon."""
    def member(kind, block, *head):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}-{len(block)}>", *head, f"Content-Length:{len(block)}", "", ""]
        return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n")

    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"<p>").digest()).decode()
    http, body = "Content-Type: application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"
    records = [member("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"), member("request", b"GET / HTTP/1.1\r\n\r\n", http),
               member("response", body + b"<p>", http, digest), member("response", body + b"<p>x", http), member("revisit", body, http, digest),
               member("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\n<p>\r\n0\r\n\r\n", http, digest), member("metadata", b"", "WARC-Date:x")]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(records * 3))
    want = sorted([("warcinfo", 19, b"software: made up\r\n"), ("request", 0, b""), ("response", 3, b"<p>"), ("response", 4, b"<p>x"), ("revisit", 3, None),
                   ("response", 13, b"3\r\n<p>\r\n0\r\n\r\n"), ("metadata", 0, b"")] * 3, key=str)
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, bytes long")
    for size in (50, 700, 1 << 20):
        got = [(r.record_type, r.payload_bytes, r.payload and bytes(r.payload) if r.payload is not None else None) for r in warc.read_archives(files, size).collect()]
        assert sorted(got, key=str) == want
