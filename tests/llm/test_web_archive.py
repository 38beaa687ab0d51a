"""Derived archive records: text, links between records, digests, and files read back."""

import glob
import gzip
import hashlib
import re

from wordtally.llm.web_archive import derive_records, digest, page_derivatives, read_page, write_archive


def test_page_text():
    page = ("<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><script>if (a<b) '</p>'</SCRIPT ><p>One<br>two "
            '<b>bold</b><!-- <p>no --><a title="a>b" href=\'/x?a=1&amp;b=2\'>link</a></p>3 < 4 &lt; 5')
    assert read_page(page) == ("A & B\nOne\ntwo boldlink\n3 < 4 < 5", "A & B", ["/x?a=1&b=2"])


def test_quotes_inside_quoted_values():
    for page, text in (("<a title=\"It's here\">We don't know</a> why", "We don't know why"),
                       ("<i title='say \"x'>one \"two\"</i> three", 'one "two" three'),
                       ('<b title="' + "a>" * 20 + '">bold</b>', "bold"), ("<b it's>bold</b> isn't > 3", "bold isn't > 3")):
        assert read_page(page)[0] == text
    assert read_page("<p title=\"l'eau\"><a href='/x'>d'ici</a>")[2] == ["/x"]


def test_broken_pages_end_quietly():
    for page, text in (("", ""), ("a<!-- open", "a"), ("a<script>open", "a"), ("a<b", "a"), ("<" * 50_000, "<" * 50_000),
                       ("<a '" * 20_000, ""), ("plain", "plain")):
        assert read_page(page)[0] == text


SCHEMA = "page_id long, record_id string, target_uri string, date string, http_headers string, payload string, block int"


def test_records_refer_to_their_response_and_carry_digests(spark):
    rows = [(1, "<urn:uuid:1>", "http://a.example/x/", "2026-01-01T00:00:00Z", "Content-Type: text/html\r\nServer: s", "<p>é<a href=y>z</a>", 0),
            (2, "<urn:uuid:2>", None, None, None, None, 0)]
    records = derive_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.page_id, r.warc_type) for r in records] == [(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion")]
    for row in records:
        headers = dict(line.split(": ", 1) for line in row.warc_headers.splitlines())
        assert headers["WARC-Refers-To"] == f"<urn:uuid:{row.page_id}>"
        assert headers["WARC-Block-Digest"] == digest(row.block.encode())
        assert int(headers["Content-Length"]) == len(row.block.encode())
    assert records[0].block == (f"source-header: Content-Type: text/html\r\nsource-header: Server: s\r\n"
                                f"source-payload-digest: {digest(rows[0][5].encode())}\r\noutlink: http://a.example/x/y\r\n")
    assert records[1].block == "éz" and records[3].block == ""
    assert derive_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_written_archives_read_back(spark, scratch, data_root):
    records = page_derivatives(spark, f"{data_root}/sf0.001")
    write_archive(records, f"{scratch}/warc")
    found = []
    for path in glob.glob(f"{scratch}/warc/*.gz"):
        data, at = gzip.open(path).read(), 0
        while at < len(data):
            head = data.index(b"\r\n\r\n", at)
            lines = data[at:head].decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            start, at = head + 4, head + 4 + int(headers["Content-Length"]) + 4
            assert lines[0] == "WARC/1.1" and data[at - 4:at] == b"\r\n\r\n"
            found.append((headers["WARC-Record-ID"], hashlib.md5(data[start:at - 4]).hexdigest()))
    assert sorted(found) == sorted((re.search("Record-ID: (.*?)\r", r.warc_headers)[1], hashlib.md5(r.block.encode()).hexdigest())
                                   for r in records.collect())
