"""Derivative records: an exact round trip of their bytes, and odd pages."""

import json

from cairn.llm.web_archive import build_derivatives, page_derivatives, readable_text, sha1_digest

SCHEMA = "page_id bigint, html string, headers map<string,string>, text string"


def parse(record: bytes):
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return headers, rest[:size]


def test_records_of_odd_pages(spark):
    page = '<html lang="de"><title>A &amp; B</title><style>p{}</style><p>Ein <b>Wort</b><br>zwei<script>var x="</p>"</script><a href="/c?d=1&amp;e">drei</a> 1 < 2</p><!-- no'
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://made.up/x", "WARC-Date": "2020-01-01T00:00:00Z"}
    bad = {"WARC-Record-ID": "<urn:uuid:2>", "WARC-Target-URI": None}
    pages = [(1, page, source, "x"), (1, page, source, "x"), (2, None, bad, None), (3, "<a href='http://[x'>" + "w " * 100_000, bad, "x"), (None, "", bad, "x")]
    rows = build_derivatives(spark.createDataFrame(pages, SCHEMA)).collect()
    assert len(rows) == 10 and sorted(map(repr, rows[:2])) == sorted(map(repr, rows[2:4]))
    for row in rows:
        headers, block = parse(row.record)
        assert block.decode() == row.text and headers["WARC-Block-Digest"] == row.block_digest == sha1_digest(block)
        assert headers["WARC-Refers-To"] == row.refers_to and headers["WARC-Record-ID"] == row.record_id and headers["WARC-Type"] == row.warc_type
    metadata, text = json.loads(rows[0].text), rows[1].text
    assert text == "A & B\nEin Wort\nzwei drei 1 < 2"
    assert (metadata["title"], metadata["lang"], metadata["links"]) == ("A & B", "de", ["http://made.up/c?d=1&e"])
    assert metadata["source-headers"] == source and parse(rows[1].record)[0]["WARC-Date"] == source["WARC-Date"]
    assert rows[5].text == "" and rows[7].content_length > 100_000
    assert build_derivatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hidden_parts_do_not_show():
    assert readable_text("a<script>b</script>c<!--d-->e &lt;f&gt;") == "a c e <f>"


def test_pages_give_two_linked_records_each(spark, sf001):
    found = page_derivatives(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert found.count() == 2 * pages == found.select("record_id").distinct().count()
    assert found.select("refers_to").distinct().count() == pages


def test_records_of_pages_without_headers_have_a_date(spark, tiny):
    records = page_derivatives(spark, tiny)
    assert records.count() > 0
    assert records.where("not contains(cast(record as string), 'WARC-Date: 1970-01-01T00:00:00Z')").count() == 0


def test_bytes_that_are_not_utf8(spark):
    pages = spark.sql("select 1L as page_id, cast(X'3C703E61FF62' as string) as html, map('WARC-Record-ID', '<urn:uuid:3>', 'WARC-Target-URI', cast(X'78FE' as string)) as headers")
    metadata, text = build_derivatives(pages).collect()
    assert text.text == "a\ufffdb" and metadata.target_uri == "x\ufffd"
