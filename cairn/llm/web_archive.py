"""Builds web-archive derivatives: metadata and plain-text records of HTTP responses.

Each response gives a metadata record (title, links and language as JSON) and a conversion
record (its readable text). Both refer to the response's record, keep its source headers
and carry digests of their own blocks; all are complete WARC/1.1 records in bytes, so that
writing them one after another makes a valid file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is not text, and those that end a line.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|pre|blockquote|title|hr|dt|dd)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
#: Headers of the response's record that its derivatives keep, when it has them.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
#: The WARC-Date of pages that were kept without one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD = (
    "page_id bigint, warc_type string, record_id string, refers_to string, target_uri string, block_digest string, "
    "source_digest string, content_length bigint, text string, record binary"
)


def sha1_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: str) -> str:
    """An identifier that a rerun gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def readable_text(page: str) -> str:
    """The text of a page as a reader sees it, a line per block."""
    page = TAG.sub("", BREAKS.sub("\n", SPACES.sub(" ", HIDDEN.sub(" ", page).replace("\r", "\n").replace("\n", " "))))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(page))).strip()


def page_metadata(page: str, uri: str) -> dict:
    visible = HIDDEN.sub(" ", page)
    title, language = TITLE.search(visible), LANGUAGE.search(visible)
    links = []
    for found in LINK.findall(visible):
        target = html.unescape("".join(found)).strip()
        try:
            links.append(urljoin(uri, target))
        except ValueError:  # such as a bracket in a host name: kept as written
            links.append(target)
    return {"title": SPACES.sub(" ", html.unescape(title[1])).strip() if title else None, "lang": language and language[1], "links": links}


def header_value(value: str) -> str:
    """A header is one line."""
    return " ".join(value.split())


def build_record(kind: str, source: dict[str, str], source_id: str, content_type: str, block: bytes) -> tuple[str, str, bytes]:
    """The id, block digest and bytes of a derived record."""
    own, digest = record_id(source_id, kind), sha1_digest(block)
    headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source_id}
    headers |= {name: header_value(source[name]) for name in KEPT_HEADERS if source.get(name)}
    headers |= {"WARC-Block-Digest": digest, "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return own, digest, f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in RECORD.split(", "))])
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(begin, 500).to_pylist():
                page, source = row["html"] or "", dict(row["headers"] or ())
                uri, source_id = source.get("WARC-Target-URI") or "", source["WARC-Record-ID"]
                text, payload = readable_text(page), sha1_digest(page.encode())
                metadata = page_metadata(page, uri) | {"source-headers": source, "payload-digest": payload}
                blocks = (
                    ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False).encode()),
                    ("conversion", "text/plain; charset=utf-8", text.encode()),
                )
                for kind, content_type, block in blocks:
                    own, digest, record = build_record(kind, source, source_id, content_type, block)
                    rows.append((row["page_id"], kind, own, source_id, uri or None, digest, payload, len(block), block.decode(), record))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    responses: page_id, html, headers (map of the response record's WARC headers, with its
    WARC-Record-ID); other columns are ignored. Returns page_id, warc_type, record_id,
    refers_to, target_uri, block_digest, source_digest (of the html), content_length, text (the
    block) and record (the whole record in bytes). A null or empty page gives records with no
    title, links or text. A row without a record id fails. Repeated rows give equal records. Bytes that are
    not UTF-8, in pages or headers, become replacement characters.
    """
    headers = F.transform_values("headers", lambda _, value: F.make_valid_utf8(value)).alias("headers")
    return responses.select(F.col("page_id").cast("bigint"), F.make_valid_utf8("html").alias("html"), headers).mapInArrow(derive, RECORD)


def response_headers(page_id: Column, url: Column, date: str = UNKNOWN_DATE) -> Column:
    """WARC headers for pages that were kept without theirs; the id follows from the page's.

    date: when the pages were captured. Every record must have a date, so pages of unknown age get a fixed one.
    """
    digest = F.sha1(F.concat_ws(" ", F.lit("response"), page_id.cast("string"), url).cast("binary"))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))]
    name = F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-a"), parts[3], F.lit("-"), parts[4], F.lit(">"))
    return F.create_map(F.lit("WARC-Record-ID"), name, F.lit("WARC-Target-URI"), F.coalesce(url, F.lit("")), F.lit("WARC-Date"), F.lit(date))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The derivative records of all web pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return build_derivatives(pages.withColumn("headers", response_headers(F.col("page_id"), F.col("url"))))
