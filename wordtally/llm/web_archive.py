"""Derived WARC records: plain text and metadata of archived web responses.

Each response gives a ``conversion`` record with the page's text and a ``metadata`` record
with its title, links and the headers of its source. Both refer to the response by its
record id and carry digests, so a derived archive can be traced and checked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.texts import text_function
from wordtally.session import table_path

# Elements whose content is no text of the page, and those that begin a new line.
HIDDEN = ("script", "style", "template", "noscript")
BLOCKS = set("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
             "hr li main nav ol p pre section table td th title tr ul".split())

_NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9-]*)")
_LINK = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# A quote opens a value only after an equals sign; elsewhere it is a character like any other.
_TAG = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""")
_CLOSE = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in HIDDEN}


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC headers hold it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _tag_end(page: str, start: int) -> int:
    """The end of a tag, skipping each ``>`` in a quoted value; the first ``>`` where a quote never closes."""
    end = _TAG.match(page, start).end()
    return end if page.startswith(">", end) else page.find(">", start)


def read_page(page: str) -> tuple[str, str, list[str]]:
    """Text, title and link targets of an HTML page, read in one pass.

    Scripts, styles and comments are skipped, entities decoded and blank lines dropped. An
    unclosed comment, script or tag runs to the end of the page.
    """
    parts, links, title, at, size = [], [], "", 0, len(page)
    while at < size:
        tag = page.find("<", at)
        if tag < 0:
            parts.append(page[at:])
            break
        parts.append(page[at:tag])
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = end + 3 if end >= 0 else size
            continue
        name = _NAME.match(page, tag + 1)
        if not name and page[tag + 1:tag + 2] not in ("!", "?"):
            parts.append("<")
            at = tag + 1
            continue
        end = _tag_end(page, tag)
        at = end + 1 if end >= 0 else size
        if not name:
            continue
        element, opening = name[1].lower(), page[tag + 1] != "/"
        if element in BLOCKS:
            parts.append("\n")
        if opening and element in HIDDEN:
            close = _CLOSE[element].search(page, at)
            at = close.start() if close else size
        elif opening and element == "title" and not title:
            close = page.find("<", at)
            title = " ".join(html.unescape(page[at:close if close >= 0 else size]).split())
        elif opening and element == "a" and (link := _LINK.search(page, tag, at)):
            links.append(html.unescape(link[1] or link[2] or link[3] or ""))
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(filter(None, lines)), title, links


def responses_of_pages(pages: DataFrame, date: str) -> DataFrame:
    """Stored pages ``page_id, url, html`` as archived responses captured at ``date``.

    The record id is derived from the row, so reruns agree.
    """
    name = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url", "html"))
    record = F.regexp_replace(name, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    return pages.select("page_id", record.alias("record_id"), F.col("url").alias("target_uri"),
                        F.lit(date).alias("date"), F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"),
                        F.col("html").alias("payload"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``record_id, target_uri, date, http_headers, payload``.

    Other columns are kept. New ones are ``warc_type``, ``warc_headers`` (lines ending in CR
    LF) and ``block``. A null payload counts as empty and still gives both records; a null
    address or date gives a record without that header.
    """
    source = F.struct("record_id", "target_uri", "date", "http_headers", "payload")

    def derive(response: dict) -> tuple[list[dict]]:
        record, uri, date = (response[name] for name in ("record_id", "target_uri", "date"))
        payload = response["payload"] or ""
        text, title, links = read_page(payload)
        fields = [("title", title), *(("source-header", line) for line in (response["http_headers"] or "").splitlines()),
                  ("source-payload-digest", digest(payload.encode())), *(("outlink", _resolve(uri, link)) for link in links)]
        metadata = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value)
        records = []
        for kind, content_type, block in (("metadata", "application/warc-fields", metadata),
                                          ("conversion", "text/plain; charset=utf-8", text)):
            body = block.encode()
            headers = {
                "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record} {kind}')}>",
                "WARC-Refers-To": record, "WARC-Target-URI": uri, "WARC-Date": date,
                "WARC-Block-Digest": digest(body), "Content-Type": content_type, "Content-Length": len(body),
            }
            lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
            records.append({"warc_type": kind, "warc_headers": lines, "block": block})
        return (records,)

    made = text_function(lambda: derive, "records array<struct<warc_type string, warc_headers string, block string>>")
    kept = [name for name in responses.columns if name not in ("http_headers", "payload", "warc_type", "warc_headers", "block")]
    return responses.withColumn("_records", made(source)["records"]).select(*kept, F.inline("_records"))


def _resolve(base: str | None, link: str) -> str:
    """A link as an absolute address where its page's address allows it."""
    try:
        return urljoin(base or "", link)
    except ValueError:
        return link


def write_archive(records: DataFrame, folder: str) -> None:
    """Write derived records as gzip-compressed WARC files, one per partition."""
    record = F.concat(F.lit("WARC/1.1\r\n"), "warc_headers", F.lit("\r\n"), "block")
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and conversion records of every stored page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return derive_records(responses_of_pages(pages, "2026-01-01T00:00:00Z"))
