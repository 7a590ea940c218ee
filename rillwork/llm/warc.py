"""Write pages as deduplicated WARC 1.1 archives: each payload is stored once and duplicates become revisit records.

Duplicates are detected from digests alone. A payload is shuffled only if a bitmap filter can't rule out that
its page is a revisit. Spark's own file writer commits the archives, so task retries don't duplicate output.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.layout import bitmap_semi_join, salted_join, stored, bitmap_anti_join
from rillwork.sinks.folders import Folder

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")

_BUNDLE_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


def _record_id(page_id: Column, content_hash: Column) -> Column:
    return F.format_string(
        "<urn:page:%d:%s>", page_id, F.hex(F.substring(content_hash, 1, 8))
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Returns null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _escape_uri(url: str | None) -> str:
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    block = _HTTP_HEADER % page["size"] + payload
    fields = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(
            page["sha1"] or hashlib.sha1(payload).digest()
        ),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["original_id"]:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = page["original_id"]
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _bundle_records(
    date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack about 1 MB of records per row, omitting the last byte, which the text writer restores as its line separator.

    That byte is a line feed, or the trailing zero of a gzip member whose uncompressed size is below 16 MB.
    """

    def to_record_batch(bundle: bytearray) -> pa.RecordBatch:
        padding = zlib.compress(b"", wbits=31) if compress and bundle[-1] else b""
        return pa.record_batch({"bundle": [bytes(bundle + padding)[:-1]]})

    buffer = bytearray()
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist():
                buffer += (
                    zlib.compress(_serialize_record(page, date), wbits=31)
                    if compress
                    else _serialize_record(page, date)
                )
                if len(buffer) >= _BUNDLE_BYTES:
                    yield to_record_batch(buffer)
                    buffer = bytearray()
    if buffer:
        yield to_record_batch(buffer)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate the payload of a page with a larger id, with the original's record id and URL."""
    digests = (
        pages.filter(F.col("size") >= min_bytes)
        .withColumn("sha1", F.unhex(F.sha1("payload")))
        .drop("payload")
    )
    digests = stored(digests, "payload-digests")
    groups = digests.groupBy("content").agg(
        F.expr("count(*) AS copies"), F.expr("max(struct(page_id, url)) AS top")
    )
    groups = stored(groups.filter("copies > 1"), "repeated-payloads")
    duplicates = salted_join(
        digests,
        groups,
        "content",
        ["page_id"],
        weights=groups.select("content", "copies"),
    )
    return duplicates.filter("page_id < top.page_id").select(
        *("page_id", "content", "url", "size", "sha1"),
        _record_id(F.col("top.page_id"), F.col("content")).alias("original_id"),
        F.col("top.url").alias("original_url"),
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_megabytes: int = 32,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the largest id is written as a
    response and the rest as revisits. Payloads are compared by SHA-256, since the format's SHA-1 has known
    collisions. With ``compress``, each record is a gzip member. Files roll over at about ``file_megabytes``,
    but a long page is never split. ``captured_at`` sets the record date and defaults to the current time.

    Null ``html`` becomes an empty payload. A null or empty URL becomes ``about:blank``, and whitespace and
    control characters in URLs are percent-encoded. Rows with a null id are dropped. Duplicate rows produce
    duplicate records, and other columns are ignored. Empty input produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    revisits = stored(_find_revisits(pages, min_revisit_bytes), "revisits")
    false_positives = bitmap_semi_join(pages, revisits, "page_id").join(
        revisits, ["page_id", "content"], "anti"
    )
    responses = bitmap_anti_join(pages, revisits, "page_id").unionByName(
        false_positives
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    records = records.withColumn(
        "record_id", _record_id(F.col("page_id"), F.col("content"))
    ).drop("page_id", "content")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundles = records.mapInArrow(
        partial(_bundle_records, date, compress), "bundle BINARY"
    ).selectExpr("string(bundle)")
    writer = bundles.write.option("maxRecordsPerFile", file_megabytes)
    writer.text(path, compression="none", lineSep="\x00" if compress else "\n")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(
                name, name.removesuffix(".txt") + (".warc.gz" if compress else ".warc")
            )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, or with null if that record is missing."""
    revisits = records.filter("record_type = 'revisit'")
    non_revisits = records.filter("record_type != 'revisit'")
    originals = non_revisits.select(F.col("record_id").alias("refers_to"), "payload")
    originals = bitmap_semi_join(originals, revisits, "refers_to").dropDuplicates(
        ["refers_to"]
    )
    return non_revisits.unionByName(
        salted_join(
            revisits.drop("payload"), originals, "refers_to", ["record_id"], "left"
        )
    )
