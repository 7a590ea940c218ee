"""Fault-tolerant reader for plain or gzip-compressed WARC archives (ISO 28500).

A record is accepted only if its framing and all its digests are valid. After a validation failure, the
reader resynchronizes at the next valid gzip member or version line and reports the skipped bytes
as a quarantined gap. Records and gaps together account for every byte of a file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rillwork.llm.layout import stored

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_LOCATION_FIELDS |= {"inner_offset": pa.int64(), "inner_length": pa.int64()}
_NAMED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_ENTRY_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {"fault": pa.string(), "salvaged": pa.bool_()}
    | dict.fromkeys([*_NAMED_FIELDS, "warc_header", "http_header"], pa.string())
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD_NAME = r"[\w!#$%&'*+.^`|~-]++"
_FIELD = re.compile(rf"\r\n({_FIELD_NAME}):[ \t]*([^\r\n]*)")
# Matching stops at the first non-field line, so parsing stays linear even with many spurious version lines.
_HEADER = re.compile(
    rf"WARC/1\.[01](?:\r\n(?:{_FIELD_NAME}:|[ \t])[^\r\n]*+){{0,1000}}+".encode()
)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HTTP_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})\s", re.IGNORECASE
)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_INFLATE_STEP = 1 << 14
_BATCH_BYTES = 4 << 20


class _CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message is the fault code."""


def _verify_digest(labelled_digest: str | None, content: bytes, fault: str) -> None:
    """Verify ``content`` against a digest such as ``sha1:BASE32``. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError(fault)


def _parse_header_fields(header: str) -> dict[str, str]:
    pairs = [
        (name.lower(), value.rstrip(" \t"))
        for name, value in _FIELD.findall(_LINE_FOLD.sub(" ", header))
    ]
    names = [name for name, _ in pairs]
    # A truncated header runs into the next one, which shows up as a duplicate required field.
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("bad_header")
    return dict(pairs)


def _parse_record(data: bytes, start: int) -> tuple[list[dict], int]:
    if not _VERSION_LINE.match(data, start):
        raise _CorruptRecordError("no_record_start")
    header_end = _HEADER.match(data, start).end()
    if not data.startswith(_BLANK_LINE, header_end):
        raise _CorruptRecordError(
            "truncated" if data.find(b"\n", header_end + 2) < 0 else "bad_header"
        )
    header = data[start:header_end].decode(errors="replace")
    fields = _parse_header_fields(header)
    block_start = header_end + len(_BLANK_LINE)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_header")
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError(
            "truncated" if block_end + len(_BLANK_LINE) > len(data) else "bad_length"
        )
    block = data[block_start:block_end]
    _verify_digest(fields.get("warc-block-digest"), block, "bad_block_digest")

    separator = fields.get("content-type", "").lower().startswith(
        "application/http"
    ) and _HTTP_HEADER_END.search(block)
    http_header, payload = (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )
    payload_size = len(payload)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_CONTENT_LENGTH.search(http_header)
        payload = None
        payload_size = int(length_match[1]) if length_match else None
    elif not (
        {"warc-truncated", "warc-segment-number"} & fields.keys()
        or b"transfer-encoding:" in http_header.lower()
    ):
        _verify_digest(fields.get("warc-payload-digest"), payload, "bad_payload_digest")
    record = {column: fields.get(name) for column, name in _NAMED_FIELDS.items()}
    record |= {
        "warc_header": header,
        "http_header": http_header.decode("latin-1") or None,
    }
    return [
        record | {"payload_bytes": payload_size, "payload": payload}
    ], block_end + len(_BLANK_LINE)


def _inflate_member(data: bytes, start: int, limit: int) -> tuple[bytes, int]:
    """Decompress one gzip member, verify its CRC and size, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    offset = start
    while not decompressor.eof:
        chunk = data[offset : offset + _INFLATE_STEP]
        if not chunk:
            raise _CorruptRecordError("truncated")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("bad_member") from error
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > limit:
            raise _CorruptRecordError("oversized_member")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_member_or_record(
    limit: int, data: bytes, start: int
) -> tuple[Iterator[dict] | list[dict], int]:
    if not data.startswith(_GZIP_MAGIC, start):
        return _parse_record(data, start)
    content, end = _inflate_member(data, start, limit)
    return _scan_records(content, _parse_record, _VERSION_LINE, "inner_"), end


def _scan_records(
    data: bytes, parse_fn: Callable, start_pattern: re.Pattern, prefix: str = ""
) -> Iterator[dict]:
    """Yield the entries parsed by ``parse_fn``, plus one gap per unparsable byte range, tagged with its first fault."""

    def build_location(start: int, end: int) -> dict:
        return {f"{prefix}offset": start, f"{prefix}length": end - start}

    offset, last_valid_end, fault = 0, 0, None
    while offset < len(data):
        try:
            entries, end = parse_fn(data, offset)
        except _CorruptRecordError as error:
            candidate = start_pattern.search(data, offset + 1)
            offset, fault = candidate.start() if candidate else len(data), fault or str(
                error
            )
            continue
        if fault:
            yield build_location(last_valid_end, offset) | {"fault": fault}
        for entry in entries:
            yield entry | build_location(offset, end)
        offset, last_valid_end, fault = end, end, None
    if fault:
        yield build_location(last_valid_end, offset) | {"fault": fault}


def salvage_archive(data: bytes, max_member_bytes: int = 1 << 30) -> Iterator[dict]:
    """Yield an archive's records and gaps in order. Gaps have a ``fault``; records after a gap are ``salvaged``."""
    is_damaged = False
    for entry in _scan_records(
        data,
        partial(_parse_member_or_record, max_member_bytes),
        _GZIP_MAGIC_OR_VERSION_LINE,
    ):
        is_damaged |= "fault" in entry
        yield entry | {"salvaged": is_damaged}


def _parse_archive_batches(
    max_member_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in salvage_archive(content.as_py(), max_member_bytes):
                buffer.append(entry | {"file": path})
                buffered_bytes += entry.get("inner_length", entry["length"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


@dataclass(frozen=True)
class ArchiveContents:
    """Records and gaps parsed from WARC archives. ``offset`` and ``length`` give a byte range in ``file``.

    In a compressed file, that range covers a whole gzip member, and ``inner_offset`` and
    ``inner_length`` locate the entry within the member's decompressed content.
    """

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. Revisit records have no ``payload``; their ``payload_bytes`` is the HTTP Content-Length."""
        return self.entries.where("fault IS NULL").drop("fault")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: each byte range that produced no record, with its first validation failure."""
        return self.entries.where("fault IS NOT NULL").select(
            *_LOCATION_FIELDS, "fault"
        )

    def stored(self) -> ArchiveContents:
        """Materialize the entries in the shared directory so that multiple actions don't reparse the archives."""
        return ArchiveContents(stored(self.entries, "archive-entries"))


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``path`` and ``content`` of a file, or of every file in a directory or matching a glob pattern."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def salvage_files(
    files_df: DataFrame, max_member_bytes: int = 1 << 30
) -> ArchiveContents:
    """Parse archives from a DataFrame with ``path`` and ``content`` columns, such as an uploads table.

    Null content is treated as an empty file, duplicate rows are each parsed, and other columns are ignored.
    """
    files_df = files_df.selectExpr("path", "coalesce(content, X'') AS content")
    return ArchiveContents(
        files_df.mapInArrow(
            partial(_parse_archive_batches, max_member_bytes),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
    )


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 30
) -> ArchiveContents:
    """Read archives from a file, directory or glob pattern on any file system that Spark supports.

    Corrupt data is quarantined and never fails the job, as is any member that decompresses to more
    than ``max_member_bytes``. Tasks load whole files, so each must be under 2 GB. An empty file or
    directory produces no rows. If a corrupt uncompressed record embeds a complete record in its
    payload, the embedded record is recovered and marked ``salvaged``.
    """
    return salvage_files(read_archive_files(spark, path), max_member_bytes)
