"""All pages and archives here are made up for the tests, and so is the damage done to them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from rillwork.llm.queries import archived_pages
from rillwork.llm.warc import parse_page_id, resolve_revisits, write_archives
from rillwork.llm.warc_salvage import read_archives, salvage_archive
from tests.comparing import assert_rows_equal
from tests.llm.corpora import to_id_text_pairs, edge_case_corpus, generate_prose, table

PAGES_SCHEMA = "page_id BIGINT, html STRING, url STRING"


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_warc_record(record_id: int, block: bytes, extra_headers: str = "") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Block-Digest: sha1:{_sha1(block)}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def _make_pages():
    embedded_record = _make_warc_record(0, b"a record inside a page").decode()
    return [
        *edge_case_corpus(),
        (10**6, embedded_record, "http://example.com/a b\r\nWARC-Type: revisit"),
    ]


def _expected(rows, min_bytes=0):
    pages = [(page_id, html.encode()) for page_id, html in to_id_text_pairs(rows)]
    for page_id, payload in pages:
        original_id = max(
            other_id for other_id, other_payload in pages if other_payload == payload
        )
        type_and_ref = (
            ("revisit", original_id)
            if page_id < original_id and len(payload) >= min_bytes
            else ("response", None)
        )
        yield page_id, len(payload), _sha1(payload), *type_and_ref


@pytest.mark.parametrize("rows", [_make_pages(), []], ids=["odd", "empty"])
def test_query_matches_reference_implementation(session, tmp_path, rows):
    table(session, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(archived_pages(session, str(tmp_path)), _expected(rows))


@pytest.mark.parametrize("compress", [True, False])
def test_payloads_round_trip_and_files_are_readable_by_other_tools(
    session, tmp_path, compress
):
    rows = [*_make_pages(), (10**6 + 1, "long " * 4_000_000, None)]
    path = tmp_path / "archives"
    write_archives(
        table(session, rows, PAGES_SCHEMA),
        str(path),
        min_revisit_bytes=3,
        compress=compress,
        file_megabytes=1,
    )
    archives = read_archives(session, str(path)).stored()
    actual = resolve_revisits(archives.records).select(
        parse_page_id("record_id"), "record_type", "payload"
    )
    record_types = [record_type for *_, record_type, _ in _expected(rows, 3)]
    assert sorted(map(tuple, actual.collect())) == sorted(
        (page_id, record_type, html.encode())
        for (page_id, html), record_type in zip(to_id_text_pairs(rows), record_types)
    )
    assert archives.gaps.isEmpty()
    contents = [
        file.read_bytes() for file in path.glob("*.warc.gz" if compress else "*.warc")
    ]
    assert b"".join(map(gzip.decompress if compress else bytes, contents)).count(
        b"WARC/1.1\r\n"
    ) == len(record_types)


def _corrupt_bytes(rng: random.Random, record: bytes) -> bytes:
    offset = len(record) - 12
    flipped = record[:offset] + bytes([record[offset] ^ 0xFF]) + record[offset + 1 :]
    fake_headers = b"\x1f\x8b\x08WARC/1.1\r\n" + rng.randbytes(50)
    return rng.choice(
        [
            flipped,
            record[: rng.randrange(1, offset)],
            record[rng.randrange(1, offset) :],
            fake_headers,
        ]
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_recovers_valid_records_and_quarantines_only_corrupt_bytes(pack):
    rng = random.Random(0)
    for _ in range(300):
        blocks = [generate_prose(rng, rng.randint(20, 60)).encode() for _ in range(8)]
        valid_mask = [rng.random() < 0.6 for _ in blocks]
        records = [
            pack(_make_warc_record(record_id, block))
            for record_id, block in enumerate(blocks)
        ]
        records = [
            record if is_valid else _corrupt_bytes(rng, record)
            for record, is_valid in zip(records, valid_mask)
        ]
        spans = zip(accumulate(map(len, records), initial=0), map(len, records), blocks)
        entries = list(salvage_archive(b"".join(records)))
        recovered = [
            (entry["offset"], entry["length"], entry["payload"])
            for entry in entries
            if "fault" not in entry
        ]
        assert recovered == [
            span for span, is_valid in zip(spans, valid_mask) if is_valid
        ]
        boundaries = list(accumulate((entry["length"] for entry in entries), initial=0))
        assert boundaries == [
            *(entry["offset"] for entry in entries),
            sum(map(len, records)),
        ]


@pytest.mark.parametrize(
    ("unit", "fault"),
    [
        (b"noise", "no_record_start"),
        (_make_warc_record(0, b"abc").replace(b"abc", b"abd"), "bad_block_digest"),
        (
            _make_warc_record(0, b"abc", f"WARC-Payload-Digest: sha1:{_sha1(b'')}\r\n"),
            "bad_payload_digest",
        ),
        (
            _make_warc_record(0, b"abc").replace(b"Length: 3", b"Length: 9"),
            "bad_length",
        ),
        (
            _make_warc_record(0, b"abc").replace(b"Length: 3", b"Length: 999999"),
            "truncated",
        ),
        (
            _make_warc_record(0, b"abc").replace(b"Length: 3", b"Length: -3"),
            "bad_header",
        ),
        (_make_warc_record(0, b"abc").replace(b"WARC-Date", b"Date"), "bad_header"),
        (b"WARC/1.0\r\n" * 200_000, "bad_header"),
        (gzip.compress(_make_warc_record(0, b"abc"))[:-8] + bytes(8), "bad_member"),
        (gzip.compress(bytes(100_000)), "oversized_member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_validation_check(unit, fault):
    gap, record = salvage_archive(
        unit + _make_warc_record(1, b"next", "X-Note: folded\r\n line\r\n"),
        max_member_bytes=10_000,
    )
    assert (gap["offset"], gap["length"], gap["fault"]) == (0, len(unit), fault)
    assert record["payload"] == b"next" and record["salvaged"]


def test_gaps_are_logged_per_file_and_within_multi_record_gzip_members(
    session, tmp_path
):
    first = _make_warc_record(1, b"one")
    second = _make_warc_record(2, b"two")
    (tmp_path / "whole.warc.gz").write_bytes(
        member := gzip.compress(first + b"noise" + second)
    )
    (tmp_path / "cut.warc").write_bytes(first + second[:-5])
    (tmp_path / "empty.warc").write_bytes(b"")
    archives = read_archives(session, str(tmp_path))
    assert_rows_equal(
        archives.records.select("payload", "salvaged"),
        [(b"one", False)] * 2 + [(b"two", True)],
    )
    assert {row.file.split("/")[-1]: row[1:] for row in archives.gaps.collect()} == {
        "whole.warc.gz": (0, len(member), len(first), 5, "no_record_start"),
        "cut.warc": (len(first), len(second) - 5, None, None, "truncated"),
    }
