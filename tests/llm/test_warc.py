"""Tests for chunked WARC reads and writes. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from skyledger.llm import warc, warc_files
from skyledger.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import make_df, add_conflicting_columns
from tests.support import collect_sorted_rows

LONG_TEXT = "é😀 page " * 3000
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "https://a.example/", LONG_TEXT),
    (-2, "https://b.example/x y\r\nWARC-Type: forged", LONG_TEXT),
    (7, None, None),
    (8, "https://c.example/é", ""),
    (9, "https://d.example/", FORGED_RECORD),
    (9, "https://d.example/", FORGED_RECORD),
    (None, "https://e.example/", FORGED_RECORD),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(payload: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d" % len(payload)
    return header + b"\r\n\r\n" + payload + b"\r\n\r\n"


@pytest.fixture
def pages(spark):
    return add_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["pages"], PAGES), "payload sha1 original header"
    )


@pytest.mark.parametrize("joins", ["spark", "nothing_fits_broadcast"])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    request, pages, tmp_path, joins
):
    request.getfixturevalue(joins)
    archives = warc.write_chunks(
        warc.build_page_chunks(pages, chunk_bytes=1001), str(tmp_path)
    )

    records = warc.describe_records(warc.read_chunks(archives, chunk_bytes=777))

    id_columns = [
        warc.header_field(warc.PAGE_ID_FIELD, name)
        for name in ("header", "original_header")
    ]
    actual = collect_sorted_rows(
        records,
        *id_columns,
        "record_type",
        "payload_bytes",
        "payload_digest",
        "is_intact",
    )
    assert actual == [
        (
            page_id,
            original_id,
            record_type,
            len(text.encode()),
            digest(text.encode()),
            True,
        )
        for page_id, original_id, record_type, text in [
            (None, None, "response", FORGED_RECORD),
            ("-2", None, "response", LONG_TEXT),
            ("5", "-2", "revisit", LONG_TEXT),
            ("7", None, "response", ""),
            ("8", "7", "revisit", ""),
            *[("9", None, "response", FORGED_RECORD)] * 2,
        ]
    ]


def test_chunks_have_cumulative_digest_and_can_be_rewritten(spark, pages, tmp_path):
    chunks = warc.build_page_chunks(
        pages.filter("page_id < 7"), datetime(2026, 1, 5), 10**6
    )
    warc.write_chunks(chunks.coalesce(1), f"file://{tmp_path}/first", archive_bytes=1)

    reloaded_chunks = warc.read_chunks(
        warc.list_archives(spark, f"{tmp_path}/first"), chunk_bytes=10_000
    )
    rewritten_archives = warc.write_chunks(
        reloaded_chunks, f"{tmp_path}/second", archive_bytes=1
    )

    payload = LONG_TEXT.encode()
    page_chunks = reloaded_chunks.filter(warc.header_field(warc.PAGE_ID_FIELD) == "5")
    assert collect_sorted_rows(page_chunks, "chunk_no", "data", "payload_digest") == [
        (n, payload[n * 10_000 :][:10_000], digest(payload[: (n + 1) * 10_000]))
        for n in range(4)
    ]
    original_contents = sorted(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "first").iterdir()
    )
    rewritten_contents = sorted(
        gzip.decompress(Path(path).read_bytes())
        for (path,) in collect_sorted_rows(rewritten_archives, "path")
    )
    assert original_contents == rewritten_contents and len(original_contents) == 2
    assert all(
        b"WARC-Date: 2026-01-05T00:00:00Z" in content for content in original_contents
    )
    assert all(content.endswith(payload + b"\r\n\r\n") for content in original_contents)


def test_streams_oversized_record_with_bounded_memory(tmp_path):
    size, block = 64 << 20, bytes(1 << 16)
    last_index = size // len(block) - 1
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size
    chunks = (
        (None if n else header, block, n == last_index) for n in range(last_index + 1)
    )

    tracemalloc.start()
    [(path, record_count, _)] = warc_files.write_archives(chunks, f"{tmp_path}/big", 1)
    lengths = [chunk.payload_bytes for chunk in warc_files.read_archive(path, 1 << 20)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (record_count, lengths[-1]) == (1, size) and peak_bytes < size / 10


@pytest.mark.parametrize(
    "content",
    [make_resource_record(b"payload")[:-6], b"text", make_resource_record(b"a") + b"b"],
)
def test_corrupt_archive_raises_error_with_filename(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)

    with pytest.raises(ValueError, match="damaged.warc"):
        list(warc_files.read_archive(f"{tmp_path}/damaged.warc", 4))


def test_non_strict_read_keeps_records_before_corruption(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut off")[:-6]
    )

    chunks = warc.read_chunks(warc.list_archives(spark, str(tmp_path)), strict=False)

    actual = collect_sorted_rows(chunks, "data", "is_last", col("error").isNotNull())
    assert actual == [(b"", False, True), (b"whole", True, False)]


def test_archive_writes_are_idempotent_and_atomic(tmp_path):
    for _ in range(2):
        list(
            warc_files.write_archives(
                [(b"head", b"data", True)], f"{tmp_path}/whole", 100
            )
        )
    with pytest.raises(ValueError, match="last chunk"):
        list(
            warc_files.write_archives(
                [(b"head", b"data", False)], f"{tmp_path}/dead", 100
            )
        )

    assert [file.name for file in tmp_path.glob("*.warc.gz")] == ["whole-00000.warc.gz"]


def test_orphaned_revisit_has_no_payload(pages, tmp_path):
    chunks = warc.build_page_chunks(pages).filter(
        col("header").contains("WARC-Type: revisit")
    )

    records = warc.describe_records(
        warc.read_chunks(warc.write_chunks(chunks, str(tmp_path)))
    )

    assert (
        collect_sorted_rows(records, "payload_bytes", "is_intact") == [(None, None)] * 2
    )
