"""Tests for WARC serialization, exact round trips and revisit records, using synthetic pages."""

import gzip
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce

from tagstream.llm import warc
from tests.compare import assert_same_rows
from tests.llm.corpus import create_table_df, add_conflicting_columns

FETCHED_AT = datetime(2025, 1, 1, tzinfo=UTC)
ON_LIMIT, BELOW = "é" * 500, "x" * 999
BODY_WITH_EMBEDDED_HEADERS = (
    "HTTP/1.1 404\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 200_000
)
PAGES = [
    *((page_id, f"http://example.com/{page_id}", ON_LIMIT) for page_id in range(200)),
    *((page_id, "http://example.com/small", BELOW) for page_id in (200, 201)),
    *(
        (page_id, "http://example.com/long", BODY_WITH_EMBEDDED_HEADERS)
        for page_id in (202, -(2**63))
    ),
    (203, None, None),
    (204, "http://example.com/a b\r\nWARC-Type: revisit", ""),
    (199, "http://example.com/199", ON_LIMIT),
    (None, "http://example.com/unnumbered", ON_LIMIT),
]


def read_gzip_members(directory: Path):
    """Yield each gzip member's headers and content block, parsed without the library."""
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            assert header_bytes.startswith(b"WARC/1.1\r\n") and block.endswith(
                b"\r\n\r\n"
            )
            yield BytesHeaderParser().parsebytes(header_bytes[10:]), block[:-4]
            remaining = decompressor.unused_data


def test_large_payloads_are_deduplicated_and_round_trip(spark, tmp_path, any_limits):
    pages_df = add_conflicting_columns(
        create_table_df(spark, "pages", PAGES), "payload"
    ).repartition(3)
    warc.write_archives(
        warc.page_records(pages_df, FETCHED_AT), str(tmp_path / "raw crawl")
    )
    warc.deduplicate_archives(
        spark, str(tmp_path / "raw crawl"), str(tmp_path / "small")
    )

    stored_records = list(read_gzip_members(tmp_path / "small"))
    responses = {
        headers["WARC-Record-ID"]: headers
        for headers, _ in stored_records
        if headers["WARC-Type"] == "response"
    }
    assert (
        len({headers["WARC-Record-ID"] for headers, _ in stored_records})
        == len(PAGES) - 1
    )
    for headers, block in stored_records:
        assert int(headers["Content-Length"]) == len(block)
        assert (
            headers["WARC-Block-Digest"]
            == f"sha1:{b32encode(sha1(block).digest()).decode()}"
        )
        if headers["WARC-Type"] == "revisit":
            assert len(block) < 100
            assert (
                responses[headers["WARC-Refers-To"]]["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )

    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "small")), "page_id", "payload"
    )
    html = coalesce("original.payload", "payload").cast("string")
    original_ids = {ON_LIMIT: 199, BODY_WITH_EMBEDDED_HEADERS: 202}
    expected = [
        (
            page_id,
            text or "",
            None if original_ids.get(text) == page_id else original_ids.get(text),
        )
        for page_id, _, text in PAGES
    ]
    assert_same_rows(resolved_df.select("page_id", html, "original.page_id"), expected)


def build_raw_warc_record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *extra_headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_resolves_third_party_revisits_by_digest(spark, tmp_path):
    digest_header = f"WARC-Payload-Digest: sha1:{sha1(b'body').hexdigest()}"
    first_archive = build_raw_warc_record(
        "warcinfo", "info", b"x: y"
    ) + build_raw_warc_record("response", "a", b"HTTP/1.0 200\n\nbody")
    second_archive = build_raw_warc_record(
        "revisit", "b", b"", digest_header
    ) + build_raw_warc_record("revisit", "lost", b"")
    (tmp_path / "first.warc").write_bytes(first_archive)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second_archive))
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), "record_id"
    )
    assert_same_rows(
        resolved_df.select("record_id", "original.record_id"),
        [("<a>", None), ("<b>", "<a>"), ("<lost>", None)],
    )

    (tmp_path / "cut.warc").write_bytes(first_archive[:-6])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_write_accepts_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    empty_df = warc.deduplicate(
        warc.page_records(create_table_df(spark, "pages", []), FETCHED_AT)
    )
    warc.write_archives(empty_df, str(tmp_path))
    assert (
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)), "url").count()
        == 0
    )
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        warc.write_archives(empty_df, str(tmp_path))
