"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import io
import struct

import pytest
import zstandard

from hubscape.llm.warc import page_index, read_warc, write_warc
from hubscape.llm.warc_format import DICTIONARY_MAGIC, format_record, read_archive
from tests.llm.support import random_text, make_df, with_clashing_columns
from tests.support import assert_same_rows, records

PAGE_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"twelve bytes")


def frame(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def read_archive_errors(archive: bytes, limit: int = 2**20) -> list[str | None]:
    return [record.error for record in read_archive(io.BytesIO(archive), limit)]


def test_pages_round_trip_through_dictionary_compressed_archives(spark, tmp_path):
    pages = {
        n: f"<html><p>é😀 {random_text(n, 80)}</p>\r\n\r\nWARC/1.1\0</html>"
        for n in range(300)
    }
    pages_df = make_df(
        spark,
        [(n, f"https://example.org/{n}", html) for n, html in pages.items()],
        PAGE_SCHEMA,
    )
    archive_dir = tmp_path / "my archives"
    write_warc(pages_df.coalesce(1), str(archive_dir), archive_bytes=110_000)
    actual = records(read_warc(spark, str(archive_dir)))
    assert {
        int(dict(row["headers"])["warc-page-id"]): row["payload"].decode()
        for row in actual
    } == pages
    assert_same_rows(
        records(read_warc(spark, str(archive_dir), max_loaded_bytes=0)), actual
    )

    assert len({row["archive"] for row in actual}) == 3
    archive = (archive_dir / actual[0]["archive"].rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        archive[actual[0]["offset"] :][: actual[0]["frame_bytes"]]
    )
    assert magic == DICTIONARY_MAGIC and record.endswith(
        actual[0]["payload"] + b"\r\n\r\n"
    )


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        4096, [format_record(HEADERS, random_text(n, 50).encode()) for n in range(99)]
    )
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    record = frame(
        RECORD.replace(b": resource", b":\r\n\tresource"),
        dict_data=dictionary,
        write_content_size=False,
    )
    assert read_archive_errors(dictionary_frame + record + record) == [None, None]
    assert read_archive_errors(record) != [None]


@pytest.mark.parametrize(
    "good, bad, message",
    [
        (b"WARC/1.1", b"HTTP/1.1", "WARC version"),
        (b"WARC-Type: ", b"WARC-Type ", "malformed header line"),
        (b"WARC-Type: ", b"Other: ", "missing header warc-type"),
        (b"WARC-Type: ", b"WARC-Date: ", "repeated header"),
        (b"2025-01-01", b"yesterday", "warc-date"),
        (b"Length: 12", b"Length: 11", "Content-Length is 11"),
        (b"Length: 12", b"Length: -12", "Content-Length is -12"),
        (b"twelve", b"eleven", "warc-block-digest"),
        (
            b"Content-Length",
            b"WARC-Payload-Digest: sha1:AAAA\r\nContent-Length",
            "warc-payload-digest",
        ),
        (b"bytes\r\n\r\n", b"bytes", "blank line"),
        (RECORD, RECORD * 2, "Content-Length is 12"),
    ],
)
def test_reports_malformed_record_and_continues_reading(good, bad, message):
    error_before, error, error_after = read_archive_errors(
        frame(RECORD) + frame(RECORD.replace(good, bad)) + frame(RECORD)
    )
    assert error_before is None and error_after is None and message in error


def test_reports_corrupt_and_oversized_frames():
    valid_frame = frame(RECORD)
    assert read_archive_errors(b"") == []
    assert read_archive_errors(valid_frame + valid_frame[:-9]) == [
        None,
        "archive ends inside a frame",
    ]
    assert read_archive_errors(valid_frame + b"junk" + valid_frame) == [
        None,
        "not a Zstandard frame",
    ]
    assert [
        bool(error)
        for error in read_archive_errors(
            valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame
        )
    ] == [True, False]
    assert read_archive_errors(frame(bytes(10**6)) + valid_frame, limit=1000) == [
        "record exceeds the size limit",
        None,
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = random_text(0, 300_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: x", long_text),
        (None, "u", long_text),
    ]
    rows += [(5, "u", "é"), (5, "u", "é"), (6, "u", "é")]
    write_warc(
        with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA), "payload"),
        str(tmp_path / "odd"),
    )
    actual = records(page_index(read_warc(spark, str(tmp_path / "odd"))))
    assert sorted(
        (row["page_id"] or 0, row["payload_bytes"], row["refers_to"]) for row in actual
    ) == [
        (0, len(long_text), 3),
        (1, 0, None),
        (2, 0, 1),
        (3, len(long_text), None),
        (5, 2, None),
        (5, 2, None),
        (6, 2, 5),
    ]
    assert {row["payload_digest"] for row in actual if not row["payload_bytes"]} == {
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    }


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path / "some"), min_revisit_bytes=3)
    actual = records(page_index(read_warc(spark, str(tmp_path / "some"))))
    assert [row["page_id"] for row in actual if row["record_type"] == "revisit"] == [4]
    write_warc(pages_df.limit(0), str(tmp_path / "none"))
    assert records(page_index(read_warc(spark, str(tmp_path / "none")))) == []
