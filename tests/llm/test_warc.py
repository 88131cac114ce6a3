"""Tests for WARC archives: round trips, hand-built files and simulated corruption."""

from __future__ import annotations

import io
import struct

import pytest
import zstandard

from runlens.llm.warc import read_warc, resolve_revisits, write_warc
from runlens.llm.warc_format import format_record, parse_record, read_zstd_frames
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Note: folded\r\n\tvalue\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, RECORD.decode(), generate_prose(0, 100_000), "one"]
    htmls += [
        f"<html><body>{generate_prose(seed % 150, 200)}</body></html>"
        for seed in range(200)
    ]
    urls = [None, "", "http://example.org/é x\r\nWARC-Type: forged"]
    urls += [f"http://example.org/{page}" for page in range(3, len(htmls))]
    rows = list(zip(range(len(htmls)), urls, htmls))
    output_dir = tmp_path / "a [new] 100% folder"
    pages_df = table(spark, [*rows, rows[5], (None, "x", "y")], PAGE_SCHEMA)
    assert write_warc(pages_df, str(output_dir), min_revisit_bytes=1) == len(rows)

    records = resolve_revisits(
        read_warc(spark, str(output_dir)), "payload", "headers"
    ).collect()
    records_by_page = {
        int(record.headers["warc-page-id"]): record for record in records
    }
    assert len(records) == len(records_by_page) == len(rows)
    for page_id, _, html in rows:
        record, original_id = records_by_page[page_id], (
            htmls.index(html) if html else page_id
        )
        assert record.record_type == (
            "response" if original_id == page_id else "revisit"
        )
        assert (record.original or record).payload == (html or "").encode()
        assert (record.original or record).headers["warc-page-id"] == str(original_id)
    assert [records_by_page[page].url for page in (0, 2)] == [
        "urn:page:0",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    ]

    record = records_by_page[100]
    data = (output_dir / record.file.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frame = data[record.offset : record.offset + record["size"]]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert record.payload in zstandard.ZstdDecompressor(dictionary).decompress(frame)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_reports_invalid_frames_and_reads_valid_frames(spark, tmp_path):
    samples = [RECORD + bytes([i]) for i in range(100)]
    dictionary = zstandard.train_dictionary(1000, samples, k=50, d=8)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(RECORD)
    frames = [
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes(),
        valid_frame,
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        struct.pack("<II", 0x184D2A50, 3) + b"abc",
        compress(RECORD.replace(b"hello", b"hello!")),
        compress(bytes(1 << 22)),
        valid_frame,
        valid_frame[:-6],
    ]
    (tmp_path / "crawl.warc.zst").write_bytes(b"".join(frames))
    rows = (
        read_warc(spark, str(tmp_path), max_record_bytes=1000)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [b"hello", None, None, None, b"hello", None]
    assert rows[0].headers["note"] == "folded value"
    expected_errors = "checksum", "content-length", "more than 1000", "ends inside"
    errors = [row.error for row in rows if row.error]
    assert all(
        expected in error
        for expected, error in zip(expected_errors, errors, strict=True)
    )


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC header"),
        (b"Note:", b"Note", "malformed header line"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"2024-01-01T", b"yesterday", "malformed warc-date"),
        (b"Length: 5", b"Length: -5", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "wrong content-length"),
        (
            b"Note:",
            b"WARC-Payload-Digest: sha1:AAAA\r\nNote:",
            "wrong warc-payload-digest",
        ),
    ],
)
def test_headers_and_lengths_are_validated(old, new, fault):
    with pytest.raises(ValueError, match=fault):
        parse_record(RECORD.replace(old, new))


def test_reads_frames_without_dictionary_and_detects_block_digest_mismatch():
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024",
    }
    record = format_record(fields, b"abc")
    frames = list(
        read_zstd_frames(io.BytesIO(zstandard.compress(record) + b"junk"), 1000)
    )
    assert [frame.content for frame in frames] == [record, None]
    with pytest.raises(ValueError, match="wrong warc-block-digest"):
        parse_record(record.replace(b"abc", b"abd"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/none") == 0
    assert read_warc(spark, f"{tmp_path}/none").count() == 0
