"""Write web pages to Zstandard-compressed WARC archives, and read and validate those archives.

Each task streams one file, so only one record needs to be in memory regardless of archive size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.filesystem import escape_glob
from runlens.llm.files import create, create_new_folder, open_stream, task_file_name
from runlens.llm.frames import join_with_auto_broadcast, deduplicate_by_key, encode_utf8
from runlens.llm.tasks import map_rows
from runlens.llm.warc_format import (
    format_record,
    parse_record,
    read_zstd_frames,
    format_sha1_digest,
    write_zstd_frames,
)
from runlens.operators.frames import lookup
from runlens.scratch import ScratchDir

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "WARC-Page-ID"

_RECORD_SCHEMA = (
    "file string, offset long, size long, record_type string, record_id string, url string, "
    "headers map<string, string>, payload_bytes long, payload binary, error string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a ``response`` and the others as ``revisit`` records that refer to it. Finding
    duplicates shuffles only digests, not payloads.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A null or empty
    ``url`` becomes ``urn:page:<page_id>``, and characters not allowed in a header are
    percent-encoded. Rows with a null id are dropped and the rest are deduplicated by id (see
    :func:`deduplicate_by_key`). Other columns are ignored, and empty input produces an empty
    directory.
    """
    output_dir, crawl_id = create_new_folder(pages.sparkSession, output_dir), uuid4()
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[int]]:
        records = (_format_page_record(crawl_id, warc_date, *row) for row in rows)
        if first_record := next(records, None):
            with create(f"{output_dir}/{task_file_name(SUFFIX)}") as stream:
                n_records = write_zstd_frames(
                    stream, chain([first_record], records), compression_level
                )
            yield (n_records,)

    pages = deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id")
    pages = pages.select(
        F.col("page_id").cast("long"), encode_utf8("url"), encode_utf8("html")
    )
    with ScratchDir(pages.sparkSession) as scratch:
        candidates = pages.filter(F.length("html") >= min_revisit_bytes)
        digests = candidates.select(
            "page_id", "url", F.unhex(F.sha2("html", 256)).alias("digest")
        )
        with_originals = join_with_auto_broadcast(
            pages, scratch.keep(_find_duplicate_pages(scratch.keep(digests))), "page_id"
        )
        return (
            map_rows(with_originals, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path``, returning one row per record.

    Each row has the ``file``, the ``offset`` and ``size`` of the record's frame, ``record_type``,
    ``record_id``, ``url``, ``headers`` keyed by lowercase name, ``payload_bytes`` and, if
    ``with_payloads`` is set, the ``payload`` (the content block without any HTTP header).

    Checksums, the version, mandatory fields, the content length and digests are validated. A frame
    that is invalid or decompresses to more than ``max_record_bytes`` produces a row with only its
    location and the ``error``; other frames are read as usual. A directory with no archives
    returns no rows.
    """

    def read_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (file_path,) in paths:
            with open_stream(file_path) as stream:
                for offset, size, content, error in read_zstd_frames(
                    stream, max_record_bytes
                ):
                    yield file_path, offset, size, *_parse_record_row(
                        content, error, with_payloads
                    )

    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    paths = reader.load(escape_glob(path), "binaryFile").select("path")
    return map_rows(
        paths.repartition(max(paths.count(), 1)), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the response a revisit refers to, or null."""
    responses = (
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("_original_id"))
        .agg(F.any_value(F.struct(*columns)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).withColumn(
        "_original_id", F.try_element_at("headers", F.lit("warc-refers-to"))
    )
    resolved = lookup(revisits, responses, ["_original_id"]).drop("_original_id")
    return resolved.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def _find_duplicate_pages(digests: DataFrame) -> DataFrame:
    """Map each duplicate page to its original, the lowest-id page with the same payload digest."""
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"),
        F.min_by("url", "page_id").alias("original_url"),
        F.count("*").alias("copies"),
    )
    matched = lookup(
        digests.drop("url"), originals.filter(F.col("copies") > 1), ["digest"], "inner"
    )
    duplicates = matched.filter(F.col("page_id") != F.col("original_id"))
    return duplicates.select("page_id", "original_id", "original_url")


def _format_page_record(
    crawl_id: UUID,
    warc_date: str,
    page_id: int,
    url: bytes,
    payload: bytes,
    original_id: int | None,
    original_url: bytes | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _build_record_id(crawl_id, page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _build_target_uri(page_id, url),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        PAGE_ID_FIELD: str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"{_HTTP_HEADER.format(len(payload))}\r\n\r\n".encode()
    if original_id is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(crawl_id, original_id),
        "WARC-Refers-To-Target-URI": _build_target_uri(original_id, original_url),
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(fields | revisit_fields, http_header)


def _parse_record_row(
    content: bytes | None, error: str | None, with_payload: bool
) -> tuple:
    if content is not None:
        try:
            fields, payload = parse_record(content)
        except ValueError as exc:
            error = str(exc)
        else:
            header_values = (
                fields.get(f"warc-{name}")
                for name in ("type", "record-id", "target-uri")
            )
            output_payload = payload if with_payload else None
            return (
                *header_values,
                list(fields.items()),
                len(payload),
                output_payload,
                None,
            )
    return *[None] * 6, error


def _build_record_id(crawl_id: UUID, page_id: int) -> str:
    return f"<urn:uuid:{uuid5(crawl_id, str(page_id))}>"


def _build_target_uri(page_id: int, url: bytes) -> str:
    return quote(url, safe=string.punctuation) or f"urn:page:{page_id}"
