"""Encode and decode WARC records and Zstandard-compressed WARC files.

A file may start with a skippable frame containing an optionally compressed dictionary. Each
record is then stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

from runlens.llm.tasks import chunk_by_size

# The first of the 16 skippable-frame magic numbers, and the one used for dictionary frames.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_VERSIONS = b"WARC/1.0", b"WARC/1.1"
_MANDATORY_FIELDS = "warc-type", "warc-record-id", "warc-date", "content-length"
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RUN_LENGTH_BLOCK, _RESERVED_BLOCK = 1, 3
_MAX_DICTIONARY_BYTES = 16 << 20
_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20


class Frame(NamedTuple):
    """A frame's offset and size in its file, with either its decompressed content or an error."""

    offset: int
    size: int
    content: bytes | None
    error: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Build a WARC record from the given header fields, adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return b"".join([_VERSIONS[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its fields, keyed by lowercase name, and its payload."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, _, lines = header.partition(b"\r\n")
    if not separator or version not in _VERSIONS:
        raise ValueError("no WARC header")
    fields = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise ValueError("malformed header line")
        fields.setdefault(field_match[1].lower(), field_match[2].strip(" \t"))

    record_type = fields.get("warc-type")
    required = [
        *_MANDATORY_FIELDS,
        *["warc-target-uri"] * (record_type in _TYPES_REQUIRING_TARGET_URI),
    ]
    if missing := [name for name in required if not fields.get(name)]:
        raise ValueError(f"missing {missing[0]}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ValueError("malformed warc-date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise ValueError("wrong content-length")

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify(fields, "warc-block-digest", block)
    if (
        record_type != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify(fields, "warc-payload-digest", payload)
    return fields, payload


def write_zstd_frames(
    stream: BinaryIO, records: Iterable[bytes], compression_level: int
) -> int:
    """Write a dictionary trained on the first records, then all records, and return their count."""
    records = iter(records)
    sample = next(chunk_by_size(records, len, _TRAINING_BYTES), [])
    dictionary = _train_dictionary(sample, compression_level)
    if dictionary is not None:
        dict_data = zstandard.compress(dictionary.as_bytes())
        stream.write(
            _DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")
            + len(dict_data).to_bytes(4, "little")
        )
        stream.write(dict_data)
    compressor = zstandard.ZstdCompressor(
        compression_level, dictionary, write_checksum=True
    )
    n_records = 0
    for record in chain(sample, records):
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records


def read_zstd_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decompress a file frame by frame, limiting each frame's content to ``max_bytes``.

    Frame boundaries are found from block headers, so a frame that fails to decompress does not
    affect the next. If the headers are corrupt too, one final error covers the rest of the file.
    """
    position, decompressor = 0, zstandard.ZstdDecompressor()

    def read_exact(n_bytes: int) -> bytes:
        nonlocal position
        data = stream.read(n_bytes)
        position += len(data)
        if len(data) < n_bytes:
            raise ValueError("the file ends inside a frame")
        return data

    def iter_frame_chunks() -> Iterator[bytes]:
        frame_header = zstandard.FRAME_HEADER + read_exact(1)
        frame_header += read_exact(
            zstandard.frame_header_size(frame_header) - len(frame_header)
        )
        yield frame_header
        is_last = False
        while not is_last:
            header_bits = int.from_bytes(block_header := read_exact(3), "little")
            is_last = header_bits & 1
            block_type = header_bits >> 1 & 3
            size = header_bits >> 3
            if block_type == _RESERVED_BLOCK:
                raise ValueError("broken block header")
            yield block_header + read_exact(
                1 if block_type == _RUN_LENGTH_BLOCK else size
            )
        if zstandard.get_frame_parameters(frame_header).has_checksum:
            yield read_exact(4)

    while magic_bytes := stream.read(4):
        start, position = position, position + len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic_bytes == zstandard.FRAME_HEADER:
                result = _decompress_frame(iter_frame_chunks(), decompressor, max_bytes)
                yield Frame(start, position - start, *result)
            elif magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
                size = int.from_bytes(read_exact(4), "little")
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _load_dictionary(
                        read_exact(min(size, _MAX_DICTIONARY_BYTES + 1))
                    )
                while (remaining_bytes := start + 8 + size - position) > 0:
                    read_exact(min(remaining_bytes, _TRAINING_BYTES))
            else:
                raise ValueError("not a Zstandard frame")
        except (ValueError, zstandard.ZstdError) as exc:
            yield Frame(
                start, position - start, None, f"{exc}; the rest cannot be read"
            )
            return


def _decompress_frame(
    chunks: Iterator[bytes], decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes | None, str | None]:
    """Decompress a frame into ``(content, error)``, consuming all chunks even after an error."""
    decoder = decompressor.decompressobj()
    parts = []
    size = 0
    error = None
    for chunk in chunks:
        if error:
            continue
        try:
            parts.append(decoder.decompress(chunk))
        except zstandard.ZstdError as exc:
            error = str(exc)
        else:
            size += len(parts[-1])
            error = f"more than {max_bytes} bytes" if size > max_bytes else None
    return (None, error) if error else (b"".join(parts), None)


def _load_dictionary(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(zstandard.FRAME_HEADER):
        reader = zstandard.ZstdDecompressor().stream_reader(dict_data)
        dict_data = reader.read(_MAX_DICTIONARY_BYTES + 1)
    if len(dict_data) > _MAX_DICTIONARY_BYTES:
        raise ValueError("the dictionary is too large")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _train_dictionary(
    sample: list[bytes], compression_level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train the optional compression dictionary, or return None if the sample is too small."""
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, sample)) // 10)
    try:
        return zstandard.train_dictionary(
            dict_size, sample, k=256, d=8, level=compression_level
        )
    except zstandard.ZstdError:
        return None


def _verify(fields: Mapping[str, str], digest_field: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(digest_field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise ValueError(f"wrong {digest_field}")
