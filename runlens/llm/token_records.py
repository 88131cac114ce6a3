"""Store token ids in length-delimited, checksummed record files, indexed for shuffled reads.

A dataset directory contains ``records``, the shard files, with names and contents ordered by
``doc_id``; ``index``, a Parquet table of document locations; and ``shards``, a Parquet table of
shard metadata that is written last and serves as the completion marker. Records use TFRecord
framing, and all numbers are little-endian::

    record  = length (8 bytes), masked CRC-32C of length, payload, masked CRC-32C of payload
    payload = doc_id (8 bytes, signed), bytes per id (1 byte), ids (unsigned)
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.filesystem import escape_glob, qualify_path
from runlens.llm.byte_pairs import CachingEncoder, Vocabulary
from runlens.llm.checksums import Crc32c
from runlens.llm.files import (
    create,
    create_new_folder,
    open_seekable,
    open_stream,
    read_model,
    task_file_name,
)
from runlens.llm.frames import deduplicate_by_key, eager_shuffle_cleanup, encode_utf8
from runlens.llm.tasks import chunk_by_size, map_rows, chunk_rows
from runlens.operators.timeline import RunningSum, Timeline

INDEX_SCHEMA = "doc_id long, file string, offset long, size long, n_tokens long"
SHARDS_SCHEMA = "file string, size long, n_records long, n_tokens long, start long"

_PAYLOAD_HEADER_FORMAT = "<qB"
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_CHUNK_BYTES = 1 << 21


def write_token_records(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    shard_bytes: int = 1 << 26,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write the dataset to a new directory.

    Each shard covers about ``shard_bytes`` of input text, or less if needed to use all cores.
    Texts are shuffled once, before tokenization, so that each is tokenized only once.

    A null or empty text produces only the EOS token. Texts are never truncated. Rows with a null
    id are dropped and the rest are deduplicated by id (see :func:`deduplicate_by_key`). Other
    columns are ignored, and empty input produces a dataset with no shard files.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_buffer(read_model(spark, tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = Vocabulary.of(tokenizer, eos_id)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    eos_bytes = np.array([eos_id], vocabulary.id_type).tobytes()
    dataset_dir = create_new_folder(spark, dataset_dir)
    records_dir = create_new_folder(spark, f"{dataset_dir}/records")

    def write_partition(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(broadcast_tokenizer.value, vocabulary)
        crc = Crc32c()
        file_name, offset = task_file_name(".tfrecord"), 0
        with create(f"{records_dir}/{file_name}") as stream:
            for chunk in chunk_rows(chain([first_row], rows), _CHUNK_BYTES):
                packed_ids = encoder.encode(
                    [text.decode(errors="replace") for _, text in chunk]
                )
                payloads = [
                    struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id, len(eos_bytes))
                    + ids
                    + eos_bytes
                    for (doc_id, _), ids in zip(chunk, packed_ids)
                ]
                for (doc_id, _), ids, record in zip(
                    chunk, packed_ids, _frame_payloads(payloads, crc)
                ):
                    stream.write(record)
                    yield doc_id, file_name, offset, len(record), len(ids) // len(
                        eos_bytes
                    ) + 1
                    offset += len(record)

    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
    texts = texts.select(F.col("doc_id").cast("long"), encode_utf8("text"))
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(
        cores * (text_bytes // (cores * shard_bytes) + 1),
        text_bytes // _CHUNK_BYTES + 1,
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    with eager_shuffle_cleanup(spark):
        map_rows(sorted_texts, write_partition, INDEX_SCHEMA).write.parquet(
            f"{dataset_dir}/index"
        )

    shards = read_index(spark, dataset_dir).groupBy("file")
    shards = shards.agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n_records"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shards = Timeline.of(shards, [], ["file"]).scan(
        shards, end=RunningSum(F.col("n_tokens"))
    )
    shards = shards.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end")
    shards.write.parquet(f"{dataset_dir}/shards")


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each document's ``file``, byte ``offset``, byte ``size`` and ``n_tokens``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{escape_glob(dataset_dir)}/index")


def scan_token_records(
    spark: SparkSession, dataset_dir: str, with_ids: bool = True
) -> DataFrame:
    """Scan every shard sequentially without using the index. Any corruption fails the job.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32`` (computed
    over the ids as unsigned 32-bit integers) and ``token_ids`` (null unless ``with_ids`` is set).
    """
    records_dir = qualify_path(spark, f"{dataset_dir}/records")

    def scan_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        crc = Crc32c()
        for file_name, size, _, n_tokens, token_offset in shards:
            expected_end = token_offset + n_tokens
            with open_stream(f"{records_dir}/{file_name}") as stream:
                for chunk in chunk_by_size(
                    _iter_records(stream, size, file_name), len, _CHUNK_BYTES
                ):
                    for doc_id, ids in _decode_records(chunk, crc, file_name):
                        ids_int32 = ids.astype("<i4")
                        yield doc_id, token_offset, len(ids), zlib.crc32(ids_int32), (
                            ids_int32 if with_ids else None
                        )
                        token_offset += len(ids)
            if token_offset != expected_end:
                raise ValueError(
                    f"{file_name} does not hold the tokens that were written to it"
                )

    shards = spark.read.schema(SHARDS_SCHEMA).parquet(
        f"{escape_glob(dataset_dir)}/shards"
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<int>"
    )
    return map_rows(shards.repartition(max(shards.count(), 1)), scan_partition, schema)


def fetch_token_records(index_df: DataFrame, dataset_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``token_ids`` for the given index rows, preserving their order."""
    records_dir = qualify_path(index_df.sparkSession, f"{dataset_dir}/records")

    def fetch_partition(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple]:
        crc = Crc32c()
        for chunk in chunk_by_size(rows, lambda location: location[2], _CHUNK_BYTES):
            records_by_location = {}
            for file_name, group in groupby(
                sorted(chunk), lambda location: location[0]
            ):
                locations = list(group)
                with open_seekable(f"{records_dir}/{file_name}") as file:
                    raw_records = [
                        file.read_at(size, offset) for _, offset, size in locations
                    ]
                records_by_location.update(
                    zip(locations, _decode_records(raw_records, crc, file_name))
                )
            yield from (
                (doc_id, ids.astype("<i4"))
                for doc_id, ids in map(records_by_location.get, chunk)
            )

    locations = index_df.select("file", "offset", "size")
    return map_rows(locations, fetch_partition, "doc_id long, token_ids array<int>")


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Read all documents in a random order determined by ``seed``. Only the index is sorted."""
    sort_keys = F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    return fetch_token_records(
        read_index(spark, dataset_dir).orderBy(*sort_keys), dataset_dir
    )


def _frame_payloads(payloads: Sequence[bytes], crc: Crc32c) -> list[bytes]:
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(b"".join, zip(lengths, crc.masked(lengths), payloads, crc.masked(payloads)))
    )


def _decode_records(
    records: list[bytes], crc: Crc32c, file_name: str
) -> Iterator[tuple[int, np.ndarray]]:
    payloads = [record[_HEADER_BYTES:-_CHECKSUM_BYTES] for record in records]
    if _frame_payloads(payloads, crc) != records:
        raise ValueError(f"{file_name} has a record with a wrong length or checksum")
    for payload in payloads:
        doc_id, id_width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        yield doc_id, np.frombuffer(
            payload, f"<u{id_width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        )


def _iter_records(
    stream: pa.NativeFile, remaining_bytes: int, file_name: str
) -> Iterator[bytes]:
    """Yield a file's raw records, rejecting any length that points past the end of the file."""
    while header := stream.read(_HEADER_BYTES):
        body_size = int.from_bytes(header[:_LENGTH_BYTES], "little") + _CHECKSUM_BYTES
        remaining_bytes -= _HEADER_BYTES + body_size
        if remaining_bytes < 0:
            raise ValueError(
                f"{file_name} has a record with a wrong length or checksum"
            )
        yield header + stream.read(body_size)
