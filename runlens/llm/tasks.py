"""Helpers for processing a partition's rows in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from operator import length_hint
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_INPUT_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 1 << 20
_ROWS_PER_SLICE = 256
_OUTPUT_BATCH_SIZE = 1 << 18
_ROW_OVERHEAD = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through the generator ``func``, using Arrow.

    With long texts, Spark's default batches take tens of megabytes and are copied several times
    off-heap. A small batch size is therefore set on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_INPUT_BATCH_BYTES_KEY, None) is None:
        conf.set(_INPUT_BATCH_BYTES_KEY, _INPUT_BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            func(_iter_row_tuples(batches)), _estimate_row_size, _OUTPUT_BATCH_SIZE
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)
        # The worker is reused across tasks, and its Arrow pools would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Split ``items`` into chunks, yielding each once it reaches or exceeds ``target_size``."""
    chunk: list[T] = []
    chunk_size = 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def chunk_rows(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Split rows into chunks of approximately ``target_bytes`` of text each."""
    return chunk_by_size(rows, _estimate_row_size, target_bytes)


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            columns = batch.slice(start, _ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _estimate_row_size(row: tuple) -> int:
    return _ROW_OVERHEAD + sum(map(length_hint, row))
