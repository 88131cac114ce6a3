"""Compact or deduplicate metric tables into a new location.

The source is never modified, so an interrupted job leaves it intact. The destination must not
already exist.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.functions.numbers import sum_or_zero, widen_integer
from runlens.model import Entity
from runlens.operators.frames import union_by_name
from runlens.operators.keys import (
    padded_key_columns,
    deduplicate_by_key,
    has_complete_key,
)
from runlens.operators.metric_lines import to_payload
from runlens.session import run_concurrently

DEFAULT_FILE_ROWS = 2_000_000
# A row group is read by a single task, and the default size would span a whole compacted file.
_ROW_GROUP_BYTES = 16 << 20


def compact_table(
    rows: DataFrame,
    destination: str,
    cluster_by: Sequence[str] = ("created_at",),
    file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Rewrite ``rows`` as files of at most ``file_rows`` rows with disjoint ``cluster_by`` ranges.

    Parquet stores min/max statistics for every column, so a time filter can skip irrelevant
    files. Returns the new table after verifying its row count and checksum against the source.
    """
    spark = rows.sparkSession
    # Range bounds are sampled. Aim below the limit so most partitions avoid a small second file.
    num_partitions = max(1, math.ceil(rows.count() / (0.8 * file_rows)))
    # The row id lets a skewed value, such as a null timestamp, span several partitions.
    clustered = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *cluster_by, "_row")
        .drop("_row")
        .sortWithinPartitions(*cluster_by)
    )
    write_options = {
        "maxRecordsPerFile": file_rows,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    write_task = partial(clustered.write.options(**write_options).parquet, destination)
    # Each file is written by a single task, which leaves cores free to checksum the source.
    _, expected = run_concurrently(
        spark, [write_task, partial(_compute_fingerprint, rows)]
    )
    compacted = _read_back(rows, destination)
    if (actual := _compute_fingerprint(compacted)) != expected:
        raise RuntimeError(
            f"{destination} differs from its source: {actual} is not {expected}"
        )
    return compacted


def compact_tables(
    tables: Mapping[Entity, DataFrame],
    destination: str,
    file_rows: int = DEFAULT_FILE_ROWS,
) -> dict[Entity, DataFrame]:
    """Compact each table into ``destination/<table>``, clustered by ``created_at``."""
    tasks = [
        partial(compact_table, df, f"{destination}/{entity.table}", file_rows=file_rows)
        for entity, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(next(iter(tables.values())).sparkSession, tasks))
    )


def deduplicate_tables(
    tables: Mapping[Entity, DataFrame], destination: str
) -> DataFrame:
    """Write each table deduplicated by key, and return a summary of the duplicate keys.

    Rows with a null key column are serialized as JSON and written to ``destination/quarantine``.
    """
    null_key_rows = union_by_name(
        df.filter(~has_complete_key(entity)).select(
            F.lit(entity.name).alias("entity"), to_payload(entity).alias("raw")
        )
        for entity, df in tables.items()
    )

    def deduplicate_table(entity: Entity) -> DataFrame:
        path = f"{destination}/{entity.table}"
        deduplicate_by_key(tables[entity], entity).write.parquet(path)
        return _summarize_duplicate_keys(
            tables[entity], _read_back(tables[entity], path), entity
        )

    quarantine_task = partial(null_key_rows.write.parquet, f"{destination}/quarantine")
    tasks = [
        quarantine_task,
        *(partial(deduplicate_table, entity) for entity in tables),
    ]
    return union_by_name(run_concurrently(null_key_rows.sparkSession, tasks)[1:])


def _summarize_duplicate_keys(
    rows: DataFrame, deduplicated: DataFrame, entity: Entity
) -> DataFrame:
    version_counts = (
        rows.filter(has_complete_key(entity)).groupBy(*entity.columns).count()
    )
    duplicate_keys = (
        version_counts.groupBy(*entity.key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )
    return duplicate_keys.join(deduplicated, list(entity.key)).select(
        F.lit(entity.name).alias("entity"),
        *padded_key_columns(entity.key),
        "copies",
        "versions",
        F.col("created_at").alias("kept_created_at"),
        F.col(entity.elapsed_column).alias("kept_ms"),
    )


def _compute_fingerprint(rows: DataFrame) -> Row:
    """Return a row count and an order-independent checksum that is sensitive to null positions."""
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    return rows.agg(
        F.count("*").alias("rows"),
        sum_or_zero(widen_integer(row_hash)).alias("checksum"),
    ).first()


def _read_back(like: DataFrame, path: str) -> DataFrame:
    return like.sparkSession.read.schema(like.schema).parquet(
        filesystem.escape_glob(path)
    )
