"""The landing directory, which contains JSON Lines files pending ingestion.

Files are named ``applications*.jsonl``, ``jobs*.jsonl`` and ``stages*.jsonl``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runlens import filesystem
from runlens.filesystem import FileInfo
from runlens.model import Entity
from runlens.operators.frames import create_empty_df
from runlens.operators.records import normalize
from runlens.session import run_concurrently, settings
from runlens.sources.text import LINE_SCHEMA, read_lines, stream_lines

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def pending_files(spark: SparkSession, folder: str, entity: Entity) -> list[FileInfo]:
    """List an entity's non-empty landing files."""
    files = filesystem.list_files(spark, folder, entity.landing_pattern)
    return [file for file in files if file.size > 0]


def read_files(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Read lines from only the given files, ignoring any that arrive after the listing."""
    if not files:
        return create_empty_df(spark, LINE_SCHEMA)
    # Limit listing parallelism: Spark lists the files again, by default with one task per file.
    with settings(spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}):
        return read_lines(spark, [filesystem.escape_glob(file.path) for file in files])


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    max_files: int | None,
    archive: str | None = None,
) -> DataFrame:
    """Stream lines from files matching ``pattern``. The stream can start before any exist.

    If ``archive`` is set, Spark moves each batch's files there once a later batch starts.
    """
    filesystem.make_folder(spark, folder)
    options = {"pathGlobFilter": pattern}
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    return stream_lines(spark, filesystem.escape_glob(folder), max_files, **options)


def scan_metrics_jsonl(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Return an entity's valid records from a single file or a landing directory.

    A missing or empty path returns no records instead of raising an error.
    """
    if filesystem.is_file(spark, path):
        lines_df = read_lines(spark, filesystem.escape_glob(path))
    else:
        lines_df = read_files(spark, pending_files(spark, path, entity))
    return normalize(lines_df.select("line"), entity)


def retire(
    spark: SparkSession, folder: str, entity: Entity, loaded: Sequence[FileInfo]
) -> None:
    """Mark files as loaded by renaming each, in place, to ``<name>.<epoch seconds>.loaded``.

    Files modified since they were listed are not renamed, so the next load picks up the
    appended lines.
    """

    def mark_loaded(file: FileInfo) -> None:
        timestamp = int(time.time())
        while filesystem.exists(spark, f"{file.path}.{timestamp}.loaded"):
            timestamp += 1
        filesystem.rename(spark, file.path, f"{file.path}.{timestamp}.loaded")

    unchanged_files = set(loaded) & set(pending_files(spark, folder, entity))
    run_concurrently(spark, [partial(mark_loaded, file) for file in unchanged_files])


def retired_files(spark: SparkSession, folder: str, entity: Entity) -> list[FileInfo]:
    """List an entity's files that have been marked as loaded."""
    return filesystem.list_files(spark, folder, f"{entity.landing_pattern}.*.loaded")
