"""Append-only output directories. Writes are idempotent because they add only missing rows."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.operators.frames import absent_from, having_keys_of, lookup
from runlens.scratch import ScratchDir
from runlens.session import use_write_settings


def append_missing(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table at ``path``, and return that table."""
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    new_rows = rows
    if filesystem.exists(spark, path):
        new_rows = absent_from(rows, reader.parquet(filesystem.escape_glob(path)), key)
    with use_write_settings(spark):
        new_rows.write.mode("append").parquet(path)
    return reader.parquet(filesystem.escape_glob(path))


def append_in_key_order(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append rows with new keys as files that a streaming file source reads in key order.

    The files are staged first, then moved into place one by one with increasing modification times.
    """
    spark = rows.sparkSession
    filesystem.make_folder(spark, path)
    existing_rows = spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))
    new_rows = (
        absent_from(rows, existing_rows, key)
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
    )
    with ScratchDir(spark, within=path) as scratch, use_write_settings(spark):
        staging_path = scratch.path("staged")
        new_rows.write.parquet(staging_path)
        mtimes = (
            file.modified_ms for file in filesystem.list_files(spark, path, "*.parquet")
        )
        first_mtime = max([time.time_ns() // 1_000_000, *mtimes]) + 1
        files = (
            file.path for file in filesystem.list_files(spark, staging_path, "part-*")
        )
        for mtime, file in enumerate(
            sorted(files, key=lambda name: (len(name), name)), first_mtime
        ):
            filesystem.set_modification_time(spark, file, mtime)
            filesystem.rename(spark, file, f"{path}/part-{mtime}.parquet")


def append_missing_lines(lines: DataFrame, path: str) -> None:
    """Append the ``lines`` missing from the text files at ``path``, preserving duplicate counts."""
    spark = lines.sparkSession
    new_lines = lines.select("line")
    if filesystem.exists(spark, path):
        existing_lines = spark.read.text(
            filesystem.escape_glob(path), lineSep="\n"
        ).toDF("line")
        new_lines = _subtract_lines(new_lines, existing_lines)
    with use_write_settings(spark):
        new_lines.write.mode("append").text(path)


def _subtract_lines(lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Subtract ``existing_lines`` like ``exceptAll``, but shuffle at most their digests."""
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    matches = having_keys_of(
        existing_lines.select(digest), lines.select(digest), ["digest"]
    )
    matches = matches.groupBy("digest").agg(F.count("*").alias("held"))
    line_counts = lines.groupBy("line").count().select("*", digest)
    missing_count = F.col("count") - F.coalesce("held", F.lit(0))
    missing_lines = lookup(line_counts, matches, ["digest"]).filter(missing_count > 0)
    return missing_lines.select(
        "line", F.explode(F.sequence(F.lit(1), missing_count))
    ).select("line")
