"""Read text files as rows with a file name and line number.

Spark reads large files in independent splits, so a line's number depends on the line counts of
the preceding splits. Reading therefore takes three steps: tag each line with its position,
parse and materialize the lines, then convert the positions to line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.sources.streams import file_stream

LINE_SCHEMA = (
    "file_name string, landed_at timestamp, _split bigint, line string, _line_id bigint"
)

# Split on line feeds only, because a name can contain a bare carriage return.
_OPTIONS = {"lineSep": "\n"}


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read the text files at ``paths`` and tag each line with its position."""
    text_df = spark.read.options(**_OPTIONS, recursiveFileLookup=True).text(paths)
    return with_line_positions(_with_file_metadata(text_df))


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None, **options: str
) -> DataFrame:
    """Stream the text files in a directory. ``options`` are passed to Spark's file source."""
    return _with_file_metadata(
        file_stream(spark, max_files).options(**_OPTIONS, **options).text(folder)
    )


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``_line_id`` to record read order. Streams must apply this per micro-batch."""
    return lines_df.withColumn("_line_id", F.monotonically_increasing_id())


def collapse_unneeded_rows(df: DataFrame, is_needed: Column) -> DataFrame:
    """Deduplicate each split's rows that fail ``is_needed``, keeping their count in ``_lines``."""
    group_cols = [name for name in df.columns if name != "_line_id"]
    return (
        df.groupBy(*group_cols, F.when(is_needed, F.col("_line_id")).alias("_own_id"))
        .agg(F.count("*").alias("_lines"), F.max("_line_id").alias("_line_id"))
        .drop("_own_id")
    )


def number_lines(df: DataFrame, all_lines_df: DataFrame | None = None) -> DataFrame:
    """Replace the position columns of ``df`` with a 1-based ``line_no`` per file.

    ``all_lines_df`` defaults to ``df``. It must be materialized and account for every line read.
    """
    source_df = df if all_lines_df is None else all_lines_df
    line_count = F.sum("_lines") if "_lines" in source_df.columns else F.count("*")
    split_stats_df = source_df.groupBy("file_name", "_split").agg(
        line_count.alias("lines"), F.max("_line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    )
    offsets_df = split_stats_df.select(
        "file_name", "_split", (last_line_no - F.col("last_id")).alias("_shift")
    )
    return (
        df.join(offsets_df, ["file_name", "_split"], "left")
        .withColumn("line_no", F.col("_line_id") + F.col("_shift"))
        .drop("_split", "_line_id", "_lines", "_shift")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return text_df.select(
        F.when(uri.contains("%"), decoded_uri).otherwise(uri).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        line.alias("line"),
    )
