"""Streaming job and stage reports, incrementally updated by time window.

Each micro-batch is partially aggregated before the shuffle, and only changed windows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.numbers import widen_integer
from runlens.model import JOB, STAGE
from runlens.operators.frames import union_by_name
from runlens.operators.metric_lines import parse_metric_lines
from runlens.operators.records import normalize
from runlens.reports.recent import stage_aggregates
from runlens.scratch import ScratchDir
from runlens.sinks.upsert import UpsertTable
from runlens.sources import landing
from runlens.sources.text import stream_lines
from runlens.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

_JOB_STATUS_SCHEMA = """
    hour_start timestamp, status string, job_count bigint, timed_jobs bigint,
    total_ms decimal(38, 0)"""
_STAGE_PERFORMANCE_SCHEMA = """
    window_start timestamp, stage_name string, execution_count bigint, avg_run_time double,
    total_shuffle_read bigint, total_memory_spilled bigint"""


def stream_job_status(
    spark: SparkSession, logs: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Stream driver logs and maintain hourly job counts and durations by status.

    Records are deduplicated, so a log copied under a different name is not counted twice.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        table = options.writing(_job_status_table(spark, output), batch_df)
        delta_df = scratch.keep(
            batch_df.groupBy(
                F.window("created_at", "1 hour").start.alias("hour_start"), "status"
            ).agg(
                F.count("*").alias("job_count"),
                F.count("duration_ms").alias("timed_jobs"),
                F.sum(widen_integer("duration_ms")).alias("total_ms"),
            )
        )
        existing_df = table.read(batch_id - 1, among=delta_df.select(*table.key))
        sums = (
            F.sum(name).alias(name)
            for name in delta_df.columns
            if name not in table.key
        )
        table.upsert(
            batch_id,
            union_by_name([existing_df, delta_df]).groupBy(*table.key).agg(*sums),
        )

    lines_df = stream_lines(spark, logs, options.max_files, recursiveFileLookup="true")
    jobs_df = _drop_null_created_at(parse_metric_lines(lines_df.select("line"), JOB))
    return start_foreach_batch(
        deduplicate_stream(jobs_df), merge_batch, options, output_mode="update"
    )


def read_job_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly job metrics maintained by :func:`stream_job_status`."""
    mean = F.try_divide(F.col("total_ms").cast("double"), "timed_jobs").alias(
        "avg_duration_ms"
    )
    return (
        _job_status_table(spark, output)
        .read()
        .select("hour_start", "status", "job_count", mean)
    )


def stream_stage_performance(
    spark: SparkSession, folder: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Stream landed stage records and aggregate them in 1-hour windows sliding every 15 minutes."""

    def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        table = options.writing(_stage_performance_table(spark, output), batch_df)
        # Evaluating the batch updates Spark's state store, so materialize it exactly once.
        table.upsert(batch_id, scratch.keep(batch_df))

    lines_df = landing.stream_files(
        spark, folder, STAGE.landing_pattern, options.max_files
    )
    windowed_df = (
        _drop_null_created_at(normalize(lines_df.select("line"), STAGE))
        .groupBy(F.window("created_at", "1 hour", "15 minutes"), "stage_name")
        .agg(*stage_aggregates())
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return start_foreach_batch(windowed_df, upsert_batch, options, output_mode="update")


def read_stage_performance(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`stream_stage_performance`."""
    return _stage_performance_table(spark, output).read()


def _job_status_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, _JOB_STATUS_SCHEMA, ["hour_start", "status"])


def _stage_performance_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, output, _STAGE_PERFORMANCE_SCHEMA, ["window_start", "stage_name"]
    )


def _drop_null_created_at(df: DataFrame) -> DataFrame:
    return df.filter(F.col("created_at").isNotNull())
