"""Batch and streaming readers for lifecycle events in Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions.numbers import null_to_zero
from runlens.model import RAW_EVENT_SCHEMA, STAGE_COMPLETED, STAGE_METRICS
from runlens.sources.streams import file_stream

_UNITS = ("bytes", "records")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events in their raw schema, with nested metrics."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events, flattened to the schema that the operators expect."""
    return flatten_metrics(read_raw_events(spark, path))


def stream_events(
    spark: SparkSession, source_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream events from a directory, flattened to the schema that the operators expect."""
    reader = file_stream(spark, max_files).schema(RAW_EVENT_SCHEMA)
    return flatten_metrics(reader.parquet(source_dir))


def flatten_metrics(raw_df: DataFrame) -> DataFrame:
    """Flatten ``metrics`` into twelve columns. For stage events, a null at any level becomes 0."""
    is_stage = F.col("kind") == STAGE_COMPLETED
    metric_cols = {
        name: F.when(is_stage, null_to_zero(_nested_name(name)))
        for name in STAGE_METRICS
    }
    return raw_df.withColumns(metric_cols).drop("metrics")


def nest_metrics(events_df: DataFrame) -> DataFrame:
    """Nest the twelve stage metrics in a ``metrics`` struct, reversing :func:`flatten_metrics`."""
    fields = [
        (
            F.struct(*(F.col(f"{name}_{unit}").alias(unit) for unit in _UNITS)).alias(
                name
            )
            if name not in STAGE_METRICS
            else name
        )
        for name in StructType.fromDDL(RAW_EVENT_SCHEMA)["metrics"].dataType.names
    ]
    metrics_struct = F.when(F.col("kind") == STAGE_COMPLETED, F.struct(*fields))
    return events_df.withColumn("metrics", metrics_struct).drop(*STAGE_METRICS)


def _nested_name(metric: str) -> str:
    group, _, unit = metric.rpartition("_")
    return f"metrics.{group}.{unit}" if unit in _UNITS else f"metrics.{metric}"
