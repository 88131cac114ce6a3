"""Recent activity reports: the latest records and aggregates over a lookback window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.names import clean_name
from runlens.functions.numbers import BYTES_PER_MB
from runlens.functions.times import to_epoch_ms, to_utc, timestamp_literal
from runlens.model import APPLICATION, JOB, STAGE, STAGE_COMPLETED, Entity
from runlens.operators.capture import deduplicate_until_app_end, is_kind
from runlens.operators.frames import union_by_name

ONE_HOUR = timedelta(hours=1)

STAGE_OVERVIEW_COLUMNS = (
    "spark_app_id",
    "stage_id",
    "stage_name",
    "num_tasks",
    "executor_run_time",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "created_at",
)


def get_latest_records(
    records: DataFrame, entity: Entity, count: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest ``count`` records, breaking ties by key and then values, ascending."""
    output_columns = columns or entity.columns
    tie_breakers = [
        name
        for name in dict.fromkeys((*entity.key, *output_columns))
        if name != "created_at"
    ]
    sort_order = [F.desc_nulls_last("created_at"), *map(F.asc_nulls_last, tie_breakers)]
    return records.orderBy(*sort_order).limit(count).select(*output_columns)


def recent_applications(applications: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest application records."""
    return get_latest_records(applications, APPLICATION, count)


def recent_jobs(jobs: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest job records."""
    return get_latest_records(jobs, JOB, count)


def recent_stages(
    stages: DataFrame, count: int = 20, columns: Sequence[str] = STAGE_OVERVIEW_COLUMNS
) -> DataFrame:
    """Return the latest stage records with their run time and shuffle volume."""
    return get_latest_records(stages, STAGE, count, columns)


def filter_recent(
    records: DataFrame, lookback: timedelta = ONE_HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Keep the records created strictly after ``as_of - lookback``; ``as_of`` defaults to now.

    There is no upper bound, so records with future timestamps due to clock skew are included.
    """
    return records.filter(
        F.col("created_at") > timestamp_literal(to_utc(as_of) - lookback)
    )


def application_summary(
    applications: DataFrame,
    lookback: timedelta = ONE_HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize recent applications, with durations in seconds and data volumes in megabytes."""
    return filter_recent(applications, lookback, as_of).select(
        "spark_app_id",
        "app_name",
        (F.col("duration_ms") / 1000).alias("duration_sec"),
        "total_jobs",
        "total_stages",
        (F.col("total_input_bytes") / BYTES_PER_MB).alias("input_mb"),
        (F.col("total_shuffle_read_bytes") / BYTES_PER_MB).alias("shuffle_read_mb"),
        "created_at",
    )


def job_status_distribution(
    jobs: DataFrame, lookback: timedelta = ONE_HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Count the recent jobs by status, with their average duration."""
    return (
        filter_recent(jobs, lookback, as_of)
        .groupBy("status")
        .agg(
            F.count("*").alias("job_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )


def stage_performance(
    stages: DataFrame, lookback: timedelta = ONE_HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate recent stages by name across applications, highest average run time first."""
    return _rank_stages(filter_recent(stages, lookback, as_of))


def stage_performance_from_events(
    events: DataFrame, lookback: timedelta = ONE_HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Rank recent stages directly from lifecycle events, without requiring stored records.

    The time filter is pushed down to the scan; only application end events are read from
    before the lookback window.
    """
    is_recent = F.col("time_ms") > to_epoch_ms(to_utc(as_of) - lookback)
    stages = deduplicate_until_app_end(
        events,
        "stage_name",
        "executor_run_time",
        "shuffle_read_bytes",
        "memory_spilled",
    ).filter(is_kind(STAGE_COMPLETED) & is_recent)
    return _rank_stages(stages.withColumn("stage_name", clean_name("stage_name")))


def table_counts(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the rows of each table."""
    return union_by_name(
        df.agg(F.lit(entity.name).alias("entity"), F.count("*").alias("row_count"))
        for entity, df in tables.items()
    )


def stage_aggregates() -> list[Column]:
    """Return the aggregate expressions for the stage performance report."""
    return [
        F.count("*").alias("execution_count"),
        F.avg("executor_run_time").alias("avg_run_time"),
        F.sum("shuffle_read_bytes").alias("total_shuffle_read"),
        F.sum("memory_spilled").alias("total_memory_spilled"),
    ]


def _rank_stages(stages: DataFrame) -> DataFrame:
    per_name = stages.groupBy("stage_name").agg(*stage_aggregates())
    return per_name.orderBy(
        F.desc_nulls_last("avg_run_time"), F.asc_nulls_last("stage_name")
    )
