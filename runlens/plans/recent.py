"""Reports on an archive's latest records and recent activity (the last hour by default)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runlens.plans.workspace import DEFAULT_AS_OF
from runlens.reports import recent
from runlens.reports.recent import ONE_HOUR
from runlens.sources.archive import Archive


def recent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest application records."""
    return recent.recent_applications(Archive(spark, data_dir).applications)


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest job records."""
    return recent.recent_jobs(Archive(spark, data_dir).jobs)


def recent_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest stage records with their run time and shuffle volume."""
    return recent.recent_stages(Archive(spark, data_dir).stages)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each metric table."""
    return recent.table_counts(Archive(spark, data_dir).tables)


def filter_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Filter stage records to the lookback window."""
    return recent.filter_recent(Archive(spark, data_dir).stages, lookback, as_of)


def application_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Summarize recent applications, with durations in seconds and data sizes in megabytes."""
    return recent.application_summary(
        Archive(spark, data_dir).applications, lookback, as_of
    )


def job_status_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Compute the count and average duration of recent jobs by status."""
    return recent.job_status_distribution(
        Archive(spark, data_dir).jobs, lookback, as_of
    )


def stage_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Rank stage names by recent average run time across all applications."""
    return recent.stage_performance(Archive(spark, data_dir).stages, lookback, as_of)


def stage_performance_from_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = DEFAULT_AS_OF,
    lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """Rank stage names by recent average run time, computed directly from lifecycle events."""
    return recent.stage_performance_from_events(
        Archive(spark, data_dir).events, lookback, as_of
    )
