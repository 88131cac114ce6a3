"""Reports on an archive's job concurrency, idle time, hourly load and job durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.reports import timing
from runlens.sources.archive import Archive


def job_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's peak job concurrency and when it occurred."""
    return timing.job_concurrency_peaks(Archive(spark, data_dir).jobs)


def idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each application held cluster resources with no job running."""
    archive = Archive(spark, data_dir)
    return timing.idle_time(archive.applications, archive.jobs)


def hourly_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running applications and busy cores per hour across the fleet."""
    return timing.hourly_fleet_load(Archive(spark, data_dir).applications)


def job_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail job durations by day and status."""
    return timing.job_duration_percentiles(Archive(spark, data_dir).jobs)
