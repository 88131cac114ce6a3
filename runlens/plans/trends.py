"""Trend and similarity plans for an archive's recurring applications and stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.reports import trends
from runlens.sources.archive import Archive


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive failures and their recovery times for each application name."""
    return trends.failure_streaks(Archive(spark, data_dir).applications)


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful run's duration with the median of the previous ten."""
    return trends.duration_regressions(Archive(spark, data_dir).applications)


def compare_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest runs of each application name, stage by stage."""
    archive = Archive(spark, data_dir)
    return trends.compare_latest_runs(archive.applications, archive.stages)


def stage_run_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage attempts with unusually long run times for their stage name."""
    return trends.stage_run_time_outliers(Archive(spark, data_dir).stages)


def stage_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly volume and week-over-week change in average run time per stage name."""
    return trends.stage_week_over_week(Archive(spark, data_dir).stages)


def stage_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of run time on bytes read for each stage name."""
    return trends.stage_scaling_fit(Archive(spark, data_dir).stages)


def workload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster application names by linking those that share at least half of their stage names."""
    archive = Archive(spark, data_dir)
    return trends.workload_families(archive.applications, archive.stages)
