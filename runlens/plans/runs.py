"""Reports on the job and stage structure of an archive's runs, from events and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.reports import runs
from runlens.sources.archive import Archive


def unfinished_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that started but never ended."""
    return runs.unfinished_jobs(Archive(spark, data_dir).events)


def skipped_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reused, executed and never-run stages of each job."""
    return runs.skipped_stages(Archive(spark, data_dir).events)


def running_application_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative counts and resource totals at every stage completion."""
    return runs.running_application_totals(Archive(spark, data_dir).events)


def shared_stage_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of jobs linked by shared stages."""
    return runs.shared_stage_job_groups(Archive(spark, data_dir).events)


def stage_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed stage attempts by failure reason and sum the time lost."""
    return runs.stage_failure_reasons(Archive(spark, data_dir).event_log_lines)


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path (longest dependency chain) ending at each stage of each run."""
    return runs.stage_critical_path(Archive(spark, data_dir).event_log_lines)
