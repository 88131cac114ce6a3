"""Cost reports on executor time, shuffle and spill for an archive's applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.reports import cost
from runlens.sources.archive import Archive


def job_resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stage run time, CPU, I/O, shuffle and spill for each job."""
    archive = Archive(spark, data_dir)
    return cost.job_resource_rollup(archive.jobs, archive.stages)


def failed_job_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job failure rate and the run time of failed jobs per application name."""
    archive = Archive(spark, data_dir)
    return cost.failed_job_cost(archive.applications, archive.jobs, archive.stages)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum resource usage by day and application name, with daily subtotals and a grand total."""
    return cost.usage_rollup(Archive(spark, data_dir).applications)


def cpu_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of CPU time to executor run time per application name."""
    archive = Archive(spark, data_dir)
    return cost.cpu_efficiency(archive.applications, archive.stages)


def shuffle_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank application names by the ratio of shuffle write bytes to input bytes."""
    return cost.shuffle_amplification(Archive(spark, data_dir).applications)


def spill_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stage names by memory spill, with their cumulative share of the total."""
    return cost.spill_hotspots(Archive(spark, data_dir).stages)


def task_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run time and spill by application name and task size bucket."""
    archive = Archive(spark, data_dir)
    return cost.task_sizing(archive.applications, archive.stages)


def small_file_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage names that write more small files than their output size requires."""
    return cost.small_file_writers(Archive(spark, data_dir).stages)


def stage_retry_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retried stages with the run time and shuffle writes of their superseded attempts."""
    return cost.stage_retry_waste(Archive(spark, data_dir).stages)


def top_stages_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's top three stage attempts by executor run time."""
    return cost.top_stages_per_application(Archive(spark, data_dir).stages)


def call_site_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run time, shuffle and spill by source file and call name."""
    return cost.call_site_costs(Archive(spark, data_dir).stages)
