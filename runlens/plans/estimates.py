"""Sketches and fitted models over an archive. All results are approximate."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runlens.learning import (
    change_points,
    forecast,
    job_failure,
    profiles,
    stage_run_time,
)
from runlens.learning.log_templates import log_templates
from runlens.plans.workspace import DEFAULT_AS_OF
from runlens.reports import sketches
from runlens.sources.archive import Archive

# Hold out the last week from training as the test set.
DEFAULT_TRAIN_UNTIL = DEFAULT_AS_OF - timedelta(weeks=1)


def approx_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail run times for each stage name."""
    return sketches.approx_stage_percentiles(Archive(spark, data_dir).stages)


def approx_active_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct applications and stage names, plus weekly active applications."""
    return sketches.approx_active_applications(Archive(spark, data_dir).stages)


def frequent_stage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage names that account for at least 0.5% of all attempts."""
    return sketches.frequent_stage_names(Archive(spark, data_dir).stages)


def cluster_application_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into five resource profiles."""
    return profiles.cluster_application_profiles(Archive(spark, data_dir).applications)


def application_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each application's resource mix relative to the fleet."""
    return profiles.application_anomaly_scores(Archive(spark, data_dir).applications)


def driver_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from untagged log lines, ranked by association with job failures."""
    return log_templates(Archive(spark, data_dir).driver_log_lines)


def verbose_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from verbose logs, ranked by association with job failures."""
    return log_templates(Archive(spark, data_dir).verbose_log_lines)


def run_time_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points and stable segments in executor time per application name."""
    return change_points.run_time_change_points(Archive(spark, data_dir).applications)


def predict_job_failure(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each held-out job."""
    archive = Archive(spark, data_dir)
    return job_failure.predict_job_failure(
        archive.applications, archive.jobs, train_until
    )


def predict_stage_run_time(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted and actual executor time of each held-out stage attempt."""
    return stage_run_time.predict_stage_run_time(
        Archive(spark, data_dir).stages, train_until
    )


def forecast_daily_usage(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Return one week of forecast and actual daily executor hours per application name."""
    return forecast.forecast_daily_usage(
        Archive(spark, data_dir).applications, train_until
    )
