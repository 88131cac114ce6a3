"""Report registry and input resolution for the CLI."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.times import to_utc
from runlens.learning import (
    change_points,
    forecast,
    job_failure,
    log_templates,
    profiles,
    stage_run_time,
)
from runlens.model import APPLICATION, ENTITIES, JOB, STAGE, Entity
from runlens.operators import capture
from runlens.reports import cost, integrity, recent, runs, sketches, timing, trends
from runlens.scratch import materialize
from runlens.sinks.warehouse import Warehouse
from runlens.sources import landing
from runlens.sources.archive import Archive
from runlens.sources.event_logs import with_run_and_roll
from runlens.sources.events import read_events
from runlens.sources.text import number_lines, read_lines

REPORTS = {
    report.__name__: report
    for report in (
        recent.recent_applications,
        recent.recent_jobs,
        recent.recent_stages,
        recent.table_counts,
        recent.application_summary,
        recent.job_status_distribution,
        recent.stage_performance,
        recent.stage_performance_from_events,
        capture.app_start_records,
        capture.events_after_app_end,
        integrity.application_inventory,
        integrity.reconcile_application_totals,
        integrity.orphan_metric_records,
        integrity.merge_conflicts,
        integrity.capture_collisions,
        integrity.metric_quality_checks,
        integrity.missing_job_ids,
        integrity.infer_stage_jobs,
        integrity.landing_lag,
        integrity.unfinished_logged_applications,
        cost.job_resource_rollup,
        cost.failed_job_cost,
        cost.usage_rollup,
        cost.cpu_efficiency,
        cost.shuffle_amplification,
        cost.spill_hotspots,
        cost.task_sizing,
        cost.small_file_writers,
        cost.stage_retry_waste,
        cost.top_stages_per_application,
        cost.call_site_costs,
        runs.unfinished_jobs,
        runs.skipped_stages,
        runs.running_application_totals,
        runs.shared_stage_job_groups,
        runs.stage_failure_reasons,
        runs.stage_critical_path,
        timing.job_concurrency_peaks,
        timing.idle_time,
        timing.hourly_fleet_load,
        timing.job_duration_percentiles,
        trends.failure_streaks,
        trends.duration_regressions,
        trends.compare_latest_runs,
        trends.stage_run_time_outliers,
        trends.stage_week_over_week,
        trends.stage_scaling_fit,
        trends.workload_families,
        sketches.approx_stage_percentiles,
        sketches.approx_active_applications,
        sketches.frequent_stage_names,
        job_failure.predict_job_failure,
        stage_run_time.predict_stage_run_time,
        profiles.cluster_application_profiles,
        profiles.application_anomaly_scores,
        forecast.forecast_daily_usage,
        change_points.run_time_change_points,
        log_templates.log_templates,
    )
}


def open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Return the configured warehouse, creating its namespace and tables if missing."""
    namespace = _get_required_option(options, "namespace")
    return Warehouse(spark, namespace, options.location, options.table_format).create()


def run_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, resolving its parameters by name from :class:`Inputs` methods."""
    report = REPORTS[options.name]
    inputs = Inputs(spark, options)
    input_names = [
        name for name in inspect.signature(report).parameters if hasattr(Inputs, name)
    ]
    return report(**{name: getattr(inputs, name)() for name in input_names})


class Inputs:
    """Reads report inputs from an archive if given, or from the live tables and directories."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self._spark = spark
        self._options = options
        self._archive = Archive(spark, options.archive) if options.archive else None

    def tables(self) -> dict[Entity, DataFrame]:
        if self._archive:
            return self._archive.tables
        return open_warehouse(self._spark, self._options).read_all()

    def applications(self) -> DataFrame:
        return self.tables()[APPLICATION]

    def jobs(self) -> DataFrame:
        return self.tables()[JOB]

    def stages(self) -> DataFrame:
        return self.tables()[STAGE]

    def events(self) -> DataFrame:
        if self._archive:
            return self._archive.events
        return read_events(self._spark, _get_required_option(self._options, "events"))

    def event_log_lines(self) -> DataFrame:
        if self._archive:
            return self._archive.event_log_lines
        lines = read_lines(
            self._spark, _get_required_option(self._options, "event_logs")
        )
        return with_run_and_roll(number_lines(materialize(lines)))

    def log_lines(self) -> DataFrame:
        if self._archive:
            return self._archive.driver_log_lines
        return read_lines(self._spark, _get_required_option(self._options, "logs"))

    def landed(self) -> dict[Entity, DataFrame]:
        if self._archive:
            return self._archive.landings
        landing_dir = _get_required_option(self._options, "landing")
        files_by_entity = {
            entity: landing.pending_files(self._spark, landing_dir, entity)
            for entity in ENTITIES
        }
        return {
            entity: number_lines(materialize(landing.read_files(self._spark, files)))
            for entity, files in files_by_entity.items()
        }

    def as_of(self) -> datetime:
        return to_utc(self._options.as_of)

    def lookback(self) -> timedelta:
        return timedelta(minutes=self._options.lookback_minutes)

    def train_until(self) -> datetime:
        return self._options.train_until or self.as_of() - timedelta(weeks=1)


def _get_required_option(options: Namespace, name: str) -> str:
    if not (value := getattr(options, name)):
        raise SystemExit(f"runlens: this needs --{name.replace('_', '-')}")
    return value
