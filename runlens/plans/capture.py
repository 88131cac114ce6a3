"""Queries that derive metric records from an archive's lifecycle events and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs.backfill import backfill_from_events, backfill_from_lines
from runlens.jobs.capture import write_metric_log, write_records, write_trace
from runlens.model import APPLICATION, EVENT_DETAIL_COLUMNS, JOB, STAGE, Entity
from runlens.operators import capture, metric_lines
from runlens.operators.frames import union_by_name
from runlens.plans.workspace import Workspace
from runlens.reports.integrity import application_inventory
from runlens.reports.recent import table_counts
from runlens.sources.archive import Archive
from runlens.sources.event_logs import lifecycle_events


def scan_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived event logs into ordered, typed lifecycle events."""
    return lifecycle_events(Archive(spark, data_dir).event_log_lines)


def gate_after_app_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's deduplicated events up to its application end."""
    return capture.deduplicate_until_app_end(
        Archive(spark, data_dir).events, *EVENT_DETAIL_COLUMNS
    )


def events_after_app_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that capture drops because their application had already ended."""
    return capture.events_after_app_end(Archive(spark, data_dir).events)


def stamp_app_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its application's id, name and start time."""
    return capture.with_app_context(Archive(spark, data_dir).events)


def app_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application start with its sanitized id and name."""
    return capture.app_start_records(Archive(spark, data_dir).events)


def application_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each finished run."""
    return capture.get_application_spans(Archive(spark, data_dir).events)


def application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started jobs and completed stage attempts per run, including unfinished runs."""
    return capture.compute_application_counts(Archive(spark, data_dir).events)


def application_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resource totals per run, including unfinished runs."""
    return capture.compute_application_totals(Archive(spark, data_dir).events)


def application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application record for each finished run without writing output."""
    return capture.application_metrics(Archive(spark, data_dir).events).drop("seq")


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job record for each job end event without writing output."""
    return capture.job_metrics(Archive(spark, data_dir).events)


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stage record for each completed attempt without writing output."""
    return capture.stage_metrics(Archive(spark, data_dir).events)


def stage_job_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each completed stage attempt to its application and parent job."""
    return capture.attribute_stages_to_jobs(Archive(spark, data_dir).events).drop(
        "time_ms"
    )


def capture_application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return the application records it writes."""
    return _capture_records(spark, data_dir, APPLICATION)


def capture_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return the job records it writes."""
    return _capture_records(spark, data_dir, JOB)


def capture_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return the stage records it writes."""
    return _capture_records(spark, data_dir, STAGE)


def capture_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return its tagged metric lines with their source event keys."""
    return write_metric_log(
        spark, Archive(spark, data_dir).events_path, Workspace(spark).output
    )


def lifecycle_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trace job and return its human-readable trace of all events."""
    return write_trace(
        spark, Archive(spark, data_dir).events_path, Workspace(spark).output
    )


def emit_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored record as a tagged metric line, for tools that only read logs."""
    tables = Archive(spark, data_dir).tables
    return union_by_name(
        metric_lines.emit_metric_lines(df, entity) for entity, df in tables.items()
    )


def write_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill new metric tables from all events and return their row counts."""
    warehouse = Workspace(spark).warehouse
    backfill_from_events(warehouse, Archive(spark, data_dir).events)
    return table_counts(warehouse.read_all())


def backfill_from_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill new metric tables from the event logs and summarize them per application."""
    warehouse = Workspace(spark).warehouse
    backfill_from_lines(warehouse, Archive(spark, data_dir).event_log_lines)
    return application_inventory(*warehouse.read_all().values()).drop(
        "application_rows"
    )


def _capture_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    events_path = Archive(spark, data_dir).events_path
    return write_records(spark, events_path, entity, Workspace(spark).output)
