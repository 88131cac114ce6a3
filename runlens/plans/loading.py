"""Plans that load an archive's landing lines and driver logs into copies of its metric tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.times import utc_date
from runlens.jobs import load, screening
from runlens.model import APPLICATION, ENTITIES, JOB, LOGGED_RECORDS, STAGE, Entity
from runlens.operators import metric_lines
from runlens.operators.frames import union_by_name
from runlens.operators.keys import padded_key_columns, merge_records, get_new_records
from runlens.operators.records import check_landed_lines, normalize, filter_valid
from runlens.plans.workspace import Workspace
from runlens.scratch import ScratchDir, materialize
from runlens.session import run_concurrently
from runlens.sinks.turns import writer_label
from runlens.sources import landing
from runlens.sources.archive import Archive
from runlens.sources.replay import replay_landing
from runlens.streaming import load as periodic


def scan_metrics_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all entities from JSON Lines files into one wide DataFrame."""
    landing_dir = (
        Workspace(spark).with_landing_files(Archive(spark, data_dir).landings).source
    )
    return union_by_name(
        landing.scan_metrics_jsonl(spark, landing_dir, entity).select(
            F.lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )


def normalize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed application records, cast to the table schema."""
    return _read_landed_records(Archive(spark, data_dir), APPLICATION)


def normalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed job records, cast to the table schema."""
    return _read_landed_records(Archive(spark, data_dir), JOB)


def normalize_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed stage records, cast to the table schema."""
    return _read_landed_records(Archive(spark, data_dir), STAGE)


def parse_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records for all four driver log tags into one wide DataFrame."""
    log_lines = Archive(spark, data_dir).driver_log_lines
    return union_by_name(
        metric_lines.parse_metric_lines(log_lines, record_type).select(
            F.lit(record_type.tag).alias("tag"), "*"
        )
        for record_type in LOGGED_RECORDS
    )


def parse_application_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse application records from the driver logs, with their file name and line number."""
    return metric_lines.parse_metric_lines(
        Archive(spark, data_dir).driver_log_lines, APPLICATION
    )


def parse_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse job records from the driver logs, with their file name and line number."""
    return metric_lines.parse_metric_lines(
        Archive(spark, data_dir).driver_log_lines, JOB
    )


def parse_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stage records from the driver logs, with their file name and line number."""
    return metric_lines.parse_metric_lines(
        Archive(spark, data_dir).driver_log_lines, STAGE
    )


def quarantine_landing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing lines and return the error table written alongside the valid records."""
    landing_lines = Archive(spark, data_dir).landings
    return screening.validate_landed_lines(
        landing_lines, Workspace(spark).output
    ).errors


def quarantine_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate driver logs and return the table of capture errors and invalid metric lines."""
    log_lines = Archive(spark, data_dir).driver_log_lines
    return screening.screen_log_lines(log_lines, Workspace(spark).output)


def quarantine_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that loading the landing lines and driver logs would quarantine."""
    archive = Archive(spark, data_dir)
    log_lines = archive.driver_log_lines
    return union_by_name(
        [
            *(
                load.get_rejected_rows(check_landed_lines(archive.landing(e), e), e)
                for e in ENTITIES
            ),
            *(
                load.get_rejected_rows(
                    metric_lines.validate_metric_lines(log_lines, r), r
                )
                for r in LOGGED_RECORDS
            ),
            load.extract_logged_errors(log_lines),
        ]
    )


def merge_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the application table after merging landed records, without modifying it."""
    return _preview_merge(Archive(spark, data_dir), APPLICATION)


def merge_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the job table after merging landed records, without modifying it."""
    return _preview_merge(Archive(spark, data_dir), JOB)


def merge_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stage table after merging landed records, without modifying it."""
    return _preview_merge(Archive(spark, data_dir), STAGE)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader and count the lines it would read, reject, skip and insert."""
    archive = Archive(spark, data_dir)
    validated_dfs = ScratchDir(spark).keep_all(
        {
            e: check_landed_lines(lines.select("line"), e)
            for e, lines in archive.landings.items()
        }
    )
    new_records = {
        e: get_new_records(filter_valid(df), archive.stored(e), e)
        for e, df in validated_dfs.items()
    }
    return load.compute_load_counts(validated_dfs, new_records, archive.tables).drop(
        "inserted_ms", "row_count"
    )


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application landing files and return the resulting table."""
    return _load_and_read_table(spark, data_dir, APPLICATION)


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job landing files and return the resulting table."""
    return _load_and_read_table(spark, data_dir, JOB)


def load_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stage landing files and return the resulting table."""
    return _load_and_read_table(spark, data_dir, STAGE)


def load_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files in one run and return the load counts and table row counts."""
    archive = Archive(spark, data_dir)
    workspace = (
        Workspace(spark)
        .with_tables(archive.tables)
        .with_landing_files(archive.landings)
    )
    return load.load_landing_folder(workspace.warehouse, workspace.source).drop(
        "inserted_ms"
    )


def load_driver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metric lines from the driver logs and return the load counts and table row counts."""
    archive = Archive(spark, data_dir)
    workspace = (
        Workspace(spark)
        .with_tables(archive.tables)
        .with_log_files(archive.driver_log_lines)
    )
    return load.load_driver_logs(workspace.warehouse, workspace.source).drop(
        "rows_skipped"
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load once per landing date and return the inserted records."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark).with_tables(archive.tables)
    for day in replay_landing(
        archive.landings, workspace.source, utc_date("landed_at")
    ):
        periodic.load_incremental(
            workspace.warehouse,
            workspace.source,
            workspace.options,
            date.fromisoformat(day),
        ).awaitTermination()
    return periodic.read_journal(spark, workspace.options)


def load_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per landing date concurrently and return the inserted rows."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark).with_tables(archive.tables)
    load_tasks = [
        partial(
            load.load_shared, workspace.warehouse, workspace.source, day, f"*-{day}-*"
        )
        for day in replay_landing(
            archive.landings, workspace.source, utc_date("landed_at")
        )
    ]
    run_concurrently(spark, load_tasks)
    return union_by_name(
        df.select(
            F.lit(entity.name).alias("entity"),
            *padded_key_columns(entity.key),
            "created_at",
            writer_label().cast("date").alias("load_date"),
        ).filter(F.col("load_date").isNotNull())
        for entity, df in workspace.warehouse.read_all().items()
    )


def _read_landed_records(archive: Archive, entity: Entity) -> DataFrame:
    return normalize(archive.landing(entity).select("line"), entity)


def _preview_merge(archive: Archive, entity: Entity) -> DataFrame:
    records = materialize(_read_landed_records(archive, entity))
    return merge_records(records, archive.stored(entity), entity)


def _load_and_read_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    archive = Archive(spark, data_dir)
    workspace = (
        Workspace(spark)
        .with_tables({entity: archive.stored(entity)})
        .with_landing_files({entity: archive.landing(entity)})
    )
    load.load_landing_folder(workspace.warehouse, workspace.source, [entity])
    return workspace.warehouse.read(entity)
