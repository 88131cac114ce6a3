"""Plans that create, maintain and validate an archive's metric tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.numbers import narrow_to_long, sum_or_zero, widen_integer
from runlens.functions.times import timestamp_literal, utc_date
from runlens.jobs import maintenance, upkeep
from runlens.jobs.daily_usage import DailyStageUsage
from runlens.model import APPLICATION, ENTITIES, STAGE, Entity
from runlens.operators import records
from runlens.operators.frames import create_empty_df, union_by_name
from runlens.plans.workspace import DEFAULT_AS_OF, Workspace
from runlens.reports import integrity
from runlens.scratch import materialize
from runlens.sources import landing
from runlens.sources.archive import Archive
from runlens.sources.replay import replay_landed_files

_MAINTENANCE_SCHEMA = """
    load_date date, entity string, pending_files bigint, retired_files bigint, retired_lines bigint,
    row_count bigint, recent_rows bigint, total_ms bigint, data_files bigint"""


def create_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the metric tables, then describe their columns."""
    return (
        Workspace(spark)
        .with_tables(Archive(spark, data_dir).tables)
        .warehouse.describe()
    )


def compact_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all three metric tables, clustering by time, and return the stage table."""
    tables = Archive(spark, data_dir).tables
    return maintenance.compact_tables(tables, Workspace(spark).output)[STAGE]


def maintain_live_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report landing directory and live table statistics after each daily load and compaction."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark).with_tables(archive.tables)
    is_recent = F.col("created_at") > timestamp_literal(as_of - timedelta(hours=1))

    def get_load_status(load_date: str, entity: Entity) -> DataFrame:
        table = workspace.warehouse.read(entity)
        pending_files = landing.pending_files(spark, workspace.source, entity)
        retired_files = landing.retired_files(spark, workspace.source, entity)
        return union_by_name(
            [table, landing.read_files(spark, retired_files).select("line")]
        ).agg(
            F.lit(load_date).cast("date").alias("load_date"),
            F.lit(entity.name).alias("entity"),
            F.lit(len(pending_files)).alias("pending_files"),
            F.lit(len(retired_files)).alias("retired_files"),
            F.count("line").alias("retired_lines"),
            F.count_if(F.isnull("line")).alias("row_count"),
            F.count_if(is_recent).alias("recent_rows"),
            narrow_to_long(sum_or_zero(widen_integer(entity.elapsed_column))).alias(
                "total_ms"
            ),
            F.lit(len(table.inputFiles())).alias("data_files"),
        )

    statuses = [create_empty_df(spark, _MAINTENANCE_SCHEMA)]
    for day in replay_landed_files(archive.landings, workspace.source):
        upkeep.maintain_tables(workspace.warehouse, workspace.source)
        statuses.append(
            materialize(
                union_by_name(get_load_status(day, entity) for entity in ENTITIES)
            )
        )
    return union_by_name(statuses)


def expire_metric_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = timedelta(days=14),
) -> DataFrame:
    """Archive expired applications, then summarize live and archived rows per entity and day."""
    live_warehouse = (
        Workspace(spark).with_tables(Archive(spark, data_dir).tables).warehouse
    )
    warehouses = {"live": live_warehouse, "archived": Workspace(spark).warehouse}
    upkeep.expire_history(*warehouses.values(), retention, as_of)
    rows = union_by_name(
        warehouse.read(entity).select(
            F.lit(entity.name).alias("entity"),
            utc_date("created_at").alias("created_date"),
            F.coalesce(widen_integer(entity.elapsed_column), F.lit(0)).alias(tier),
        )
        for tier, warehouse in warehouses.items()
        for entity in ENTITIES
    )
    return rows.groupBy("entity", "created_date").agg(
        *(F.count(tier).alias(f"{tier}_rows") for tier in warehouses),
        *(narrow_to_long(sum_or_zero(tier)).alias(f"{tier}_ms") for tier in warehouses),
    )


def deduplicate_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metric tables by key and return the keys that had duplicates."""
    return maintenance.deduplicate_tables(
        Archive(spark, data_dir).tables, Workspace(spark).output
    )


def refresh_daily_stage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed stage records and return the refreshed daily usage summary."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark).with_tables({STAGE: archive.stages})
    usage = DailyStageUsage(workspace.warehouse, workspace.output)
    usage.load(
        materialize(records.normalize(archive.landing(STAGE).select("line"), STAGE))
    )
    return usage.read()


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every stored application and stage, sanitized to a single line."""
    archive = Archive(spark, data_dir)
    entity_names = union_by_name(
        archive.stored(entity).select(
            F.lit(entity.name).alias("entity"), *entity.key, F.col(column).alias("name")
        )
        for entity, column in ((STAGE, "stage_name"), (APPLICATION, "app_name"))
    )
    return records.sanitize_names(entity_names, ["spark_app_id", "name"])


def reconcile_application_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each application's stored totals with its job and stage records."""
    return integrity.reconcile_application_totals(
        *Archive(spark, data_dir).tables.values()
    )


def orphan_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application ids with job or stage records whose parent is missing."""
    return integrity.orphan_metric_records(*Archive(spark, data_dir).tables.values())


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records that a load would skip even though they differ from the stored rows."""
    archive = Archive(spark, data_dir)
    return integrity.merge_conflicts(archive.landings, archive.tables)


def capture_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captured records that key collisions would drop, per application id."""
    return integrity.capture_collisions(Archive(spark, data_dir).events)


def metric_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each data quality rule."""
    return integrity.metric_quality_checks(Archive(spark, data_dir).tables)


def missing_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each application's job id sequence."""
    return integrity.missing_job_ids(Archive(spark, data_dir).jobs)


def backfill_stage_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely parent job of each stored stage with a null job id."""
    archive = Archive(spark, data_dir)
    return integrity.infer_stage_jobs(archive.jobs, archive.stages)


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from record creation to landing, per entity and day."""
    return integrity.landing_lag(Archive(spark, data_dir).landings)


def unfinished_logged_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose driver logs contain a start record but no final record."""
    return integrity.unfinished_logged_applications(
        Archive(spark, data_dir).driver_log_lines
    )
