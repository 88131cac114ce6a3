"""Scheduled maintenance of the live metric tables: loading, compaction and history expiration.

A table is only replaced atomically, by a verified copy, so these jobs are safe to rerun after an
interruption. As with a load, each job must be the only writer to the namespace.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import to_utc, timestamp_literal
from runlens.jobs.load import load_landing_folder
from runlens.jobs.maintenance import compact_table
from runlens.model import ENTITIES, Entity
from runlens.operators.frames import having_keys_of, lookup, union_by_name
from runlens.scratch import ScratchDir
from runlens.session import run_concurrently
from runlens.sinks.warehouse import Warehouse

DEFAULT_FILE_BYTES = 128 << 20


def maintain_tables(
    warehouse: Warehouse, landing_folder: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> list[str]:
    """Load and retire the landed files, then run :func:`compact_live_tables`."""
    load_landing_folder(warehouse.create(), landing_folder)
    return compact_live_tables(warehouse, file_bytes)


def compact_live_tables(
    warehouse: Warehouse, file_bytes: int = DEFAULT_FILE_BYTES
) -> list[str]:
    """Compact each table into time-clustered files of about ``file_bytes``, keeping its name.

    Returns the replaced folders that are left for a retention policy to clean up.
    """
    tables = warehouse.create().read_all()
    tasks = [
        partial(_rewrite_table, warehouse, *entity_and_df, file_bytes)
        for entity_and_df in tables.items()
    ]
    return [
        folder
        for stale_folders in run_concurrently(warehouse.spark, tasks)
        for folder in stale_folders
    ]


def expire_history(
    live: Warehouse,
    archive: Warehouse,
    retention: timedelta,
    as_of: datetime | None = None,
) -> list[str]:
    """Move applications whose latest record is at least ``retention`` old to ``archive``.

    All rows with the same application id expire together across the three tables. Rows without an
    id are evaluated individually, and applications or standalone rows with no ``created_at`` are
    retained. Returns the replaced folders that are left for a retention policy to clean up.
    """
    if live.namespace == archive.namespace or (
        live.location and live.location == archive.location
    ):
        raise ValueError("the archive needs a namespace and a location of its own")
    is_expired = F.col("created_at") <= timestamp_literal(to_utc(as_of) - retention)
    live_tables = live.create().read_all()
    archive_tables = archive.create().read_all()
    with ScratchDir(live.spark) as scratch:
        # Include archived rows so that a rerun after a partial move expires the same applications.
        app_records = union_by_name(
            [*live_tables.values(), *archive_tables.values()]
        ).dropna(subset=["spark_app_id"])
        latest_per_app = app_records.groupBy("spark_app_id").agg(
            F.max("created_at").alias("created_at")
        )
        expired_apps = scratch.keep(
            latest_per_app.filter(is_expired).select(
                "spark_app_id", is_expired.alias("expired")
            )
        )

        def archive_expired_rows(entity: Entity) -> list[str]:
            flagged = lookup(live_tables[entity], expired_apps, ["spark_app_id"])
            should_archive = F.coalesce(
                "expired", F.isnull("spark_app_id") & is_expired, F.lit(False)
            )
            expired_rows = scratch.keep(flagged.filter(should_archive).drop("expired"))
            if expired_rows.isEmpty():
                return []
            archived_rows = having_keys_of(
                archive_tables[entity], expired_rows, ["spark_app_id"]
            )
            archive.append(
                entity,
                (
                    expired_rows
                    if archived_rows.isEmpty()
                    else expired_rows.exceptAll(archived_rows)
                ),
            )
            return _rewrite_table(
                live,
                entity,
                flagged.filter(~should_archive).drop("expired"),
                DEFAULT_FILE_BYTES,
            )

        results = run_concurrently(
            live.spark, [partial(archive_expired_rows, entity) for entity in ENTITIES]
        )
    return [folder for stale_folders in results for folder in stale_folders]


def _rewrite_table(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, file_bytes: int
) -> list[str]:
    file_rows = (
        warehouse.read(entity).count() * file_bytes // max(warehouse.size(entity), 1)
    )
    return warehouse.rewrite(
        entity, partial(compact_table, rows, file_rows=max(file_rows, 1))
    )
