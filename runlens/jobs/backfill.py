"""Backfill the metric tables from Spark event logs for runs that were never captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.jobs.capture import store_records
from runlens.model import APPLICATION, ENTITIES
from runlens.operators.capture import all_records, enrich_events
from runlens.operators.records import MALFORMED
from runlens.scratch import ScratchDir
from runlens.session import size_tasks_for
from runlens.sinks.folders import append_in_key_order
from runlens.sinks.warehouse import Warehouse, to_quarantine_rows
from runlens.sources.event_logs import (
    is_lifecycle_or_malformed,
    number_events,
    parse_event_lines,
    read_event_logs,
)
from runlens.sources.events import nest_metrics

EVENT_LOG_ORIGIN = "EVENT_LOG"


def backfill_from_folder(warehouse: Warehouse, folder: str) -> None:
    """Backfill the metric tables from all event logs under ``folder``, creating missing tables."""
    with ScratchDir(warehouse.spark) as scratch:
        _backfill(warehouse, read_event_logs(warehouse.spark, folder, scratch), scratch)


def backfill_from_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Backfill the metric tables from archived event log lines, creating missing tables."""
    with ScratchDir(warehouse.spark) as scratch:
        _backfill(
            warehouse,
            scratch.keep(parse_event_lines(lines).filter(is_lifecycle_or_malformed())),
            scratch,
        )


def backfill_from_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Build records from ``events`` and insert those whose keys are not already in the tables."""
    with ScratchDir(warehouse.spark) as scratch, size_tasks_for(events):
        records_by_entity = all_records(scratch.keep(enrich_events(events)))
        records_by_entity[APPLICATION] = scratch.keep(records_by_entity[APPLICATION])
        store_records(
            warehouse.create(),
            {entity: records_by_entity[entity] for entity in ENTITIES},
        )


def export_events(spark: SparkSession, folder: str, output: str) -> None:
    """Export lifecycle events from the event logs under ``folder`` to ``output``.

    Each run appends only new events, so ``output`` can feed a capture job or a streaming query.
    Files are published in ``seq`` order, so a stream can read any number of files per trigger.
    """
    with ScratchDir(spark) as scratch:
        events = number_events(read_event_logs(spark, folder, scratch))
        append_in_key_order(
            scratch.keep(nest_metrics(events)), output, ["run_id", "seq"]
        )


def _backfill(
    warehouse: Warehouse, parsed_lines: DataFrame, scratch: ScratchDir
) -> None:
    backfill_from_events(warehouse, scratch.keep(number_events(parsed_lines)))
    malformed_lines = parsed_lines.filter(F.trim("raw") != "")
    warehouse.quarantine(
        to_quarantine_rows(
            malformed_lines, origin=F.lit(EVENT_LOG_ORIGIN), reason=F.lit(MALFORMED)
        )
    )
