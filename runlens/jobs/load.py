"""Load landed files and driver logs into the metric tables.

Each load parses its input once, quarantines invalid lines and inserts only keys missing from the
target table. Loads are idempotent: rerunning an interrupted load completes it without duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import narrow_to_long, sum_or_zero, widen_integer
from runlens.model import (
    APPLICATION,
    ENTITIES,
    JOB,
    STAGE,
    APP_START_RECORD,
    Entity,
    RecordType,
)
from runlens.operators.frames import union_by_name
from runlens.operators.keys import get_new_records
from runlens.operators.metric_lines import (
    MARKER,
    parse_capture_errors,
    validate_metric_lines,
)
from runlens.operators.records import check_landed_lines, filter_rejected, filter_valid
from runlens.reports.recent import get_latest_records
from runlens.scratch import ScratchDir, materialize
from runlens.session import run_concurrently
from runlens.sinks.warehouse import Warehouse, to_quarantine_rows
from runlens.sources import landing
from runlens.sources.text import number_lines, read_lines

PREVIEW_ROWS = {APPLICATION: 5, JOB: 10, STAGE: 10}

# Replaces ``Warehouse.append`` for writing an entity's new records, e.g. for a summary table.
AppendFn = Callable[[Entity, DataFrame], None]
DataFramesByEntity = Mapping[Entity, DataFrame]


def load_landing_folder(
    warehouse: Warehouse,
    folder: str,
    entities: Sequence[Entity] = ENTITIES,
    append: AppendFn | None = None,
) -> DataFrame:
    """Load and retire the pending files in a landing folder, and return the load counts."""
    spark = warehouse.spark
    pending = {
        entity: landing.pending_files(spark, folder, entity) for entity in entities
    }
    lines = {
        entity: landing.read_files(spark, files) for entity, files in pending.items()
    }
    with ScratchDir(spark) as scratch:
        validated, inserted = load_landed_lines(warehouse, lines, scratch, append)
        for entity, files in pending.items():
            landing.retire(spark, folder, entity, files)
        return materialize(
            compute_load_counts(validated, inserted, warehouse.read_all())
        )


def load_shared(
    warehouse: Warehouse,
    folder: str,
    label: str,
    pattern: str = "*",
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Load landed files whose names match ``pattern``, allowing concurrent shared loads.

    The resulting tables are the same as if the loads had run serially. ``label`` is included in
    the output file names. Landed files are left in place, since another load may be reading them.
    Returns the load counts.
    """
    spark = warehouse.spark

    def read_matching_files(entity: Entity) -> DataFrame:
        pending = landing.pending_files(spark, folder, entity)
        matching_files = [
            file for file in pending if fnmatchcase(basename(file.path), pattern)
        ]
        return landing.read_files(spark, matching_files)

    with ScratchDir(spark) as scratch:
        validated, errors = _validate_lines(
            {entity: read_matching_files(entity) for entity in entities}, scratch
        )
        insert_tasks = [
            partial(warehouse.insert_in_turn, entity, filter_valid(df), label, scratch)
            for entity, df in validated.items()
        ]
        quarantine_task = partial(warehouse.quarantine_in_turn, errors, label, scratch)
        inserted = dict(
            zip(validated, run_concurrently(spark, [*insert_tasks, quarantine_task]))
        )
        return materialize(
            compute_load_counts(validated, inserted, warehouse.read_all())
        )


def load_landed_lines(
    warehouse: Warehouse,
    lines: DataFramesByEntity,
    scratch: ScratchDir,
    append: AppendFn | None = None,
) -> tuple[DataFramesByEntity, DataFramesByEntity]:
    """Load lines read from landed files. Returns the validation results and inserted records."""
    validated, errors = _validate_lines(lines, scratch)
    return validated, _write_records_and_errors(
        warehouse, validated, errors, scratch, append
    )


def load_driver_logs(
    warehouse: Warehouse, folder: str, append: AppendFn | None = None
) -> DataFrame:
    """Load the metric lines from every log under ``folder``, and return the load counts."""
    with ScratchDir(warehouse.spark) as scratch:
        # Null out the text of non-metric lines, but keep their rows to preserve line numbers.
        metric_line = F.when(F.col("line").contains(MARKER), F.col("line"))
        lines = scratch.keep(
            read_lines(warehouse.spark, folder).withColumn("line", metric_line)
        )
        validated = scratch.keep_all(
            {entity: validate_metric_lines(lines, entity) for entity in ENTITIES}
        )
        lines_by_type = {
            **validated,
            APP_START_RECORD: validate_metric_lines(lines, APP_START_RECORD),
        }
        rejected = [
            get_rejected_rows(number_lines(df, lines), record_type)
            for record_type, df in lines_by_type.items()
        ]
        errors = union_by_name([*rejected, extract_logged_errors(number_lines(lines))])
        inserted = _write_records_and_errors(
            warehouse, validated, errors, scratch, append
        )
        return materialize(
            compute_load_counts(validated, inserted, warehouse.read_all())
        )


def get_rejected_rows(validated: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the lines that failed validation as quarantine rows."""
    return to_quarantine_rows(filter_rejected(validated), origin=F.lit(record_type.tag))


def extract_logged_errors(lines: DataFrame) -> DataFrame:
    """Return the ``ERROR`` lines from driver logs as quarantine rows."""
    return to_quarantine_rows(
        parse_capture_errors(lines), origin=F.col("origin"), reason=F.col("message")
    )


def compute_load_counts(
    validated: DataFramesByEntity,
    inserted: DataFramesByEntity,
    tables: DataFramesByEntity,
) -> DataFrame:
    """Count the lines read, rejected, skipped and inserted, and the total table rows, per entity.

    A skipped line is valid, but its key already exists in the table or duplicates another line's.
    ``inserted_ms`` is the total duration (run time for stages) of the new records.
    """

    def count_entity_rows(entity: Entity) -> DataFrame:
        indicator_dfs = [
            filter_valid(validated[entity]).select(F.lit(1).alias("valid")),
            filter_rejected(validated[entity]).select(F.lit(1).alias("rejected")),
            inserted[entity].select(F.lit(1).alias("inserted"), entity.elapsed_column),
            tables[entity].select(F.lit(1).alias("stored")),
        ]
        return union_by_name(indicator_dfs).agg(
            F.lit(entity.name).alias("entity"),
            (F.count("valid") + F.count("rejected")).alias("rows_read"),
            F.count("rejected").alias("rows_rejected"),
            (F.count("valid") - F.count("inserted")).alias("rows_skipped"),
            F.count("inserted").alias("rows_inserted"),
            narrow_to_long(sum_or_zero(widen_integer(entity.elapsed_column))).alias(
                "inserted_ms"
            ),
            F.count("stored").alias("row_count"),
        )

    return union_by_name(map(count_entity_rows, validated))


def preview_tables(warehouse: Warehouse) -> dict[Entity, DataFrame]:
    """Return the latest few records from each table, for spot-checking a load."""
    return {
        entity: get_latest_records(warehouse.read(entity), entity, limit)
        for entity, limit in PREVIEW_ROWS.items()
    }


def _validate_lines(
    lines: DataFramesByEntity, scratch: ScratchDir
) -> tuple[DataFramesByEntity, DataFrame]:
    """Parse landed lines once. Returns the validation results and the rows to quarantine."""
    validated = scratch.keep_all(
        {entity: check_landed_lines(df, entity) for entity, df in lines.items()}
    )
    return validated, union_by_name(
        get_rejected_rows(number_lines(df), entity) for entity, df in validated.items()
    )


def _write_records_and_errors(
    warehouse: Warehouse,
    validated: DataFramesByEntity,
    errors: DataFrame,
    scratch: ScratchDir,
    append: AppendFn | None,
) -> DataFramesByEntity:
    """Quarantine the errors and insert each entity's new records. Returns the inserted records."""

    def insert_new_records(entity: Entity) -> DataFrame:
        # Materialize first: if recomputed after the append, these records would no longer be new.
        new_records = scratch.keep(
            get_new_records(
                filter_valid(validated[entity]), warehouse.read(entity), entity
            )
        )
        (append or warehouse.append)(entity, new_records)
        return new_records

    insert_tasks = [partial(insert_new_records, entity) for entity in validated]
    *inserted, _ = run_concurrently(
        warehouse.spark, [*insert_tasks, partial(warehouse.quarantine, errors)]
    )
    return dict(zip(validated, inserted))
