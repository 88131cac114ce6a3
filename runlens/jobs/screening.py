"""Split input into valid and rejected records without modifying the metric tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from runlens.model import Entity
from runlens.operators.frames import union_by_name
from runlens.operators.metric_lines import extract_log_errors
from runlens.operators.records import (
    check_landed_lines,
    get_landing_errors,
    filter_valid,
)
from runlens.scratch import ScratchDir
from runlens.session import run_concurrently
from runlens.sinks.folders import append_missing

_LINE_LOCATION_COLUMNS = ("file_name", "line_no")


class ValidationResult(NamedTuple):
    """Valid, typed records per entity, and the rejected lines across all entities."""

    records: dict[Entity, DataFrame]
    errors: DataFrame


def validate_landed_lines(
    landed_lines: Mapping[Entity, DataFrame], output: str
) -> ValidationResult:
    """Write the valid records to ``output/<entities>`` and the rest to ``output/quarantine``."""
    spark = next(iter(landed_lines.values())).sparkSession
    with ScratchDir(spark) as scratch:
        validated = scratch.keep_all(
            {
                entity: check_landed_lines(df, entity)
                for entity, df in landed_lines.items()
            }
        )
        errors = union_by_name(
            get_landing_errors(df, entity) for entity, df in validated.items()
        )
        write_tasks = [
            partial(
                append_missing,
                filter_valid(df),
                f"{output}/{entity.plural}",
                _LINE_LOCATION_COLUMNS,
            )
            for entity, df in validated.items()
        ]
        quarantine_task = partial(
            append_missing,
            errors,
            f"{output}/quarantine",
            ["entity", *_LINE_LOCATION_COLUMNS],
        )
        *records, quarantined = run_concurrently(spark, [*write_tasks, quarantine_task])
    return ValidationResult(dict(zip(landed_lines, records)), quarantined)


def screen_log_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the capture errors and malformed metric lines from driver logs to a table."""
    return append_missing(extract_log_errors(lines), output, _LINE_LOCATION_COLUMNS)
