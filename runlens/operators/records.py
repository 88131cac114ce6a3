"""Parse JSON text into typed records and report validation errors."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.json_values import (
    restore_number_literal,
    cast_json_text,
    parse_json_object,
    expand_struct,
    evaluate_once,
)
from runlens.functions.names import clean_name
from runlens.model import Entity, RecordType

BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"


def validate_records(
    lines: DataFrame, record_type: RecordType, text: str = "line"
) -> DataFrame:
    """Replace each ``line`` with typed columns parsed from ``text`` and a validation result.

    ``reason`` is null for a valid record. Otherwise it is the first that applies: ``malformed``
    (not a single JSON object), ``bad_value`` (a value cannot be cast to its column type) or
    ``null_key``. ``column_name`` is the first failing column. Missing fields are null and unknown
    fields are ignored. Only invalid lines retain their original text, in ``raw``.
    """
    validated = lines.select("*", _parse_and_validate_record(record_type, text))
    raw = F.when(F.col("reason").isNotNull(), F.col("line"))
    return validated.withColumn("raw", raw).drop("line", text)


@cache
def _parse_and_validate_record(record_type: RecordType, text: str) -> Column:
    def with_validation_result(parsed: Column, typed: Column) -> Column:
        columns = record_type.columns
        bad_value_col = F.coalesce(
            *(F.when(typed[c].isNull() & parsed[c].isNotNull(), c) for c in columns)
        )
        null_key_col = F.coalesce(
            *(F.when(typed[c].isNull(), c) for c in record_type.key)
        )
        reason = (
            F.when(parsed.isNull(), MALFORMED)
            .when(bad_value_col.isNotNull(), BAD_VALUE)
            .when(null_key_col.isNotNull(), NULL_KEY)
        )
        return F.struct(
            *(typed[name].alias(name) for name in columns),
            reason.alias("reason"),
            F.when(parsed.isNotNull(), F.coalesce(bad_value_col, null_key_col)).alias(
                "column_name"
            ),
        )

    def cast_field(parsed: Column, name: str, data_type: str) -> Column:
        if data_type == "string":
            return restore_number_literal(parsed[name], F.col(text), name)
        return cast_json_text(parsed[name], data_type)

    def cast_and_validate(parsed: Column) -> Column:
        values = (
            cast_field(parsed, name, data_type).alias(name)
            for name, data_type, _ in record_type.fields
        )
        return evaluate_once(
            F.struct(*values), lambda typed: with_validation_result(parsed, typed)
        )

    fields = dict.fromkeys(record_type.columns, "string")
    return expand_struct(
        evaluate_once(
            parse_json_object(F.col(text), fields, raw_controls=True), cast_and_validate
        )
    )


def check_landed_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Validate lines, marking empty or space-only ones ``blank`` (neither valid nor rejected)."""
    reason = F.when(F.trim("raw") == "", BLANK).otherwise(F.col("reason"))
    return validate_records(lines, entity).withColumn("reason", reason)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated.filter(F.col("reason").isNull()).drop(
        "reason", "column_name", "raw"
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, excluding those marked ``blank``."""
    return validated.filter(F.col("reason") != BLANK)


def normalize(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse landed lines and return the valid typed records, preserving the other input columns."""
    return filter_valid(check_landed_lines(lines, entity))


def get_landing_errors(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the source location, failure reason and raw text of each rejected line."""
    return filter_rejected(validated).select(
        F.lit(entity.name).alias("entity"),
        "file_name",
        "line_no",
        "reason",
        "column_name",
        "raw",
    )


def sanitize_names(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sanitize ids and names to single-line strings and flag modified rows in ``changed``."""
    cleaned = {name: clean_name(name) for name in columns}
    unchanged = F.array(*cleaned).eqNullSafe(F.array(*cleaned.values()))
    return records.withColumns({**cleaned, "changed": ~unchanged})
