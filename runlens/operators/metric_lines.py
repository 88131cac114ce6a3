"""Format and parse the tagged metric lines in driver logs.

A metric line is ``[SPARK_METRICS][<TAG>] <payload>``, optionally preceded by other text. The
payload is a JSON record, or ``<method>: <message>`` for the ``ERROR`` tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.model import LOGGED_RECORDS, RecordType
from runlens.operators.frames import union_by_name
from runlens.operators.records import validate_records, filter_rejected, filter_valid

MARKER = "[SPARK_METRICS]["
ERROR_TAG = "ERROR"
_ERROR_SEPARATOR = ": "


def to_payload(record_type: RecordType, omit: tuple[str, ...] = ()) -> Column:
    """Serialize a record as compact JSON in column order, with timestamps as epoch milliseconds."""
    values = [
        F.unix_millis(name).alias(name) if data_type == "timestamp" else F.col(name)
        for name, data_type, _ in record_type.fields
        if name not in omit
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def emit_metric_lines(records: DataFrame, record_type: RecordType) -> DataFrame:
    """Replace each record's columns with its ``tag`` and formatted metric ``line``."""
    payload = to_payload(record_type, omit=record_type.unlogged)
    line = F.concat(F.lit(_line_prefix(record_type.tag)), payload)
    tagged = records.withColumns({"tag": F.lit(record_type.tag), "line": line})
    return tagged.drop(*record_type.columns)


def is_tagged() -> Column:
    """Check whether the first marker in ``line`` is followed by a well-formed tag."""
    marker_pos = F.instr("line", MARKER)
    return (marker_pos > 0) & F.substr("line", marker_pos + len(MARKER)).rlike(
        r"\A[A-Z_]+\] "
    )


def filter_tagged_lines(lines: DataFrame, tag: str) -> DataFrame:
    """Filter to lines whose first marker has the given ``tag`` and extract their ``payload``."""
    prefix = _line_prefix(tag)
    marker_pos = F.instr("line", MARKER)
    matched = lines.filter(
        F.col("line").contains(prefix) & (F.instr("line", prefix) == marker_pos)
    )
    return matched.withColumn("payload", F.substr("line", marker_pos + len(prefix)))


def validate_metric_lines(lines: DataFrame, record_type: RecordType) -> DataFrame:
    """Validate the payload of every line with the record type's tag."""
    return validate_records(
        filter_tagged_lines(lines, record_type.tag), record_type, "payload"
    )


def parse_metric_lines(lines: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the valid records of one type, preserving the other input columns."""
    return filter_valid(validate_metric_lines(lines, record_type))


def parse_capture_errors(lines: DataFrame) -> DataFrame:
    """Parse ``ERROR`` lines into the failing method (``origin``) and its ``message``."""
    separator_pos = F.instr("payload", _ERROR_SEPARATOR)
    message = F.substr("payload", separator_pos + len(_ERROR_SEPARATOR))
    return filter_tagged_lines(lines, ERROR_TAG).withColumns(
        {
            "origin": F.substring_index("payload", _ERROR_SEPARATOR, 1),
            "message": F.when(separator_pos > 0, message),
            "raw": F.col("line"),
        }
    )


def extract_log_errors(lines: DataFrame) -> DataFrame:
    """Return the errors logged during capture and the metric lines that fail validation."""
    validation_errors = [
        filter_rejected(validate_metric_lines(lines, record_type)).withColumns(
            {"origin": F.lit(record_type.tag), "message": F.col("reason")}
        )
        for record_type in LOGGED_RECORDS
    ]
    return union_by_name(
        errors.select("file_name", "line_no", "origin", "message", "raw")
        for errors in (parse_capture_errors(lines), *validation_errors)
    )


def _line_prefix(tag: str) -> str:
    return f"{MARKER}{tag}] "
