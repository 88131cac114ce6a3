"""Shared DuckDB SQL fragments for the plan queries. Relations are parenthesized subqueries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

from runlens.model import APPLICATION, JOB, STAGE, Entity, RecordType

T = TypeVar("T")


def render_each(items: Iterable[str], template: str, separator: str = ", ") -> str:
    """Substitute each item for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", item) for item in items)


def union(items: Iterable[T], build_query: Callable[[T], str]) -> str:
    """Build one query per item and union them by column name."""
    return " UNION ALL BY NAME ".join(f"({build_query(item)})" for item in items)


def strip_line_breaks(expr: str) -> str:
    """Return SQL that replaces newlines with spaces and removes carriage returns."""
    return f"replace(replace({expr}, chr(10), ' '), chr(13), '')"


def clean_name(expr: str) -> str:
    """Return SQL that strips line breaks and replaces null with ``unknown``."""
    return f"coalesce({strip_line_breaks(expr)}, 'unknown')"


def sum_or_zero(expr: str) -> str:
    """Return SQL for a BIGINT sum that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def from_ms(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz(({millis}) * 1000)"


def to_ms(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


def utc_date(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def deduplicate_by_key(entity: Entity, source: str | None = None) -> str:
    """Keep the earliest row per non-null key of ``source`` (default: the entity's table)."""
    return f"""(
        SELECT {render_each(entity.columns, "@")} FROM {source or entity.table}
        WHERE {render_each(entity.key, "@ IS NOT NULL", " AND ")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {render_each(entity.key, "@")}
            ORDER BY created_at NULLS LAST, {render_each(entity.columns, "@ NULLS LAST")}))"""


def filter_until_app_end(events: str) -> str:
    """Select each run's events up to and including its first ``APP_END``."""
    return f"""(
        FROM {events}
        QUALIFY seq <= coalesce(
            min(if(kind = 'APP_END', seq, NULL)) OVER (PARTITION BY run_id), seq))"""


def _cast_value(expr: str, data_type: str) -> str:
    is_integer = f"regexp_full_match({expr}, '-?[0-9]+')"
    if data_type == "string":
        return expr
    if data_type == "boolean":
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type != "timestamp":
        return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {data_type}) END"
    naive_ts_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN {is_integer} THEN CASE
            WHEN try_cast({expr} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN {from_ms(f"try_cast({expr} AS BIGINT)")} END
        WHEN regexp_full_match({expr}, '{naive_ts_pattern}') THEN try_cast({expr} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{naive_ts_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast({expr} AS TIMESTAMPTZ) END"""


def validate_records(record_type: RecordType, source: str) -> str:
    """Parse each ``payload`` in ``source`` into typed columns and add any rejection reason."""
    raw_value = "json_extract_string(doc, '$.@')"
    typed_columns = ", ".join(
        f'{_cast_value(raw_value.replace("@", name), data_type)} AS "{name}"'
        for name, data_type, _ in record_type.fields
    )
    cast_failure_cases = render_each(
        record_type.columns,
        f"""WHEN {raw_value} NOTNULL AND "@" ISNULL THEN '@'""",
        " ",
    )
    return rf"""(
        WITH escaped AS (
            SELECT *, CASE WHEN NOT contains(payload, chr(9)) THEN payload ELSE array_to_string([
                if(piece[1] = '"', replace(piece, chr(9), '\t'), piece)
                FOR piece IN regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"?|[^"]+')], '')
            END AS text FROM {source}),
        objects AS MATERIALIZED (
            SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*{{'), text, NULL) AS doc
            FROM escaped),
        typed AS MATERIALIZED (SELECT *, {typed_columns} FROM objects)
        SELECT *,
            CASE {cast_failure_cases} END AS misfit,
            CASE {render_each(record_type.key, "WHEN @ IS NULL THEN '@'", " ")} END AS missing,
            CASE WHEN doc IS NULL THEN 'malformed' WHEN misfit IS NOT NULL THEN 'bad_value'
                WHEN missing IS NOT NULL THEN 'null_key' END AS reason,
            CASE WHEN doc IS NOT NULL THEN coalesce(misfit, missing) END AS column_name
        FROM typed)"""


def landed(entity: Entity) -> str:
    """Select an entity's non-blank landing lines with their validation results."""
    lines = f"(SELECT *, line AS payload FROM landing_{entity.plural} WHERE trim(line, ' ') <> '')"
    return validate_records(entity, lines)


def logged(record_type: RecordType) -> str:
    """Select the log lines tagged with a record type, with their validation results."""
    return validate_records(
        record_type, f"(FROM {TAGGED_LINES} WHERE tag = '{record_type.tag}')"
    )


def filter_valid(validated_lines: str) -> str:
    """Select the lines that passed validation."""
    return f"(FROM {validated_lines} WHERE reason IS NULL)"


def new_records(entity: Entity, validated_lines: str) -> str:
    """Select the valid, deduplicated records whose keys are not yet in the entity's table."""
    return f"""(
        FROM {deduplicate_by_key(entity, filter_valid(validated_lines))}
        ANTI JOIN {entity.table} USING ({render_each(entity.key, "@")}))"""


TAGGED_LINES = r"""(
    SELECT *, regexp_extract(line, '(?s)\[SPARK_METRICS\]\[(.*)', 1) AS marked,
        regexp_extract(marked, '^([A-Z_]+)\] ', 1) AS tag,
        substr(marked, length(tag) + 3) AS payload
    FROM driver_log_lines)"""

_METRIC_PATHS = {
    "executor_run_time": "executor_run_time",
    "executor_cpu_time": "executor_cpu_time",
    **{
        f"{group}_{unit}": f'"{group}".{unit}'
        for group in ("input", "output", "shuffle_read", "shuffle_write")
        for unit in ("bytes", "records")
    },
    "memory_spilled": "memory_spilled",
    "disk_spilled": "disk_spilled",
}
_FLAT_METRICS = ", ".join(
    f"if(kind = 'STAGE_COMPLETED', coalesce(metrics.{path}, 0), NULL) AS {name}"
    for name, path in _METRIC_PATHS.items()
)

EVENTS = f"(SELECT DISTINCT * EXCLUDE (metrics), {_FLAT_METRICS} FROM lifecycle_events)"

EVENTS_UNTIL_APP_END = filter_until_app_end(EVENTS)

EVENT_LOG_OBJECTS = """(
    WITH objects AS MATERIALIZED (
        SELECT *, if(json_valid(line), line, NULL)::JSON AS doc FROM event_log_lines)
    SELECT *, doc ->> 'Event' AS event, doc -> 'Stage Info' AS info FROM objects)"""

APPLICATIONS = deduplicate_by_key(APPLICATION)
JOBS = deduplicate_by_key(JOB)
STAGES = deduplicate_by_key(STAGE)

APP_NAMES = """(
    SELECT spark_app_id, min(app_name) AS app_name FROM spark_application_metrics GROUP BY ALL)"""
