"""DuckDB SQL equivalents of the loading plans."""

from __future__ import annotations

from collections.abc import Callable

from runlens.model import (
    APPLICATION,
    ENTITIES,
    JOB,
    LOGGED_RECORDS,
    STAGE,
    Entity,
    RecordType,
)
from runlens.plans.common_sql import (
    TAGGED_LINES,
    render_each,
    new_records,
    landed,
    logged,
    sum_or_zero,
    union,
    utc_date,
    filter_valid,
)


def _landed_records(entity: Entity) -> str:
    return (
        f"SELECT {render_each(entity.columns, '@')} FROM {filter_valid(landed(entity))}"
    )


def _logged_records(record_type: RecordType) -> str:
    columns = render_each(record_type.columns, '"@"')
    return (
        f"SELECT file_name, line_no, {columns} FROM {filter_valid(logged(record_type))}"
    )


def _merged_table(entity: Entity) -> str:
    return f"SELECT * FROM {entity.table} UNION ALL FROM {new_records(entity, landed(entity))}"


def _load_counts(build_source_query: Callable[[Entity], str]) -> str:
    return union(
        ENTITIES,
        lambda entity: f"""
            WITH lines AS MATERIALIZED {build_source_query(entity)}, added AS {new_records(entity, "lines")}
            SELECT *, rows_read - rows_rejected - rows_inserted AS rows_skipped,
                rows_inserted + (SELECT count(*) FROM {entity.table}) AS row_count
            FROM (
                SELECT '{entity.name}' AS entity, count(*) AS rows_read,
                    count(reason) AS rows_rejected, (SELECT count(*) FROM added) AS rows_inserted,
                    (SELECT {sum_or_zero(entity.elapsed_column)} FROM added) AS inserted_ms
                FROM lines)""",
    )


def _rejected_lines(record_type: RecordType, validated_lines: str) -> str:
    return f"""
        SELECT '{record_type.tag}' AS origin, file_name AS source, line_no AS "position", reason,
            column_name, line AS raw
        FROM {validated_lines} WHERE reason IS NOT NULL"""


LANDED_APPLICATIONS = _landed_records(APPLICATION)
LANDED_JOBS = _landed_records(JOB)
LANDED_STAGES = _landed_records(STAGE)
LANDED_RECORDS = union(
    ENTITIES,
    lambda entity: f"SELECT '{entity.name}' AS entity, * FROM ({_landed_records(entity)})",
)

LOGGED_APPLICATIONS = _logged_records(APPLICATION)
LOGGED_JOBS = _logged_records(JOB)
LOGGED_STAGES = _logged_records(STAGE)
ALL_LOGGED_RECORDS = union(
    LOGGED_RECORDS,
    lambda record_type: f"SELECT '{record_type.tag}' AS tag, * FROM ({_logged_records(record_type)})",
)

MERGED_APPLICATIONS = _merged_table(APPLICATION)
MERGED_JOBS = _merged_table(JOB)
MERGED_STAGES = _merged_table(STAGE)

LANDING_ERRORS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, file_name, line_no, reason, column_name, line AS raw
        FROM {landed(entity)} WHERE reason IS NOT NULL""",
)

_LOG_REJECTS = f"""
    {union(LOGGED_RECORDS, lambda record_type: _rejected_lines(record_type, logged(record_type)))}
    UNION ALL BY NAME
    SELECT split_part(payload, ': ', 1) AS origin, file_name AS source, line_no AS "position",
        if(contains(payload, ': '), substr(payload, length(origin) + 3), NULL) AS reason,
        line AS raw
    FROM {TAGGED_LINES} WHERE tag = 'ERROR'"""

LOG_ERRORS = f"""
    SELECT source AS file_name, "position" AS line_no, origin, reason AS message, raw
    FROM ({_LOG_REJECTS})"""

QUARANTINE = f"""
    {union(ENTITIES, lambda entity: _rejected_lines(entity, landed(entity)))}
    UNION ALL BY NAME {_LOG_REJECTS}"""

DRY_RUN_COUNTS = f"""
    SELECT entity, rows_read, rows_rejected, rows_skipped, rows_inserted
    FROM ({_load_counts(landed)})"""

LANDING_LOAD_COUNTS = f"""
    SELECT entity, rows_read, rows_rejected, rows_skipped, rows_inserted, row_count
    FROM ({_load_counts(landed)})"""

LOG_LOAD_COUNTS = f"""
    SELECT entity, rows_read, rows_rejected, rows_inserted, inserted_ms, row_count
    FROM ({_load_counts(logged)})"""

_FIRST_RECORDS_BY_DAY = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, {render_each(entity.key, "@")}, created_at,
            {utc_date("landed_at")} AS load_date
        FROM {filter_valid(landed(entity))} ANTI JOIN {entity.table} USING ({render_each(entity.key, "@")})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {render_each(entity.key, "@")}, load_date ORDER BY created_at NULLS LAST)""",
)

# The records each daily load would insert if it ran before all the others.
NEW_RECORDS_BY_DAY = f"""
    SELECT entity, spark_app_id, spark_job_id, stage_id, stage_attempt, created_at, load_date
    FROM ({_FIRST_RECORDS_BY_DAY})"""

_INSERTED_BY_DAY = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, *, {utc_date("landed_at")} AS load_date
        FROM {filter_valid(landed(entity))} ANTI JOIN {entity.table} USING ({render_each(entity.key, "@")})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {render_each(entity.key, "@")}
            ORDER BY load_date, created_at NULLS LAST, {render_each(entity.columns, "@ NULLS LAST")})""",
)

LOAD_JOURNAL = f"""
    SELECT entity, spark_app_id, spark_job_id, stage_id, stage_attempt, created_at, load_date
    FROM ({_INSERTED_BY_DAY})"""
