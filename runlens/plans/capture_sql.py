"""DuckDB SQL reference queries for the capture plans."""

from __future__ import annotations

from runlens.model import (
    APPLICATION,
    ENTITIES,
    JOB,
    LOGGED_RECORDS,
    STAGE,
    STAGE_METRICS,
    APP_START_RECORD,
    TOTALS,
    RecordType,
)
from runlens.plans.common_sql import (
    EVENT_LOG_OBJECTS,
    EVENTS,
    EVENTS_UNTIL_APP_END,
    clean_name,
    render_each,
    deduplicate_by_key,
    from_ms,
    filter_until_app_end,
    to_ms,
    sum_or_zero,
    union,
)

_JOB_STATUS = "if(job_result = 'JobSucceeded', 'SUCCEEDED', 'FAILED')"


def _with_app_context(events: str) -> str:
    return f"""(
        SELECT e.* EXCLUDE (app_name), {clean_name("s.app_id")} AS spark_app_id,
            {clean_name("s.app_name")} AS app_name, coalesce(s.time_ms, 0) AS app_start_ms
        FROM {filter_until_app_end(events)} e
        ASOF LEFT JOIN (FROM {events} WHERE kind = 'APP_START') s
        ON e.run_id = s.run_id AND e.seq >= s.seq)"""


def _application_records(events: str) -> str:
    return f"""(
        SELECT run_id, seq, spark_app_id, app_name, {from_ms("app_start_ms")} AS start_time,
            {from_ms("time_ms")} AS end_time,
            if(app_start_ms > 0, time_ms - app_start_ms, 0) AS duration_ms,
            total_jobs, total_stages, {render_each(TOTALS, "total_@")},
            coalesce(exit_code, 0) = 0 AS success_flag, end_time AS created_at
        FROM {_with_app_context(events)} JOIN {_run_totals(filter_until_app_end(events))} USING (run_id)
        WHERE kind = 'APP_END')"""


def _run_totals(captured_events: str) -> str:
    return f"""(
        SELECT run_id, count(*) FILTER (kind = 'JOB_START') AS total_jobs,
            count(*) FILTER (kind = 'STAGE_COMPLETED') AS total_stages,
            {render_each(TOTALS, sum_or_zero("@") + " AS total_@")}
        FROM {captured_events} GROUP BY ALL)"""


def _job_records(events: str) -> str:
    return f"""(
        WITH ordered AS (
            SELECT *, lag(struct_pack(kind, time_ms, stage_ids))
                OVER (PARTITION BY run_id, job_id ORDER BY seq) AS previous
            FROM {_with_app_context(events)} WHERE kind IN ('JOB_START', 'JOB_END')),
        paired AS (
            SELECT *, if(job_id NOTNULL AND previous.kind = 'JOB_START', previous, NULL) AS opening
            FROM ordered WHERE kind = 'JOB_END')
        SELECT run_id, seq, spark_app_id, job_id AS spark_job_id,
            {from_ms("coalesce(opening.time_ms, time_ms)")} AS start_time,
            {from_ms("time_ms")} AS end_time,
            coalesce(time_ms - opening.time_ms, 0) AS duration_ms,
            len(opening.stage_ids) AS num_stages, {_JOB_STATUS} AS status, end_time AS created_at
        FROM paired)"""


def _stage_records(events: str) -> str:
    return f"""(
        SELECT s.run_id, s.seq, spark_app_id, j.job_id AS spark_job_id, s.stage_id, stage_attempt,
            {clean_name("stage_name")} AS stage_name, num_tasks, {render_each(STAGE_METRICS, "@")},
            {from_ms("time_ms")} AS created_at
        FROM (FROM {_with_app_context(events)} WHERE kind = 'STAGE_COMPLETED') s
        ASOF LEFT JOIN (
            SELECT run_id, seq, job_id, unnest(stage_ids) AS stage_id
            FROM {events} WHERE kind = 'JOB_START') j
        ON s.run_id = j.run_id AND s.stage_id = j.stage_id AND s.seq > j.seq)"""


def _metric_line(record_type: RecordType) -> str:
    fields = ", ".join(
        f"'{name}', " + (to_ms(name) if data_type == "timestamp" else f'"{name}"')
        for name, data_type, _ in record_type.fields
        if name not in record_type.unlogged
    )
    return f"""'{record_type.tag}' AS tag,
        '[SPARK_METRICS][{record_type.tag}] ' || json_object({fields}) AS line"""


def _json_integer(value: str, data_type: str = "BIGINT") -> str:
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({value} AS {data_type}), NULL)"


def _json_string(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def _sum_accumulators(*names: str) -> str:
    last_value = "[e.Value FOR e IN entries IF e.Name = 'internal.metrics.@'][-1]"
    value = (
        f"coalesce(try_cast(regexp_extract({last_value}, '^-?[0-9]+$') AS BIGINT), 0)"
    )
    return f"if(kind = 'STAGE_COMPLETED', {render_each(names, value, ' + ')}, NULL)"


SCAN_LIFECYCLE_EVENTS = f"""
    WITH known AS (
        SELECT run_id, roll_no, line_no, doc, kind,
            if(kind = 'STAGE_COMPLETED', info, NULL) AS stage,
            {_json_integer("json_extract(doc, time_path)")} AS time_ms,
            from_json(stage -> 'Accumulables', '[{{"Name": "TEXT", "Value": "TEXT"}}]') AS entries
        FROM {EVENT_LOG_OBJECTS} JOIN (VALUES
            ('SparkListenerApplicationStart', 'APP_START', '/Timestamp'),
            ('SparkListenerApplicationEnd', 'APP_END', '/Timestamp'),
            ('SparkListenerJobStart', 'JOB_START', '/Submission Time'),
            ('SparkListenerJobEnd', 'JOB_END', '/Completion Time'),
            ('SparkListenerStageCompleted', 'STAGE_COMPLETED', '/Stage Info/Completion Time')
        ) kinds (event, kind, time_path) USING (event))
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY roll_no, line_no) AS seq,
        kind, time_ms,
        if(kind = 'APP_START', {_json_string("doc -> 'App ID'")}, NULL) AS app_id,
        if(kind = 'APP_START', {_json_string("doc -> 'App Name'")}, NULL) AS app_name,
        if(kind = 'APP_END', {_json_integer("doc -> 'ExitCode'", "INT")}, NULL) AS exit_code,
        if(kind LIKE 'JOB%', {_json_integer("doc -> 'Job ID'")}, NULL) AS job_id,
        if(kind = 'JOB_START', try_cast(doc -> 'Stage IDs' AS INT[]), NULL) AS stage_ids,
        if(kind = 'JOB_END', {_json_string("doc -> '/Job Result/Result'")}, NULL) AS job_result,
        {_json_integer("stage -> 'Stage ID'", "INT")} AS stage_id,
        {_json_integer("stage -> 'Stage Attempt ID'", "INT")} AS stage_attempt,
        {_json_string("stage -> 'Stage Name'")} AS stage_name,
        {_json_integer("stage -> 'Number of Tasks'", "INT")} AS num_tasks,
        {_sum_accumulators("executorRunTime")} AS executor_run_time,
        {_sum_accumulators("executorCpuTime")} AS executor_cpu_time,
        {_sum_accumulators("input.bytesRead")} AS input_bytes,
        {_sum_accumulators("input.recordsRead")} AS input_records,
        {_sum_accumulators("output.bytesWritten")} AS output_bytes,
        {_sum_accumulators("output.recordsWritten")} AS output_records,
        {_sum_accumulators("shuffle.read.localBytesRead", "shuffle.read.remoteBytesRead")}
            AS shuffle_read_bytes,
        {_sum_accumulators("shuffle.read.recordsRead")} AS shuffle_read_records,
        {_sum_accumulators("shuffle.write.bytesWritten")} AS shuffle_write_bytes,
        {_sum_accumulators("shuffle.write.recordsWritten")} AS shuffle_write_records,
        {_sum_accumulators("memoryBytesSpilled")} AS memory_spilled,
        {_sum_accumulators("diskBytesSpilled")} AS disk_spilled
    FROM known WHERE time_ms IS NOT NULL"""

GATE_AFTER_APP_END = f"SELECT * FROM {EVENTS_UNTIL_APP_END}"

EVENTS_AFTER_APP_END = f"""
    SELECT run_id, seq, kind, end_seq, time_ms - end_ms AS late_ms,
        coalesce(executor_run_time, 0) AS lost_run_time
    FROM {EVENTS} JOIN (
        SELECT run_id, seq AS end_seq, time_ms AS end_ms FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'APP_END'
    ) USING (run_id)
    WHERE seq > end_seq"""

STAMP_APP_CONTEXT = f"""
    SELECT run_id, seq, kind, time_ms, spark_app_id, app_name, app_start_ms
    FROM {_with_app_context(EVENTS)}"""

APP_START_RECORDS = f"""
    SELECT run_id, seq, {clean_name("app_id")} AS app_id, {clean_name("app_name")} AS app_name,
        time_ms AS "time"
    FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'APP_START'"""

APPLICATION_RECORDS = f"SELECT * EXCLUDE (seq) FROM {_application_records(EVENTS)}"
JOB_RECORDS = f"SELECT * FROM {_job_records(EVENTS)}"
STAGE_RECORDS = f"SELECT * FROM {_stage_records(EVENTS)}"

APPLICATION_SPANS = f"""
    SELECT run_id, spark_app_id, start_time, end_time, duration_ms FROM {_application_records(EVENTS)}"""

APPLICATION_COUNTS = (
    f"SELECT run_id, total_jobs, total_stages FROM {_run_totals(EVENTS_UNTIL_APP_END)}"
)
APPLICATION_TOTALS = f"SELECT * EXCLUDE (total_jobs, total_stages) FROM {_run_totals(EVENTS_UNTIL_APP_END)}"

STAGE_JOB_ATTRIBUTION = f"""
    SELECT run_id, seq, spark_app_id, spark_job_id, stage_id, stage_attempt
    FROM {_stage_records(EVENTS)}"""

CAPTURED_RECORDS = {
    APP_START_RECORD: f"({APP_START_RECORDS})",
    APPLICATION: _application_records(EVENTS),
    JOB: _job_records(EVENTS),
    STAGE: _stage_records(EVENTS),
}

METRIC_LOG = union(
    LOGGED_RECORDS,
    lambda record_type: f"SELECT run_id, seq, {_metric_line(record_type)} FROM {CAPTURED_RECORDS[record_type]}",
)

STORED_METRIC_LINES = union(
    ENTITIES, lambda entity: f"SELECT {_metric_line(entity)} FROM {entity.table}"
)

CAPTURED_TABLE_COUNTS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, count(*) AS row_count
        FROM {deduplicate_by_key(entity, CAPTURED_RECORDS[entity])}""",
)

CAPTURED_KEYS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, spark_app_id
        FROM {deduplicate_by_key(entity, CAPTURED_RECORDS[entity])}""",
)

LIFECYCLE_TRACE = f"""
    SELECT run_id, seq, CASE kind
        WHEN 'APP_START' THEN 'Application started: ' || coalesce(app_name, 'null')
            || ' (' || coalesce(app_id, 'unknown') || ')'
        WHEN 'APP_END' THEN 'Application ended at ' || time_ms
        WHEN 'JOB_START' THEN 'Job ' || coalesce(job_id::TEXT, 'null') || ' started'
        WHEN 'JOB_END' THEN 'Job ' || coalesce(job_id::TEXT, 'null') || ' ended: ' || {_JOB_STATUS}
        WHEN 'STAGE_COMPLETED' THEN 'Stage ' || coalesce(stage_id::TEXT, 'null')
            || ' completed: ' || coalesce(stage_name, 'null')
    END AS message
    FROM {EVENTS} WHERE message IS NOT NULL"""

BACKFILLED_APPLICATIONS = f"""
    WITH events AS MATERIALIZED ({SCAN_LIFECYCLE_EVENTS}),
    jobs AS (
        SELECT spark_app_id, count(*) AS job_rows,
            count(*) FILTER (status = 'FAILED') AS failed_jobs
        FROM {deduplicate_by_key(JOB, _job_records("events"))} GROUP BY ALL),
    stages AS (
        SELECT spark_app_id, count(*) AS stage_rows,
            {render_each(["executor_run_time", "shuffle_read_bytes"], sum_or_zero("@") + " AS @")}
        FROM {deduplicate_by_key(STAGE, _stage_records("events"))} GROUP BY ALL)
    SELECT spark_app_id, app_name, duration_ms, success_flag,
        {render_each(["job_rows", "failed_jobs", "stage_rows"], "coalesce(@, 0) AS @")},
        {render_each(["executor_run_time", "shuffle_read_bytes"], "coalesce(@, 0) AS @")}
    FROM {deduplicate_by_key(APPLICATION, _application_records("events"))}
    FULL JOIN jobs USING (spark_app_id) FULL JOIN stages USING (spark_app_id)"""
