"""DuckDB SQL equivalents of the recent-activity plans, using the default lookback window."""

from __future__ import annotations

from runlens.model import APPLICATION, ENTITIES, JOB
from runlens.plans.capture_sql import STAGE_RECORDS
from runlens.plans.common_sql import render_each, union

_IS_RECENT = "created_at > TIMESTAMPTZ '2024-01-30 23:00:00+00'"

STAGE_AGGREGATES = """
    count(*) AS execution_count, avg(executor_run_time) AS avg_run_time,
    sum(shuffle_read_bytes)::BIGINT AS total_shuffle_read,
    sum(memory_spilled)::BIGINT AS total_memory_spilled"""

LATEST_APPLICATIONS = f"""
    SELECT * FROM spark_application_metrics
    ORDER BY created_at DESC NULLS LAST, {render_each(APPLICATION.columns, "@ NULLS LAST")} LIMIT 10"""

LATEST_JOBS = f"""
    SELECT * FROM spark_job_metrics
    ORDER BY created_at DESC NULLS LAST, {render_each(JOB.columns, "@ NULLS LAST")} LIMIT 10"""

LATEST_STAGES = """
    SELECT spark_app_id, stage_id, stage_name, num_tasks, executor_run_time, shuffle_read_bytes,
        shuffle_write_bytes, created_at
    FROM spark_stage_metrics
    ORDER BY created_at DESC, spark_app_id, stage_id, stage_attempt, stage_name, num_tasks,
        executor_run_time, shuffle_read_bytes, shuffle_write_bytes
    LIMIT 20"""

TABLE_COUNTS = union(
    ENTITIES,
    lambda entity: f"SELECT '{entity.name}' AS entity, count(*) AS row_count FROM {entity.table}",
)

RECENT_STAGES = f"SELECT * FROM spark_stage_metrics WHERE {_IS_RECENT}"

APPLICATION_SUMMARY = f"""
    SELECT spark_app_id, app_name, duration_ms / 1000 AS duration_sec, total_jobs, total_stages,
        total_input_bytes / 1048576 AS input_mb,
        total_shuffle_read_bytes / 1048576 AS shuffle_read_mb, created_at
    FROM spark_application_metrics WHERE {_IS_RECENT}"""

JOB_STATUS_DISTRIBUTION = f"""
    SELECT status, count(*) AS job_count, avg(duration_ms) AS avg_duration_ms
    FROM spark_job_metrics WHERE {_IS_RECENT} GROUP BY ALL"""

STAGE_PERFORMANCE = f"""
    SELECT stage_name, {STAGE_AGGREGATES} FROM spark_stage_metrics WHERE {_IS_RECENT}
    GROUP BY ALL ORDER BY avg_run_time DESC, stage_name"""

STAGE_PERFORMANCE_FROM_EVENTS = f"""
    SELECT stage_name, {STAGE_AGGREGATES} FROM ({STAGE_RECORDS}) WHERE {_IS_RECENT}
    GROUP BY ALL ORDER BY avg_run_time DESC, stage_name"""
