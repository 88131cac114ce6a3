"""DuckDB SQL for the final state of the streaming tables. Streamed records match batch capture."""

from __future__ import annotations

from runlens.model import ENTITIES, JOB, STAGE
from runlens.plans.capture_sql import CAPTURED_KEYS
from runlens.plans.common_sql import (
    EVENTS,
    EVENTS_UNTIL_APP_END,
    render_each,
    from_ms,
    landed,
    logged,
    strip_line_breaks,
    to_ms,
    sum_or_zero,
    filter_valid,
)
from runlens.plans.recent_sql import STAGE_AGGREGATES

ROWS_PER_APPLICATION = f"""
    SELECT spark_app_id,
        {render_each((entity.name for entity in ENTITIES), "count(*) FILTER (entity = '@') AS @_rows")}
    FROM ({CAPTURED_KEYS}) GROUP BY ALL"""

RUN_PROGRESS = f"""
    SELECT run_id, bool_or(kind = 'APP_END') AS ended, max(seq) AS last_seq,
        arg_max(time_ms, seq) AS last_event_ms,
        count(*) FILTER (kind = 'JOB_START') AS jobs_started,
        count(*) FILTER (kind = 'JOB_END') AS jobs_ended,
        count(*) FILTER (kind = 'JOB_END' AND job_result IS DISTINCT FROM 'JobSucceeded')
            AS jobs_failed,
        count(*) FILTER (kind = 'STAGE_COMPLETED') AS stages_completed,
        {sum_or_zero("executor_run_time")} AS run_time, {sum_or_zero("memory_spilled")} AS memory_spilled
    FROM {EVENTS_UNTIL_APP_END} GROUP BY ALL"""

SLOW_STAGE_ALERTS = f"""
    WITH baselines AS (
        SELECT {strip_line_breaks("stage_name")} AS name, median(executor_run_time::DOUBLE) AS baseline_ms
        FROM spark_stage_metrics WHERE executor_run_time > 0 GROUP BY ALL)
    SELECT run_id, seq, stage_id, name AS stage_name, executor_run_time, baseline_ms,
        executor_run_time / baseline_ms AS slowdown
    FROM {EVENTS_UNTIL_APP_END} JOIN baselines ON name = {strip_line_breaks("stage_name")}
    WHERE kind = 'STAGE_COMPLETED' AND executor_run_time > 3 * baseline_ms"""

ACTIVITY_SESSIONS = f"""
    WITH pauses AS (
        SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY run_id ORDER BY time_ms) AS pause_ms
        FROM {EVENTS}),
    numbered AS (
        SELECT *, count(if(pause_ms > 600000, 1, NULL)) OVER (PARTITION BY run_id ORDER BY time_ms)
            AS burst
        FROM pauses)
    SELECT run_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS events,
        count(*) FILTER (kind = 'JOB_START') AS jobs_started,
        {sum_or_zero("executor_run_time")} AS run_time
    FROM numbered GROUP BY run_id, burst"""

HOURLY_JOB_STATUS = f"""
    SELECT {from_ms("hour_no * 3600000")} AS hour_start, status, count(*) AS job_count,
        avg(duration_ms) AS avg_duration_ms
    FROM (
        SELECT DISTINCT {render_each(JOB.columns, "@")},
            floor({to_ms("created_at")} / 3600000)::BIGINT AS hour_no
        FROM {filter_valid(logged(JOB))} WHERE created_at IS NOT NULL)
    GROUP BY ALL"""

MOVING_STAGE_PERFORMANCE = f"""
    SELECT {from_ms("quarter_no * 900000")} AS window_start, stage_name, {STAGE_AGGREGATES}
    FROM (
        SELECT *, floor({to_ms("created_at")} / 900000)::BIGINT - unnest(range(4)) AS quarter_no
        FROM {filter_valid(landed(STAGE))} WHERE created_at IS NOT NULL)
    GROUP BY ALL"""
