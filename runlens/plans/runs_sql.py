"""DuckDB SQL equivalents of the run-structure plans."""

from __future__ import annotations

from runlens.model import TOTALS
from runlens.plans.common_sql import (
    EVENT_LOG_OBJECTS,
    EVENTS_UNTIL_APP_END,
    render_each,
    sum_or_zero,
)

_STAGE_COMPLETIONS = f"""(
    SELECT run_id, roll_no, line_no, try_cast(info -> 'Stage ID' AS INT) AS stage_id,
        try_cast(info -> 'Parent IDs' AS INT[]) AS parents, info ->> 'Failure Reason' AS failure,
        try_cast(info -> 'Completion Time' AS BIGINT) AS completed_ms,
        greatest(completed_ms - try_cast(info -> 'Submission Time' AS BIGINT), 0) AS wall_ms
    FROM {EVENT_LOG_OBJECTS} WHERE event = 'SparkListenerStageCompleted')"""

UNFINISHED_JOBS = f"""
    SELECT run_id, job_id, seq AS start_seq, time_ms AS start_ms, len(stage_ids) AS num_stages,
        last_ms - time_ms AS open_ms, run_ended
    FROM {EVENTS_UNTIL_APP_END} JOIN (
        SELECT run_id, arg_max(time_ms, seq) AS last_ms, bool_or(kind = 'APP_END') AS run_ended
        FROM {EVENTS_UNTIL_APP_END} GROUP BY ALL) USING (run_id)
    WHERE kind IN ('JOB_START', 'JOB_END') AND job_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY run_id, job_id) AND kind = 'JOB_START'"""

SKIPPED_STAGES = f"""
    WITH listed AS (
        SELECT DISTINCT run_id, seq, job_id, unnest(list_append(stage_ids, NULL)) AS stage_id
        FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'JOB_START'),
    completed AS (
        SELECT run_id, stage_id, min(seq) AS first_seq
        FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'STAGE_COMPLETED' GROUP BY ALL)
    SELECT run_id, seq, job_id, count(stage_id) AS listed_stages,
        count(stage_id) FILTER (first_seq < seq) AS reused_stages,
        count(stage_id) FILTER (first_seq > seq) AS executed_stages,
        count(stage_id) FILTER (first_seq IS NULL) AS never_run_stages
    FROM listed LEFT JOIN completed USING (run_id, stage_id) GROUP BY ALL"""

RUNNING_APPLICATION_TOTALS = f"""
    SELECT run_id, seq, time_ms, count(if(kind = 'JOB_START', 1, NULL)) OVER so_far AS total_jobs,
        count(if(kind = 'STAGE_COMPLETED', 1, NULL)) OVER so_far AS total_stages,
        {render_each(TOTALS, "(sum(@) OVER so_far)::BIGINT AS total_@")}
    FROM {EVENTS_UNTIL_APP_END}
    WINDOW so_far AS (PARTITION BY run_id ORDER BY seq) QUALIFY kind = 'STAGE_COMPLETED'"""

SHARED_STAGE_JOB_GROUPS = f"""
    WITH RECURSIVE listed AS MATERIALIZED (
        SELECT DISTINCT run_id, job_id, unnest(list_append(stage_ids, NULL)) AS stage_id
        FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'JOB_START' AND job_id IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT run_id, a.job_id, b.job_id AS other
        FROM listed a JOIN listed b USING (run_id, stage_id)),
    reached (run_id, origin, job_id) AS (
        SELECT run_id, job_id, job_id
        FROM listed ANTI JOIN (FROM links WHERE other < job_id) USING (run_id, job_id)
        UNION SELECT run_id, origin, other FROM reached JOIN links USING (run_id, job_id)),
    members AS (SELECT run_id, job_id, min(origin) AS group_id FROM reached GROUP BY ALL),
    figures AS (
        SELECT run_id, group_id, count(DISTINCT stage_id) AS group_stages,
            {sum_or_zero("executor_run_time")} AS group_run_time
        FROM (SELECT DISTINCT run_id, group_id, stage_id FROM members NATURAL JOIN listed)
        LEFT JOIN (FROM {EVENTS_UNTIL_APP_END} WHERE kind = 'STAGE_COMPLETED') USING (run_id, stage_id)
        GROUP BY ALL)
    SELECT run_id, job_id, group_id, count(*) OVER (PARTITION BY run_id, group_id) AS group_jobs,
        group_stages, group_run_time
    FROM members JOIN figures USING (run_id, group_id)"""

STAGE_FAILURE_REASONS = f"""
    SELECT regexp_replace(split_part(failure, chr(10), 1), '[0-9]+', '#', 'g') AS reason,
        count(*) AS failed_attempts, count(DISTINCT run_id) AS runs, {sum_or_zero("wall_ms")} AS lost_ms,
        max(completed_ms) AS last_seen_ms
    FROM {_STAGE_COMPLETIONS} WHERE failure IS NOT NULL GROUP BY ALL"""
