"""DuckDB reference queries for the table maintenance plans."""

from __future__ import annotations

from runlens.model import (
    APPLICATION,
    ENTITIES,
    JOB,
    STAGE,
    APP_START_RECORD,
    TOTALS,
    Entity,
)
from runlens.plans.capture_sql import CAPTURED_RECORDS
from runlens.plans.common_sql import (
    APPLICATIONS,
    JOBS,
    STAGES,
    clean_name,
    render_each,
    deduplicate_by_key,
    new_records,
    landed,
    logged,
    to_ms,
    sum_or_zero,
    union,
    utc_date,
    filter_valid,
)

COMPACTED_STAGES = "SELECT * FROM spark_stage_metrics"

_DUPLICATES = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, {render_each(entity.key, "@")}, copies, versions,
            created_at AS kept_created_at, {entity.elapsed_column} AS kept_ms
        FROM {deduplicate_by_key(entity)} JOIN (
            SELECT {render_each(entity.key, "@")}, count(*) AS copies, count(DISTINCT t) AS versions
            FROM {entity.table} t GROUP BY ALL HAVING copies > 1
        ) USING ({render_each(entity.key, "@")})""",
)

DUPLICATE_KEYS = f"""
    SELECT entity, spark_app_id, spark_job_id, stage_id, stage_attempt, copies, versions,
        kept_created_at, kept_ms
    FROM ({_DUPLICATES})"""

DAILY_STAGE_USAGE = f"""
    SELECT {utc_date("created_at")} AS usage_date, stage_name, count(*) AS execution_count,
        count(*) FILTER (is_new) AS new_rows, {sum_or_zero("executor_run_time")} AS run_time,
        {render_each(["shuffle_read_bytes", "memory_spilled"], sum_or_zero("@") + " AS @")}
    FROM (
        SELECT *, false AS is_new FROM spark_stage_metrics
        UNION ALL SELECT *, true FROM {new_records(STAGE, landed(STAGE))})
    GROUP BY ALL"""

SANITIZED_NAMES = f"""
    SELECT entity, {clean_name("id")} AS spark_app_id, stage_id, stage_attempt,
        {clean_name("title")} AS name,
        id IS DISTINCT FROM spark_app_id OR title IS DISTINCT FROM name AS changed
    FROM (
        SELECT 'stage', spark_app_id, stage_id, stage_attempt, stage_name FROM spark_stage_metrics
        UNION ALL
        SELECT 'application', spark_app_id, NULL, NULL, app_name FROM spark_application_metrics
    ) named (entity, id, stage_id, stage_attempt, title)"""

RECONCILED_TOTALS = f"""
    WITH jobs AS (SELECT spark_app_id, count(*) AS jobs FROM {JOBS} GROUP BY ALL),
    stages AS (
        SELECT spark_app_id, count(*) AS stages, {render_each(TOTALS, sum_or_zero("@") + " AS @")}
        FROM {STAGES} GROUP BY ALL)
    SELECT spark_app_id, coalesce(jobs, 0) AS job_rows, coalesce(stages, 0) AS stage_rows,
        total_jobs - job_rows AS missing_jobs, total_stages - stage_rows AS missing_stages,
        total_executor_run_time - coalesce(executor_run_time, 0) AS run_time_gap,
        {render_each(TOTALS, "(total_@ IS DISTINCT FROM coalesce(@, 0))::INT", " + ")}
            AS mismatched_totals,
        (mismatched_totals = 0 AND missing_stages = 0 AND missing_jobs >= 0) IS TRUE AS consistent
    FROM {APPLICATIONS} LEFT JOIN jobs USING (spark_app_id) LEFT JOIN stages USING (spark_app_id)"""

ORPHAN_RECORDS = """
    WITH orphans AS (
        SELECT spark_app_id, created_at, 'job' AS entity, 'application' AS lacking
        FROM spark_job_metrics ANTI JOIN spark_application_metrics USING (spark_app_id)
        UNION ALL
        SELECT spark_app_id, created_at, 'stage', 'application'
        FROM spark_stage_metrics ANTI JOIN spark_application_metrics USING (spark_app_id)
        UNION ALL
        SELECT spark_app_id, created_at, 'stage', 'job'
        FROM spark_stage_metrics ANTI JOIN spark_job_metrics USING (spark_app_id, spark_job_id)
        WHERE spark_job_id IS NOT NULL)
    SELECT spark_app_id, count(*) FILTER (entity = 'job') AS jobs_without_application,
        count(*) FILTER (entity = 'stage' AND lacking <> 'job') AS stages_without_application,
        count(*) FILTER (lacking = 'job') AS stages_without_job, max(created_at) AS last_created_at
    FROM orphans WHERE spark_app_id IS NOT NULL GROUP BY ALL"""

MERGE_CONFLICTS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, file_name, line_no, spark_app_id,
            concat_ws(',', {render_each(entity.columns, "if(r.@ IS DISTINCT FROM f.@, '@', NULL)")})
                AS changed_columns
        FROM {filter_valid(landed(entity))} r
        JOIN {deduplicate_by_key(entity)} f USING ({render_each(entity.key, "@")})
        WHERE NOT EXISTS (
            FROM {entity.table} t
            WHERE {render_each(entity.columns, "t.@ IS NOT DISTINCT FROM r.@", " AND ")})""",
)

CAPTURE_COLLISIONS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, spark_app_id, count(*) AS repeated_keys,
            count(*) FILTER (runs > 1) AS keys_of_several_runs,
            {sum_or_zero("records - 1")} AS lost_records
        FROM (
            SELECT {render_each(entity.key, "@")}, count(*) AS records, count(DISTINCT run_id) AS runs
            FROM {CAPTURED_RECORDS[entity]} WHERE {render_each(entity.key, "@ IS NOT NULL", " AND ")}
            GROUP BY ALL HAVING records > 1)
        GROUP BY ALL""",
)


def _rule_counts(entity: Entity) -> str:
    integer_columns = [
        name for name, data_type, _ in entity.fields if data_type.endswith("int")
    ]
    rules = {
        "null_key": render_each(entity.key, "@ IS NULL", " OR "),
        "null_created_at": "created_at IS NULL",
        "negative_value": render_each(integer_columns, "@ < 0", " OR "),
    }
    if entity is not STAGE:
        rules["unknown_start"] = "coalesce(epoch_us(start_time), 0) <= 0"
        rules[
            "duration_mismatch"
        ] = """epoch_us(start_time) > 0 AND
            abs(duration_ms::HUGEINT * 1000 - epoch_us(end_time) + epoch_us(start_time)) >= 1000"""
    if entity is JOB:
        rules["unknown_status"] = "coalesce(status, '') NOT IN ('SUCCEEDED', 'FAILED')"
    return union(
        rules,
        lambda rule: f"""
            SELECT '{entity.name}' AS entity, '{rule}' AS rule, count(*) AS checked_rows,
                count(*) FILTER ({rules[rule]}) AS failing_rows
            FROM {entity.table}""",
    )


QUALITY_CHECKS = union(ENTITIES, _rule_counts)

MISSING_JOB_IDS = """
    SELECT spark_app_id,
        lag(spark_job_id, 1, -1) OVER (PARTITION BY spark_app_id ORDER BY spark_job_id) + 1
            AS first_missing,
        spark_job_id - 1 AS last_missing, spark_job_id - first_missing AS missing_count
    FROM spark_job_metrics WHERE spark_app_id IS NOT NULL AND spark_job_id >= 0
    QUALIFY missing_count > 0"""

INFERRED_STAGE_JOBS = f"""
    SELECT s.spark_app_id, stage_id, stage_attempt,
        first(j.spark_job_id ORDER BY start_time DESC, j.spark_job_id DESC) AS spark_job_id,
        count(j.spark_job_id) AS candidate_jobs
    FROM (FROM {STAGES} WHERE spark_job_id IS NULL) s
    LEFT JOIN (FROM {JOBS} WHERE epoch_us(start_time) > 0) j
    ON s.spark_app_id = j.spark_app_id AND s.created_at BETWEEN start_time AND j.created_at
    GROUP BY ALL"""

_LAGS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, {utc_date("landed_at")} AS landed_date,
            {to_ms("landed_at")} - {to_ms("created_at")} AS lag_ms
        FROM {filter_valid(landed(entity))} WHERE created_at IS NOT NULL""",
)

LANDING_LAG = f"""
    SELECT entity, landed_date, count(*) AS records, count(*) FILTER (lag_ms < 0) AS early_records,
        list_sort(list(lag_ms))[(count(*) * 50 + 99) // 100] AS median_lag_ms,
        list_sort(list(lag_ms))[(count(*) * 95 + 99) // 100] AS p95_lag_ms,
        max(lag_ms) AS max_lag_ms
    FROM ({_LAGS}) GROUP BY entity, landed_date"""

UNFINISHED_LOGGED_APPLICATIONS = f"""
    WITH starts AS (
        FROM {filter_valid(logged(APP_START_RECORD))}
        WHERE app_id NOT IN (SELECT spark_app_id FROM {filter_valid(logged(APPLICATION))})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY app_id ORDER BY "time" NULLS LAST, app_name NULLS LAST)),
    jobs AS (
        SELECT spark_app_id AS app_id, count(DISTINCT spark_job_id) AS jobs,
            max(created_at) AS last_job_at
        FROM {filter_valid(logged(JOB))} GROUP BY ALL),
    stages AS (
        SELECT spark_app_id AS app_id, count(DISTINCT (stage_id, stage_attempt)) AS stages,
            max(created_at) AS last_stage_at
        FROM {filter_valid(logged(STAGE))} GROUP BY ALL)
    SELECT app_id, app_name, "time" AS start_ms, coalesce(jobs, 0) AS ended_jobs,
        coalesce(stages, 0) AS completed_stages,
        greatest(last_job_at, last_stage_at) AS last_record_at
    FROM starts LEFT JOIN jobs USING (app_id) LEFT JOIN stages USING (app_id)"""

_DATED_ROWS = union(
    ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity, spark_app_id, created_at, {entity.elapsed_column} AS ms
        FROM {entity.table}""",
)

LIVE_AND_ARCHIVED_ROWS = f"""
    WITH judged AS (
        SELECT *, coalesce(
            if(spark_app_id IS NULL, created_at, max(created_at) OVER (PARTITION BY spark_app_id))
                <= TIMESTAMPTZ '2024-01-17 00:00:00+00', false) AS expired
        FROM ({_DATED_ROWS}))
    SELECT entity, {utc_date("created_at")} AS created_date,
        count(*) FILTER (NOT expired) AS live_rows, count(*) FILTER (expired) AS archived_rows,
        {sum_or_zero("if(expired, 0, ms)")} AS live_ms, {sum_or_zero("if(expired, ms, 0)")} AS archived_ms
    FROM judged GROUP BY ALL"""
