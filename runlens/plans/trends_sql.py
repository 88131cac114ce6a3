"""DuckDB reference queries for the trend plans."""

from __future__ import annotations

from runlens.plans.common_sql import (
    APP_NAMES,
    APPLICATIONS,
    STAGES,
    sum_or_zero,
    utc_date,
)

FAILURE_STREAKS = f"""
    WITH runs AS (
        SELECT *, row_number() OVER history AS place, lead(end_time) OVER history AS next_end,
            place - row_number() OVER (
                PARTITION BY app_name, success_flag ORDER BY end_time, spark_app_id) AS stretch
        FROM {APPLICATIONS} WHERE app_name NOTNULL AND end_time NOTNULL AND success_flag NOTNULL
        WINDOW history AS (PARTITION BY app_name ORDER BY end_time, spark_app_id))
    SELECT app_name, arg_min(spark_app_id, place) AS first_app_id, count(*) AS failed_runs,
        min(end_time) AS first_failed_at, max(end_time) AS last_failed_at,
        last(next_end ORDER BY place) AS recovered_at
    FROM runs WHERE NOT success_flag GROUP BY app_name, stretch"""

DURATION_REGRESSIONS = f"""
    SELECT *, duration_ms / baseline_ms AS slowdown, slowdown > 2 AS regressed
    FROM (
        SELECT spark_app_id, app_name, duration_ms, (count(*) OVER earlier)::INT AS baseline_runs,
            median(duration_ms::DOUBLE) OVER earlier AS baseline_ms
        FROM {APPLICATIONS}
        WHERE success_flag AND duration_ms > 0 AND app_name NOTNULL AND end_time NOTNULL
        WINDOW earlier AS (
            PARTITION BY app_name ORDER BY end_time, spark_app_id
            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
    WHERE baseline_runs > 0"""

LATEST_RUNS_COMPARED = f"""
    WITH pairs AS (
        SELECT app_name, lag(spark_app_id) OVER history AS previous_app_id,
            spark_app_id AS latest_app_id
        FROM {APPLICATIONS} WHERE app_name NOTNULL AND end_time NOTNULL
        WINDOW history AS (PARTITION BY app_name ORDER BY end_time, spark_app_id)
        QUALIFY lead(spark_app_id) OVER history IS NULL AND previous_app_id IS NOT NULL)
    SELECT app_name, stage_name, previous_app_id, latest_app_id,
        (sum(run_time) FILTER (spark_app_id = previous_app_id))::BIGINT AS previous_run_time,
        (sum(run_time) FILTER (spark_app_id = latest_app_id))::BIGINT AS latest_run_time,
        coalesce(latest_run_time, 0) - coalesce(previous_run_time, 0) AS change_ms
    FROM (SELECT *, unnest([previous_app_id, latest_app_id]) AS spark_app_id FROM pairs)
    JOIN (SELECT *, coalesce(executor_run_time, 0) AS run_time FROM {STAGES}) USING (spark_app_id)
    GROUP BY app_name, stage_name, previous_app_id, latest_app_id"""

STAGE_RUN_TIME_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(executor_run_time::DOUBLE) OVER named AS median_ms,
            ln(1 + executor_run_time) - median(ln(1 + executor_run_time)) OVER named AS excess
        FROM {STAGES} WHERE stage_name IS NOT NULL AND executor_run_time >= 0
        WINDOW named AS (PARTITION BY stage_name))
    SELECT spark_app_id, stage_id, stage_attempt, stage_name, executor_run_time, median_ms,
        excess / nullif(1.4826 * median(abs(excess)) OVER (PARTITION BY stage_name), 0) AS score
    FROM centred QUALIFY score > 3.5"""

STAGE_WEEK_OVER_WEEK = f"""
    WITH weekly AS (
        SELECT stage_name, date_trunc('week', {utc_date("created_at")})::DATE AS week_start,
            count(*) AS execution_count, avg(executor_run_time) AS avg_run_time,
            {sum_or_zero("input_bytes")} AS input_bytes
        FROM spark_stage_metrics
        WHERE stage_name NOTNULL AND created_at NOTNULL AND executor_run_time NOTNULL GROUP BY ALL)
    SELECT w.*, p.avg_run_time AS previous_avg_run_time,
        if(p.avg_run_time > 0, w.avg_run_time / p.avg_run_time, NULL) AS run_time_ratio
    FROM weekly w
    LEFT JOIN weekly p ON w.stage_name = p.stage_name AND w.week_start = p.week_start + 7"""

STAGE_SCALING_FIT = """
    WITH sized AS MATERIALIZED (
        SELECT stage_name, executor_run_time AS run_time,
            coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS volume
        FROM spark_stage_metrics WHERE stage_name IS NOT NULL AND volume > 0 AND run_time > 0)
    SELECT stage_name, count(*) AS observations,
        if(min(run_time) = max(run_time), 0, regr_slope(ln(run_time), ln(volume))) AS exponent,
        regr_intercept(ln(run_time), ln(volume)) AS intercept,
        if(min(run_time) = max(run_time), NULL, corr(ln(run_time), ln(volume)) ** 2) AS r_squared
    FROM sized GROUP BY stage_name HAVING count(DISTINCT volume) >= 3"""

WORKLOAD_FAMILIES = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY app_name) AS stage_names
        FROM (
            SELECT DISTINCT app_name, stage_name
            FROM spark_stage_metrics JOIN {APP_NAMES} USING (spark_app_id)
            WHERE app_name IS NOT NULL AND stage_name IS NOT NULL)),
    links AS MATERIALIZED (
        SELECT a.app_name, b.app_name AS other
        FROM members a JOIN members b USING (stage_name) GROUP BY ALL
        HAVING 2 * count(*) >= max(a.stage_names + b.stage_names) - count(*)),
    reached (origin, app_name) AS (
        FROM links UNION SELECT origin, other FROM reached JOIN links USING (app_name))
    SELECT app_name, stage_names, min(origin) AS family, count(*) AS family_size
    FROM reached JOIN (SELECT DISTINCT app_name, stage_names FROM members) USING (app_name)
    GROUP BY ALL"""
