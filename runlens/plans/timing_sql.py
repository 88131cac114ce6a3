"""DuckDB reference queries for the timing plans."""

from __future__ import annotations

from runlens.plans.common_sql import (
    APPLICATIONS,
    JOBS,
    render_each,
    from_ms,
    to_ms,
    sum_or_zero,
    utc_date,
)

_PERCENTILE = "list_sort(list(duration_ms))[(count(*) * @ + 99) // 100] AS p@_ms"


def _filter_valid_intervals(relation: str) -> str:
    return f"""(
        SELECT *, {to_ms("start_time")} AS start_ms, {to_ms("end_time")} AS end_ms
        FROM {relation} WHERE start_ms > 0 AND end_ms > start_ms)"""


JOB_CONCURRENCY_PEAKS = f"""
    WITH jobs AS (FROM {JOBS} WHERE epoch_us(start_time) > 0 AND end_time > start_time),
    at_starts AS (
        SELECT a.spark_app_id, a.spark_job_id, a.start_time, count(*) AS running
        FROM jobs a JOIN jobs b ON a.spark_app_id = b.spark_app_id
            AND b.start_time <= a.start_time AND a.start_time < b.end_time
        GROUP BY ALL)
    SELECT spark_app_id, count(*) AS jobs, max(running) AS peak_jobs,
        first(start_time ORDER BY running DESC, start_time) AS peak_at
    FROM at_starts GROUP BY ALL"""

IDLE_TIME = f"""
    WITH applications AS {_filter_valid_intervals(APPLICATIONS)},
    busy AS MATERIALIZED (
        SELECT spark_app_id, greatest(j.start_ms, a.start_ms) AS since,
            least(j.end_ms, a.end_ms) AS until
        FROM {_filter_valid_intervals(JOBS)} j JOIN applications a USING (spark_app_id) WHERE since < until),
    lulls AS (
        FROM (
            SELECT spark_app_id, until AS lull FROM busy
            UNION SELECT spark_app_id, start_ms FROM applications) l
        ANTI JOIN busy b ON l.spark_app_id = b.spark_app_id AND since <= lull AND lull < until),
    gaps AS (
        SELECT l.spark_app_id, since - lull AS gap_ms
        FROM lulls l ASOF JOIN (
            SELECT spark_app_id, since FROM busy
            UNION SELECT spark_app_id, end_ms FROM applications) w
        ON l.spark_app_id = w.spark_app_id AND lull <= since)
    SELECT spark_app_id, max(end_ms - start_ms) AS span_ms, span_ms - {sum_or_zero("gap_ms")} AS busy_ms,
        {sum_or_zero("gap_ms")} AS idle_ms, max(gap_ms) AS longest_idle_ms
    FROM applications JOIN gaps USING (spark_app_id) GROUP BY spark_app_id"""

HOURLY_FLEET_LOAD = f"""
    WITH hours AS (
        SELECT *, unnest(range(start_ms // 3600000 * 3600000, end_ms, 3600000)) AS hour_ms
        FROM {_filter_valid_intervals(APPLICATIONS)})
    SELECT {from_ms("hour_ms")} AS hour_start, count(*) AS applications,
        {sum_or_zero("shared_ms")} AS application_ms,
        sum(coalesce(total_executor_run_time, 0) / (end_ms - start_ms) * shared_ms) / 3600000
            AS busy_cores
    FROM (
        SELECT *, least(end_ms, hour_ms + 3600000) - greatest(start_ms, hour_ms) AS shared_ms
        FROM hours)
    GROUP BY ALL"""

JOB_DURATION_PERCENTILES = f"""
    SELECT {utc_date("created_at")} AS job_date, status, count(*) AS job_count,
        {render_each(["50", "95", "99"], _PERCENTILE)}, max(duration_ms) AS max_ms
    FROM spark_job_metrics WHERE created_at IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY job_date, status"""
