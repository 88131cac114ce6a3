"""DuckDB SQL equivalents of the cost plans."""

from __future__ import annotations

from runlens.model import TOTALS
from runlens.plans.common_sql import (
    APP_NAMES,
    APPLICATIONS,
    JOBS,
    STAGES,
    render_each,
    sum_or_zero,
    utc_date,
)

JOB_RESOURCE_ROLLUP = f"""
    SELECT spark_app_id, spark_job_id, status, duration_ms, count(DISTINCT stage_id) AS stages,
        count(stage_id) AS stage_attempts, {render_each(TOTALS, sum_or_zero("@") + " AS total_@")}
    FROM {JOBS} LEFT JOIN {STAGES} USING (spark_app_id, spark_job_id) GROUP BY ALL"""

FAILED_JOB_COST = f"""
    SELECT app_name, count(*) AS jobs, count(*) FILTER (status = 'FAILED') AS failed_jobs,
        failed_jobs / jobs AS failure_rate, {sum_or_zero("total_executor_run_time")} AS run_time,
        {sum_or_zero("if(status = 'FAILED', total_executor_run_time, 0)")} AS failed_run_time
    FROM ({JOB_RESOURCE_ROLLUP}) LEFT JOIN {APP_NAMES} USING (spark_app_id) GROUP BY app_name"""

USAGE_ROLLUP = f"""
    SELECT CASE grouping(usage_date, app_name) WHEN 0 THEN 'name' WHEN 1 THEN 'day' ELSE 'all' END
            AS level,
        usage_date, app_name, count(*) AS applications,
        count(*) FILTER (NOT success_flag) AS failed_applications,
        coalesce(sum(total_executor_run_time), 0) / 3.6e6 AS executor_hours,
        coalesce(sum(total_executor_cpu_time), 0) / 3.6e12 AS cpu_hours,
        {render_each(["input_bytes", "output_bytes", "shuffle_write_bytes"], sum_or_zero("total_@") + " AS @")}
    FROM (SELECT *, {utc_date("end_time")} AS usage_date FROM {APPLICATIONS})
    GROUP BY ROLLUP (usage_date, app_name) HAVING count(*) > 0"""

CPU_EFFICIENCY = f"""
    SELECT app_name, count(*) AS stage_rows, sum(executor_run_time) / 1e3 AS run_seconds,
        sum(executor_cpu_time) / 1e9 AS cpu_seconds, cpu_seconds / run_seconds AS cpu_share
    FROM spark_stage_metrics LEFT JOIN {APP_NAMES} USING (spark_app_id)
    WHERE executor_run_time > 0 AND executor_cpu_time IS NOT NULL GROUP BY app_name"""

SHUFFLE_AMPLIFICATION = f"""
    SELECT *, row_number() OVER (ORDER BY amplification DESC, app_name) AS "position"
    FROM (
        SELECT app_name, count(*) AS applications, {sum_or_zero("total_input_bytes")} AS input_bytes,
            {sum_or_zero("total_shuffle_write_bytes")} AS shuffle_write_bytes,
            if(input_bytes > 0, shuffle_write_bytes / input_bytes, NULL) AS amplification
        FROM {APPLICATIONS}
        WHERE total_input_bytes IS NOT NULL AND total_shuffle_write_bytes IS NOT NULL
        GROUP BY app_name)"""

SPILL_HOTSPOTS = f"""
    SELECT *, row_number() OVER ranking AS "position",
        sum(memory_spilled) OVER ranking / sum(memory_spilled) OVER () AS cumulative_share
    FROM (
        SELECT stage_name, count(*) AS execution_count,
            count(*) FILTER (memory_spilled > 0) AS spilling_count,
            {render_each(["memory_spilled", "disk_spilled"], sum_or_zero("greatest(@, 0)") + " AS @")}
        FROM spark_stage_metrics GROUP BY ALL)
    WHERE memory_spilled > 0
    WINDOW ranking AS (ORDER BY memory_spilled DESC, stage_name)"""

TASK_SIZING = f"""
    WITH sized AS (
        SELECT *, (coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0))
            // num_tasks // 1048576 AS task_mb
        FROM spark_stage_metrics LEFT JOIN {APP_NAMES} USING (spark_app_id) WHERE num_tasks > 0)
    SELECT app_name, coalesce(bucket, 0) AS bucket_mb, count(*) AS stage_rows,
        {sum_or_zero("num_tasks")} AS tasks, {sum_or_zero("executor_run_time")} AS run_time,
        count(*) FILTER (memory_spilled > 0) AS spilling_rows
    FROM sized ASOF LEFT JOIN (SELECT 1::BIGINT << range AS bucket FROM range(50))
    ON task_mb >= bucket
    GROUP BY ALL"""

SMALL_FILE_WRITERS = f"""
    SELECT stage_name, count(*) AS writes, count(*) FILTER (is_small) AS small_writes,
        {sum_or_zero("if(is_small, num_tasks, 0)")} AS small_files,
        {sum_or_zero("if(is_small, ceil(output_bytes / 1048576 / 128), 0)")} AS files_needed
    FROM (
        SELECT *, output_bytes / num_tasks / 1048576 < 32 AS is_small
        FROM spark_stage_metrics WHERE output_bytes > 0 AND num_tasks > 0)
    GROUP BY stage_name HAVING small_files > files_needed"""

STAGE_RETRY_WASTE = f"""
    SELECT spark_app_id, stage_id, max(stage_name) FILTER (is_last) AS stage_name,
        count(*) AS attempts, max(stage_attempt) AS last_attempt,
        max(executor_run_time) FILTER (is_last) AS last_run_time,
        {sum_or_zero("if(is_last, 0, executor_run_time)")} AS wasted_run_time,
        {sum_or_zero("if(is_last, 0, shuffle_write_bytes)")} AS wasted_shuffle_write_bytes
    FROM (
        SELECT *, stage_attempt = max(stage_attempt) OVER (PARTITION BY spark_app_id, stage_id)
            AS is_last
        FROM {STAGES})
    GROUP BY ALL HAVING attempts > 1"""

TOP_STAGES_PER_APPLICATION = f"""
    SELECT spark_app_id,
        (row_number() OVER (app ORDER BY executor_run_time DESC, stage_id, stage_attempt))::INT
            AS "position",
        stage_id, stage_attempt, stage_name, executor_run_time,
        executor_run_time / sum(executor_run_time) OVER app AS run_time_share
    FROM {STAGES} WHERE executor_run_time > 0
    WINDOW app AS (PARTITION BY spark_app_id) QUALIFY "position" <= 3"""

CALL_SITE_COSTS = rf"""
    SELECT nullif(site.file, '') AS source_file, nullif(site.call, '') AS call_name,
        count(*) AS execution_count, count(DISTINCT spark_app_id) AS applications,
        {sum_or_zero("executor_run_time")} AS run_time,
        {render_each(["shuffle_write_bytes", "memory_spilled"], sum_or_zero("@") + " AS @")}
    FROM (
        SELECT *, regexp_extract(stage_name, '^(\w+) at ([^: \t\r\n]+):\d', ['call', 'file'])
            AS site
        FROM spark_stage_metrics)
    GROUP BY ALL"""
