"""Executor time, shuffle and spill reports by job, application name, stage and source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.names import extract_call_name, extract_source_file
from runlens.functions.numbers import (
    BYTES_PER_MB,
    floor_log2,
    narrow_to_long,
    non_negative,
    null_to_zero,
    integer_divide,
    sum_or_zero,
    sum_without_overflow,
    widen_integer,
)
from runlens.functions.times import MS_PER_HOUR, utc_date
from runlens.model import APPLICATION, FAILED, JOB, STAGE, TOTALS
from runlens.operators.app_names import with_app_name
from runlens.operators.frames import having_keys_of
from runlens.operators.keys import deduplicate_by_key, top_n_per_key
from runlens.operators.ranking import rank_rows
from runlens.operators.timeline import KeyTotal, RunningSum

_NS_PER_MS = 1_000_000


def job_resource_rollup(jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Aggregate run time, CPU, I/O, shuffle and spill across each job's stage attempts."""
    per_job = (
        deduplicate_by_key(stages, STAGE, "spark_job_id", *TOTALS)
        .groupBy(*JOB.key)
        .agg(
            F.count_distinct("stage_id").alias("stages"),
            F.count("*").alias("stage_attempts"),
            *(F.sum(metric).alias(name) for metric, name in TOTALS.items()),
        )
    )
    metrics = ("stages", "stage_attempts", *TOTALS.values())
    return (
        deduplicate_by_key(jobs, JOB, "status", "duration_ms")
        .join(per_job, list(JOB.key), "left")
        .select(
            *JOB.key,
            "status",
            "duration_ms",
            *(null_to_zero(name).alias(name) for name in metrics),
        )
    )


def failed_job_cost(
    applications: DataFrame, jobs: DataFrame, stages: DataFrame
) -> DataFrame:
    """Report the job failure rate and the executor time of failed jobs per application name."""
    run_times = (
        deduplicate_by_key(stages, STAGE, "spark_job_id", "executor_run_time")
        .groupBy(*JOB.key)
        .agg(F.sum("executor_run_time").alias("run_time"))
    )
    is_failed = F.col("status") == FAILED
    per_application = (
        deduplicate_by_key(jobs, JOB, "status")
        .join(run_times, list(JOB.key), "left")
        .groupBy("spark_app_id")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(is_failed).alias("failed_jobs"),
            sum_or_zero("run_time").alias("run_time"),
            sum_or_zero(F.when(is_failed, F.col("run_time"))).alias("failed_run_time"),
        )
    )
    return (
        with_app_name(per_application, applications)
        .groupBy("app_name")
        .agg(
            *_sums("jobs", "failed_jobs"),
            (F.sum("failed_jobs") / F.sum("jobs")).alias("failure_rate"),
            *_sums("run_time", "failed_run_time"),
        )
    )


def usage_rollup(applications: DataFrame) -> DataFrame:
    """Report resource usage per day and application name, with subtotals, for chargeback."""
    byte_metrics = ("input_bytes", "output_bytes", "shuffle_write_bytes")
    total_columns = [
        TOTALS[name]
        for name in ("executor_run_time", "executor_cpu_time", *byte_metrics)
    ]
    level = (
        F.when(F.grouping("usage_date") == 1, "all")
        .when(F.grouping("app_name") == 1, "day")
        .otherwise("name")
    )
    rolled_up = (
        deduplicate_by_key(
            applications,
            APPLICATION,
            "app_name",
            "end_time",
            "success_flag",
            *total_columns,
        )
        .withColumn("usage_date", utc_date("end_time"))
        .rollup("usage_date", "app_name")
        .agg(
            level.alias("level"),
            F.count("*").alias("applications"),
            F.count_if(~F.col("success_flag")).alias("failed_applications"),
            (sum_without_overflow("total_executor_run_time") / MS_PER_HOUR).alias(
                "executor_hours"
            ),
            (
                sum_without_overflow("total_executor_cpu_time")
                / (MS_PER_HOUR * _NS_PER_MS)
            ).alias("cpu_hours"),
            *(sum_or_zero(TOTALS[name]).alias(name) for name in byte_metrics),
        )
    )
    return rolled_up.select(
        "level", *(name for name in rolled_up.columns if name != "level")
    )


def cpu_efficiency(applications: DataFrame, stages: DataFrame) -> DataFrame:
    """Report the ratio of CPU time to executor run time per application name."""
    per_application = (
        stages.filter(
            (F.col("executor_run_time") > 0) & F.col("executor_cpu_time").isNotNull()
        )
        .groupBy("spark_app_id")
        .agg(
            F.count("*").alias("stage_rows"),
            F.sum(widen_integer("executor_run_time")).alias("run_ms"),
            F.sum(widen_integer("executor_cpu_time")).alias("cpu_ns"),
        )
    )
    return (
        with_app_name(per_application, applications)
        .groupBy("app_name")
        .agg(
            *_sums("stage_rows"),
            (sum_without_overflow("run_ms") / 1e3).alias("run_seconds"),
            (sum_without_overflow("cpu_ns") / 1e9).alias("cpu_seconds"),
        )
        .withColumn("cpu_share", F.col("cpu_seconds") / F.col("run_seconds"))
    )


def shuffle_amplification(applications: DataFrame) -> DataFrame:
    """Rank application names by the ratio of shuffle write bytes to input bytes."""
    byte_metrics = ("input_bytes", "shuffle_write_bytes")
    total_columns = [TOTALS[name] for name in byte_metrics]
    input_bytes = F.col("input_bytes")
    per_name = (
        deduplicate_by_key(applications, APPLICATION, "app_name", *total_columns)
        .dropna(subset=total_columns)
        .groupBy("app_name")
        .agg(
            F.count("*").alias("applications"),
            *(F.sum(TOTALS[n]).alias(n) for n in byte_metrics),
        )
        .withColumn(
            "amplification",
            F.when(input_bytes > 0, F.col("shuffle_write_bytes") / input_bytes),
        )
    )
    return rank_rows(per_name, "amplification", "app_name")


def spill_hotspots(stages: DataFrame) -> DataFrame:
    """Rank the stage names that spill by memory spilled, with their cumulative share of it."""
    per_name = (
        stages.groupBy("stage_name")
        .agg(
            F.count("*").alias("execution_count"),
            F.count_if(F.col("memory_spilled") > 0).alias("spilling_count"),
            *(
                F.sum(non_negative(name)).alias(name)
                for name in ("memory_spilled", "disk_spilled")
            ),
        )
        .filter(F.col("memory_spilled") > 0)
    )
    spilled = widen_integer("memory_spilled")
    ranked = rank_rows(
        per_name,
        "memory_spilled",
        "stage_name",
        so_far=RunningSum(spilled),
        all=KeyTotal(spilled),
    )
    cumulative_share = F.col("so_far").cast("double") / F.col("all").cast("double")
    return ranked.withColumn("cumulative_share", cumulative_share).drop("so_far", "all")


def task_sizing(applications: DataFrame, stages: DataFrame) -> DataFrame:
    """Aggregate run time and spill counts by application name and task size bucket.

    ``bucket_mb`` is the average data read per task in megabytes, rounded down to a power of
    two. It is 0 when the average is below 1 MB.
    """
    bytes_read = widen_integer(null_to_zero("input_bytes")) + null_to_zero(
        "shuffle_read_bytes"
    )
    mb_per_task = integer_divide(
        bytes_read, F.col("num_tasks").cast("bigint") * BYTES_PER_MB
    )
    bucket = (
        F.when(mb_per_task > 0, F.pow(2, floor_log2(mb_per_task)))
        .otherwise(0)
        .cast("bigint")
    )
    per_application = (
        stages.filter(F.col("num_tasks") > 0)
        .groupBy("spark_app_id", bucket.alias("bucket_mb"))
        .agg(
            F.count("*").alias("stage_rows"),
            F.sum("num_tasks").alias("tasks"),
            sum_or_zero("executor_run_time").alias("run_time"),
            F.count_if(F.col("memory_spilled") > 0).alias("spilling_rows"),
        )
    )
    return (
        with_app_name(per_application, applications)
        .groupBy("app_name", "bucket_mb")
        .agg(*_sums("stage_rows", "tasks", "run_time", "spilling_rows"))
    )


def small_file_writers(
    stages: DataFrame, small_mb: int = 32, target_mb: int = 128
) -> DataFrame:
    """Find stage names that write small files and estimate their file count at the target size.

    Each task writes its own file, so ``small_files`` is estimated from attempts that write less
    than ``small_mb`` per task. The same data would fit in ``files_needed`` files of ``target_mb``.
    """
    output_bytes = F.col("output_bytes")
    num_tasks = F.col("num_tasks").cast("bigint")
    is_small = output_bytes < num_tasks * (small_mb * BYTES_PER_MB)
    files_needed = integer_divide(output_bytes - 1, F.lit(target_mb * BYTES_PER_MB)) + 1
    return (
        stages.filter((output_bytes > 0) & (num_tasks > 0))
        .groupBy("stage_name")
        .agg(
            F.count("*").alias("writes"),
            F.count_if(is_small).alias("small_writes"),
            sum_or_zero(F.when(is_small, num_tasks)).alias("small_files"),
            sum_or_zero(F.when(is_small, files_needed)).alias("files_needed"),
        )
        .filter(F.col("small_files") > F.col("files_needed"))
    )


def stage_retry_waste(stages: DataFrame) -> DataFrame:
    """List retried stages with the run time and shuffle output of their superseded attempts."""
    metrics = ("executor_run_time", "shuffle_write_bytes")
    detail_columns = ("stage_name", *metrics)
    stage_key = ("spark_app_id", "stage_id")
    # A retried stage has a nonzero attempt number, so most stages can be dropped before the sort.
    candidates = having_keys_of(
        stages, stages.filter(F.col("stage_attempt") != 0), stage_key
    )
    retried_stages = (
        deduplicate_by_key(candidates, STAGE, *detail_columns)
        .groupBy(*stage_key)
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("stage_attempt", *detail_columns)).alias("last"),
            *(sum_or_zero(widen_integer(name)).alias(name) for name in metrics),
        )
        .filter(F.col("attempts") > 1)
    )

    def compute_waste(metric: str) -> Column:
        return narrow_to_long(F.col(metric) - null_to_zero(f"last.{metric}"))

    return retried_stages.select(
        *stage_key,
        "last.stage_name",
        "attempts",
        F.col("last.stage_attempt").alias("last_attempt"),
        F.col("last.executor_run_time").alias("last_run_time"),
        compute_waste("executor_run_time").alias("wasted_run_time"),
        compute_waste("shuffle_write_bytes").alias("wasted_shuffle_write_bytes"),
    )


def top_stages_per_application(stages: DataFrame, count: int = 3) -> DataFrame:
    """Return each application's most expensive stage attempts and their share of its run time."""
    run_time = F.col("executor_run_time")
    attempts = deduplicate_by_key(
        stages, STAGE, "stage_name", "executor_run_time"
    ).filter(run_time > 0)
    totals = attempts.groupBy("spark_app_id").agg(
        sum_without_overflow(run_time).alias("whole")
    )
    sort_order = [run_time.desc(), "stage_id", "stage_attempt"]
    return (
        top_n_per_key(attempts, ["spark_app_id"], sort_order, count)
        .join(totals, "spark_app_id")
        .select(
            "spark_app_id",
            "position",
            "stage_id",
            "stage_attempt",
            "stage_name",
            run_time,
            (run_time / F.col("whole")).alias("run_time_share"),
        )
    )


def call_site_costs(stages: DataFrame) -> DataFrame:
    """Aggregate run time, shuffle and spill by the source file and call parsed from stage names."""
    call_site = (
        extract_source_file("stage_name").alias("source_file"),
        extract_call_name("stage_name").alias("call_name"),
    )
    return stages.groupBy(*call_site).agg(
        F.count("*").alias("execution_count"),
        F.count_distinct("spark_app_id").alias("applications"),
        sum_or_zero("executor_run_time").alias("run_time"),
        *_sums("shuffle_write_bytes", "memory_spilled"),
    )


def _sums(*columns: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]
