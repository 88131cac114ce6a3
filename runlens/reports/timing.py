"""Timing reports: job concurrency, cluster idle time, fleet load and job durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import floor_to_multiple, non_negative, null_to_zero
from runlens.functions.times import MS_PER_HOUR, is_known_timestamp, utc_date
from runlens.model import APPLICATION, JOB
from runlens.operators.frames import lookup, union_by_name
from runlens.operators.keys import deduplicate_by_key
from runlens.operators.quantiles import build_distribution, percentile
from runlens.operators.timeline import RunningMax, RunningSum, Timeline

_INTERVAL_COLUMNS = ("start_time", "end_time")
_HOURS_PER_CHUNK = 256


def job_concurrency_peaks(jobs: DataFrame) -> DataFrame:
    """Find each application's peak number of concurrent jobs and when it was first reached.

    A job that starts exactly when another ends does not overlap it.
    """

    def to_boundary_events(df: DataFrame) -> DataFrame:
        start = F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change"))
        end = F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"))
        valid_jobs = df.filter(
            is_known_timestamp("start_time") & (F.col("end_time") > F.col("start_time"))
        )
        return valid_jobs.select("spark_app_id", F.inline(F.array(start, end)))

    def compute_peaks(df: DataFrame, app_timeline: Timeline) -> DataFrame:
        deltas = df.groupBy("spark_app_id", "at").agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
        return (
            app_timeline.scan(deltas, running=RunningSum(F.col("change")))
            .groupBy("spark_app_id")
            .agg(
                F.sum("started").alias("jobs"),
                F.max("running").alias("peak_jobs"),
                F.min(F.struct(-F.col("running"), "at"))["at"].alias("peak_at"),
            )
        )

    timeline = Timeline.of(to_boundary_events(jobs), ["spark_app_id"], ["at"])
    return timeline.apply(
        to_boundary_events(deduplicate_by_key(jobs, JOB, *_INTERVAL_COLUMNS)),
        compute_peaks,
    )


def idle_time(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Measure how long each application held its cluster with no job running."""
    start, end = F.col("start_ms"), F.col("end_ms")
    app_start = F.col("opened_ms")
    app_end = F.col("closed_ms")
    app_intervals = _filter_valid_intervals(
        deduplicate_by_key(applications, APPLICATION, *_INTERVAL_COLUMNS)
    ).select("spark_app_id", start.alias("opened_ms"), end.alias("closed_ms"))
    job_intervals = lookup(
        _filter_valid_intervals(deduplicate_by_key(jobs, JOB, *_INTERVAL_COLUMNS)),
        app_intervals,
        ["spark_app_id"],
        "inner",
    )
    # Add a zero-length sentinel job at the application's end so trailing idle time counts as a gap.
    intervals = union_by_name(
        [
            job_intervals.filter((start < app_end) & (end > app_start)),
            app_intervals.withColumns({"start_ms": app_end, "end_ms": app_end}),
        ]
    )
    timeline = Timeline.of(
        _filter_valid_intervals(jobs), ["spark_app_id"], ["start_ms", "spark_job_id"]
    )
    gap = non_negative(start - F.coalesce("busy_until", app_start))
    app_duration = F.max(app_end - app_start)
    return (
        timeline.scan(intervals, busy_until=RunningMax(end, inclusive=False))
        .groupBy("spark_app_id")
        .agg(
            app_duration.alias("span_ms"),
            (app_duration - F.sum(gap)).alias("busy_ms"),
            F.sum(gap).alias("idle_ms"),
            F.max(gap).alias("longest_idle_ms"),
        )
    )


def hourly_fleet_load(applications: DataFrame) -> DataFrame:
    """Aggregate running applications and busy cores across the fleet by UTC hour.

    An application's executor time is spread evenly over its duration. Identical hour ranges are
    merged before being exploded, so applications that run for months cost no more to process.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    first_hour = floor_to_multiple(start, MS_PER_HOUR)
    last_hour = floor_to_multiple(end - 1, MS_PER_HOUR)
    second_hour = first_hour + MS_PER_HOUR

    def build_hour_range(since: Column, until: Column, overlap_ms: Column) -> Column:
        return F.struct(
            since.alias("since"),
            until.alias("until"),
            overlap_ms.alias("application_ms"),
        )

    segments = F.array(
        build_hour_range(first_hour, first_hour, F.least(end, second_hour) - start),
        build_hour_range(
            second_hour, last_hour - MS_PER_HOUR, F.lit(MS_PER_HOUR).cast("bigint")
        ),
        build_hour_range(
            F.greatest(last_hour, second_hour), last_hour, end - last_hour
        ),
    )
    avg_cores = null_to_zero("total_executor_run_time") / (end - start)
    ranges = _merge_ranges(
        _filter_valid_intervals(
            deduplicate_by_key(
                applications, APPLICATION, *_INTERVAL_COLUMNS, "total_executor_run_time"
            )
        )
        .select(
            F.inline(segments), F.lit(1).alias("applications"), avg_cores.alias("cores")
        )
        .filter(F.col("since") <= F.col("until"))
        .withColumn(
            "busy_cores", F.col("cores") * F.col("application_ms") / MS_PER_HOUR
        )
    )
    for width_ms in (_HOURS_PER_CHUNK * MS_PER_HOUR, MS_PER_HOUR):
        ranges = _merge_ranges(_split_ranges(ranges, width_ms))
    hour_start = F.timestamp_millis("since").alias("hour_start")
    return ranges.select(hour_start, "applications", "application_ms", "busy_cores")


def job_duration_percentiles(jobs: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum job durations per UTC day and status."""
    dated_jobs = jobs.dropna(subset=["created_at"]).withColumn(
        "job_date", utc_date("created_at")
    )
    return build_distribution(dated_jobs, ["job_date", "status"], "duration_ms").agg(
        F.sum("copies").alias("job_count"),
        *(
            percentile("duration_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ),
        F.max("duration_ms").alias("max_ms"),
    )


def _filter_valid_intervals(df: DataFrame) -> DataFrame:
    """Convert intervals to epoch milliseconds and keep those with a known start and a later end."""
    ms_columns = {
        "start_ms": F.unix_millis("start_time"),
        "end_ms": F.unix_millis("end_time"),
    }
    is_valid = (F.col("start_ms") > 0) & (F.col("end_ms") > F.col("start_ms"))
    return df.withColumns(ms_columns).filter(is_valid).drop(*_INTERVAL_COLUMNS)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    metrics = ("applications", "application_ms", "busy_cores")
    return ranges.groupBy("since", "until").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _split_ranges(ranges: DataFrame, width_ms: int) -> DataFrame:
    """Split each hour range at every multiple of ``width_ms``."""
    since = F.col("since")
    until = F.col("until")
    chunk = F.col("chunk")
    chunks = F.sequence(
        floor_to_multiple(since, width_ms), until, F.lit(width_ms).cast("bigint")
    )
    return ranges.withColumn("chunk", F.explode(chunks)).withColumns(
        {
            "since": F.greatest(since, chunk),
            "until": F.least(until, chunk + width_ms - MS_PER_HOUR),
        }
    )
