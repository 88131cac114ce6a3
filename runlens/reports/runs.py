"""Event-level reports: unfinished jobs, stage reuse, failure reasons and stage dependencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import sum_or_zero
from runlens.model import APP_END, JOB_END, JOB_START, STAGE_COMPLETED, TOTALS
from runlens.operators.capture import (
    deduplicate_until_app_end,
    is_kind,
    run_timeline,
    with_running_measures_until_end,
    filter_until_app_end,
)
from runlens.operators.components import connected_components, relabel
from runlens.operators.frames import lookup, union_by_name
from runlens.operators.keys import top_n_per_key
from runlens.operators.longest_path import longest_paths
from runlens.operators.timeline import RunningSum, Timeline
from runlens.scratch import ScratchDir
from runlens.sources.event_logs import extract_stage_completions


def unfinished_jobs(events: DataFrame) -> DataFrame:
    """Return jobs that started but never ended, and therefore have no job record.

    ``open_ms`` is the time from the job's start to the last event of its run.
    """
    end_ms = F.min_by("time_ms", F.when(is_kind(APP_END), F.col("seq")))
    runs = events.groupBy("run_id").agg(
        F.coalesce(end_ms, _latest_by_seq("time_ms")).alias("last_event_ms"),
        F.max(is_kind(APP_END)).alias("run_ended"),
    )
    open_jobs = (
        filter_until_app_end(events)
        .filter(is_kind(JOB_START, JOB_END) & F.col("job_id").isNotNull())
        .groupBy("run_id", "job_id")
        .agg(
            _latest_by_seq(is_kind(JOB_START)).alias("is_open"),
            F.max("seq").alias("start_seq"),
            _latest_by_seq("time_ms").alias("start_ms"),
            _latest_by_seq(F.array_size("stage_ids"))
            .cast("bigint")
            .alias("num_stages"),
        )
        .filter("is_open")
    )
    return lookup(open_jobs, runs, ["run_id"]).select(
        "run_id",
        "job_id",
        "start_seq",
        "start_ms",
        "num_stages",
        F.try_subtract("last_event_ms", "start_ms").alias("open_ms"),
        "run_ended",
    )


def skipped_stages(events: DataFrame) -> DataFrame:
    """Count the reused, executed and never-run stages for each job start event."""
    completions = (
        filter_until_app_end(events)
        .filter(is_kind(STAGE_COMPLETED) & F.col("stage_id").isNotNull())
        .groupBy("run_id", "stage_id")
        .agg(F.min("seq").alias("completed_seq"))
    )
    job_stages = (
        deduplicate_until_app_end(events, "job_id", "stage_ids")
        .filter(is_kind(JOB_START))
        .select(
            "run_id",
            "seq",
            "job_id",
            F.explode_outer(_distinct_stage_ids()).alias("stage_id"),
        )
    )
    completed_seq = F.col("completed_seq")
    return (
        lookup(job_stages, completions, ["run_id", "stage_id"])
        .groupBy("run_id", "seq", "job_id")
        .agg(
            F.count("stage_id").alias("listed_stages"),
            F.count_if(completed_seq < F.col("seq")).alias("reused_stages"),
            F.count_if(completed_seq > F.col("seq")).alias("executed_stages"),
            (F.count("stage_id") - F.count(completed_seq)).alias("never_run_stages"),
        )
    )


def running_application_totals(events: DataFrame) -> DataFrame:
    """Compute each run's cumulative counts and resource totals, one row per completed stage."""
    measures = {
        "total_jobs": RunningSum(is_kind(JOB_START).cast("int")),
        "total_stages": RunningSum(is_kind(STAGE_COMPLETED).cast("int")),
        **{name: RunningSum(F.col(metric)) for metric, name in TOTALS.items()},
    }

    def compute_running_totals(df: DataFrame, timeline: Timeline) -> DataFrame:
        stages = with_running_measures_until_end(df, timeline, **measures).filter(
            is_kind(STAGE_COMPLETED)
        )
        return stages.select("run_id", "seq", "time_ms", *measures)

    relevant_events = events.filter(
        is_kind(JOB_START, STAGE_COMPLETED, APP_END)
    ).select("run_id", "seq", "kind", "time_ms", *TOTALS)
    return run_timeline(relevant_events).apply(relevant_events, compute_running_totals)


def shared_stage_job_groups(events: DataFrame) -> DataFrame:
    """Group the jobs of a run that share stages, so that shared work is counted only once.

    Each job gets an edge to the lowest job ID of each of its stages. This yields the same connected
    components as linking every pair of jobs that share a stage, with one edge per job-stage pair.
    """
    scratch = ScratchDir(events.sparkSession)
    stage_ids = F.when(is_kind(JOB_START), _distinct_stage_ids()).otherwise(
        F.array("stage_id")
    )
    stage_refs = scratch.keep(
        deduplicate_until_app_end(
            events, "job_id", stage_ids.alias("mentioned"), "executor_run_time"
        )
        .filter(
            (is_kind(JOB_START) & F.col("job_id").isNotNull())
            | is_kind(STAGE_COMPLETED)
        )
        .select(
            "run_id",
            F.when(is_kind(JOB_START), F.col("job_id")).alias("job_id"),
            F.explode_outer("mentioned").alias("stage_id"),
            "executor_run_time",
        )
    )
    job_stages = stage_refs.filter(F.col("job_id").isNotNull())
    stages = scratch.keep(
        stage_refs.groupBy("run_id", "stage_id")
        .agg(
            F.min("job_id").alias("group"),
            sum_or_zero("executor_run_time").alias("run_time"),
        )
        .dropna()
    )
    edges = lookup(job_stages, stages, ["run_id", "stage_id"], "inner").select(
        "run_id", F.col("group").alias("a"), F.col("job_id").alias("b")
    )
    jobs = (
        job_stages.select("run_id", "job_id")
        .distinct()
        .withColumn("group", F.col("job_id"))
    )
    labels = connected_components(edges, ["run_id"])
    members = scratch.keep(
        relabel(union_by_name([jobs, stages]), "group", labels, ["run_id"])
    )
    groups = members.groupBy("run_id", "group").agg(
        F.min("job_id").alias("group_id"),
        F.count("job_id").alias("group_jobs"),
        F.count("stage_id").alias("group_stages"),
        sum_or_zero("run_time").alias("group_run_time"),
    )
    member_jobs = members.filter(F.col("job_id").isNotNull()).select(
        "run_id", "job_id", "group"
    )
    return lookup(member_jobs, groups, ["run_id", "group"]).drop("group")


def stage_failure_reasons(event_log_lines: DataFrame) -> DataFrame:
    """Group failed stage attempts by the first line of the failure reason, with numbers masked."""
    reason = F.regexp_replace(
        F.substring_index("failure_reason", "\n", 1), "[0-9]+", "#"
    )
    return (
        extract_stage_completions(event_log_lines, containing="Failure Reason")
        .filter(F.col("failure_reason").isNotNull())
        .groupBy(reason.alias("reason"))
        .agg(
            F.count("*").alias("failed_attempts"),
            F.count_distinct("run_id").alias("runs"),
            F.sum("wall_ms").alias("lost_ms"),
            F.max("completed_ms").alias("last_seen_ms"),
        )
    )


def stage_critical_path(event_log_lines: DataFrame) -> DataFrame:
    """Compute the longest dependency path ending at each stage in the event logs.

    A run's critical path is a lower bound on its duration, regardless of the number of executors.
    """
    completions = extract_stage_completions(event_log_lines).filter(
        F.col("stage_id").isNotNull()
    )
    latest_first = [F.desc("roll_no"), F.desc("line_no")]
    paths = longest_paths(
        top_n_per_key(completions, ["run_id", "stage_id"], latest_first, 1).select(
            F.col("run_id").alias("graph"),
            F.col("stage_id").alias("node"),
            F.col("parent_ids").alias("parents"),
            F.col("wall_ms").alias("weight"),
        )
    )
    longest_first = F.struct(-F.col("length"), "node")
    end_nodes = paths.groupBy("graph").agg(F.min(longest_first)["node"].alias("end"))
    return lookup(paths, end_nodes, ["graph"]).select(
        F.col("graph").alias("run_id"),
        F.col("node").alias("stage_id"),
        F.col("weight").alias("wall_ms"),
        F.col("length").alias("path_ms"),
        F.col("via").alias("critical_parent"),
        F.col("steps").alias("path_stages"),
        (F.col("node") == F.col("end")).alias("ends_critical_path"),
    )


def _latest_by_seq(value: Column | str) -> Column:
    return F.max_by(value, "seq")


def _distinct_stage_ids() -> Column:
    return F.array_distinct("stage_ids")
