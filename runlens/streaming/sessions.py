"""Sessionize each run's events to show when a long-lived cluster could have been shut down.

Spark's built-in session window needs a watermark to update its output, and sorts each key in a
single task. This implementation accepts out-of-order and arbitrarily late events: each micro-batch
is pre-aggregated into time buckets and merged with the existing sessions of the same runs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.numbers import floor_to_multiple, sum_or_zero
from runlens.functions.times import duration_to_ms
from runlens.model import JOB_START
from runlens.operators.capture import is_kind
from runlens.operators.frames import union_by_name
from runlens.operators.timeline import RunningMax, Timeline
from runlens.scratch import ScratchDir
from runlens.sinks.upsert import UpsertTable
from runlens.sources.events import stream_events
from runlens.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)

_EVENT_KEY = ("run_id", "seq")
_SUM_COLUMNS = ("events", "jobs_started", "run_time")
_SCHEMA = """
    run_id string, first_ms bigint, last_ms bigint, events bigint, jobs_started bigint,
    run_time bigint"""


def stream_activity_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions,
    gap: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain a table of sessions per run. Inactivity longer than ``gap`` starts a new session."""
    gap_ms = duration_to_ms(gap)

    def merge_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        table = options.writing(_sessions_table(spark, output), batch_df)
        buckets_df = scratch.keep(_aggregate_time_buckets(batch_df, gap_ms))
        existing_df = table.read(batch_id - 1, among=buckets_df.select("run_id"))
        intervals_df = union_by_name(
            [buckets_df, existing_df.withColumn("changed", F.lit(False))]
        )
        labelled_df = scratch.keep(_label_sessions(intervals_df, gap_ms))
        sessions_df = _aggregate_sessions(labelled_df.groupBy("run_id", "session"))
        superseded_df = labelled_df.filter(
            ~F.col("changed") & (F.col("first_ms") != F.col("session"))
        )
        table.upsert(
            batch_id,
            sessions_df.filter("changed").drop("session", "changed"),
            superseded_df,
        )

    jobs_started = is_kind(JOB_START).cast("int").alias("jobs_started")
    events_df = stream_events(spark, source, options.max_files)
    deduped_df = deduplicate_stream(
        events_df.select(*_EVENT_KEY, "time_ms", jobs_started, "executor_run_time"),
        _EVENT_KEY,
    )
    return start_foreach_batch(deduped_df, merge_batch, options, output_mode="update")


def read_activity_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`stream_activity_sessions`."""
    return _sessions_table(spark, output).read()


def _sessions_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, _SCHEMA, ["run_id", "first_ms"])


def _aggregate_time_buckets(events_df: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate events per run into ``gap_ms``-wide buckets, which never span two sessions."""
    bucketed_df = events_df.select(
        "run_id",
        floor_to_multiple(F.col("time_ms"), gap_ms).alias("slot"),
        F.col("time_ms").alias("first_ms"),
        F.col("time_ms").alias("last_ms"),
        F.lit(1).alias("events"),
        "jobs_started",
        F.col("executor_run_time").alias("run_time"),
        F.lit(True).alias("changed"),
    )
    return _aggregate_sessions(bucketed_df.groupBy("run_id", "slot")).drop("slot")


def _label_sessions(intervals_df: DataFrame, gap_ms: int) -> DataFrame:
    """Label each time bucket or existing session with the start time of its merged ``session``."""

    def add_session_start(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_prev_end_df = timeline.scan(
            df, reach=RunningMax(F.col("last_ms"), inclusive=False)
        )
        is_within_gap = F.try_subtract("first_ms", "reach") <= gap_ms
        session_start = F.when(is_within_gap, None).otherwise(F.col("first_ms"))
        return timeline.scan(with_prev_end_df, session=RunningMax(session_start))

    return Timeline.of(intervals_df, ["run_id"], ["first_ms", "changed"]).apply(
        intervals_df, add_session_start
    )


def _aggregate_sessions(grouped_intervals: GroupedData) -> DataFrame:
    return grouped_intervals.agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS),
        F.max("changed").alias("changed"),
    )
