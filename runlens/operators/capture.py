"""Aggregate lifecycle events from multiple runs into application, job and stage records.

Every operator takes events in ``model.EVENT_SCHEMA``. A run's events are deduplicated and
processed in ``seq`` order, up to and including its first application end. A record's
``created_at`` is the time of the event that completes it, so replays are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.names import UNKNOWN, clean_name
from runlens.functions.numbers import null_to_zero
from runlens.functions.times import from_epoch_ms
from runlens.model import (
    APP_END,
    APP_START,
    APPLICATION,
    EVENT_HEADER_COLUMNS,
    EVENT_KINDS,
    FAILED,
    JOB,
    JOB_END,
    JOB_START,
    STAGE,
    STAGE_COMPLETED,
    STAGE_METRICS,
    APP_START_RECORD,
    SUCCEEDED,
    TOTALS,
    RecordType,
)
from runlens.operators.frames import lookup, union_by_name
from runlens.operators.metric_lines import emit_metric_lines
from runlens.operators.timeline import LastNonNull, Measure, RunningMax, Timeline
from runlens.scratch import materialize

_CONTEXT_COLUMNS = (*EVENT_HEADER_COLUMNS, "app_id", "app_name")
_COUNTER_COLUMNS = (
    "total_jobs",
    "jobs_ended",
    "jobs_failed",
    "total_stages",
    *TOTALS.values(),
)

SUMMARY_INPUT_COLUMNS = ("app_id", "app_name", "exit_code", "job_result", *TOTALS)
RUN_SUMMARY_SCHEMA = f"""
    run_id string, start struct<seq: bigint, time_ms: bigint, app_id: string, app_name: string>,
    ended boolean, exit_code int, last_seq bigint, last_event_ms bigint,
    {", ".join(f"{name} bigint" for name in _COUNTER_COLUMNS)}"""


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching events of the given kinds."""
    return F.col("kind").isin(*kinds)


def job_status() -> Column:
    """Map a job's result to its status. Any result other than ``JobSucceeded`` is a failure."""
    return F.when(F.col("job_result") == "JobSucceeded", SUCCEEDED).otherwise(FAILED)


def run_timeline(events: DataFrame) -> Timeline:
    """Build a timeline per ``run_id`` ordered by ``seq``, splitting large runs into blocks."""
    return Timeline.of(events, ["run_id"], ["seq"])


def deduplicate_until_app_end(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events and drop those after their run's first application end.

    Selects only ``run_id``, ``seq``, ``kind``, ``time_ms`` and ``columns`` to avoid shuffling
    unused data.
    """
    return _filter_until_run_end(
        events.select(*EVENT_HEADER_COLUMNS, *columns).distinct(), events
    )


def filter_until_app_end(events: DataFrame) -> DataFrame:
    """Drop events after their run's first application end, without deduplicating.

    Intended for aggregates that are unaffected by duplicates.
    """
    return _filter_until_run_end(events, events)


def _filter_until_run_end(df: DataFrame, events: DataFrame) -> DataFrame:
    is_within_run = F.col("end_seq").isNull() | (F.col("seq") <= F.col("end_seq"))
    return (
        lookup(df, _get_run_ends(events), ["run_id"])
        .filter(is_within_run)
        .select(*df.columns)
    )


def events_after_app_end(events: DataFrame) -> DataFrame:
    """Return events after the first application end, with their lateness and lost run time."""
    return (
        lookup(events, _get_run_ends(events), ["run_id"], "inner")
        .filter(F.col("seq") > F.col("end_seq"))
        .select(
            "run_id",
            "seq",
            "kind",
            "end_seq",
            F.try_subtract("time_ms", "end_ms").alias("late_ms"),
            null_to_zero("executor_run_time").alias("lost_run_time"),
        )
        .distinct()
    )


def _get_run_ends(events: DataFrame) -> DataFrame:
    """Return the ``end_seq`` and ``end_ms`` of the first application end of each ended run."""
    return (
        events.filter(is_kind(APP_END))
        .groupBy("run_id")
        .agg(F.min("seq").alias("end_seq"), F.min_by("time_ms", "seq").alias("end_ms"))
    )


def with_app_context(events: DataFrame) -> DataFrame:
    """Forward-fill the id, name and start time from the latest application start in each run."""
    enriched = run_timeline(events).apply(
        events.select(*_CONTEXT_COLUMNS), _add_app_context
    )
    return enriched.select(
        *EVENT_HEADER_COLUMNS, "spark_app_id", "app_name", "app_start_ms"
    )


def with_running_measures_until_end(
    events: DataFrame, runs: Timeline, **measures: Measure
) -> DataFrame:
    """Deduplicate events and add running ``measures``.

    The same scan identifies events after the first application end, which are dropped.
    """
    after_end = RunningMax(F.when(is_kind(APP_END), True), inclusive=False)
    scanned = runs.scan(runs.distinct(events), after_end=after_end, **measures)
    return scanned.filter(F.col("after_end").isNull()).drop("after_end")


def _add_app_context(events: DataFrame, runs: Timeline) -> DataFrame:
    is_app_start = is_kind(APP_START)
    enriched = with_running_measures_until_end(
        events,
        runs,
        spark_app_id=LastNonNull(F.when(is_app_start, clean_name("app_id"))),
        app_name=LastNonNull(F.when(is_app_start, clean_name("app_name"))),
        app_start_ms=LastNonNull(F.when(is_app_start, F.col("time_ms"))),
    )
    return enriched.fillna(
        {"spark_app_id": UNKNOWN, "app_name": UNKNOWN, "app_start_ms": 0}
    )


def app_start_records(events: DataFrame) -> DataFrame:
    """Return one record per application start, with its id and name cleaned."""
    return _build_start_records(deduplicate_until_app_end(events, "app_id", "app_name"))


def _build_start_records(events: DataFrame) -> DataFrame:
    return events.filter(is_kind(APP_START)).select(
        "run_id",
        "seq",
        clean_name("app_id").alias("app_id"),
        clean_name("app_name").alias("app_name"),
        F.col("time_ms").alias("time"),
    )


def job_metrics(events: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Return one job record per job end, prefixed with the event's ``run_id`` and ``seq``.

    An end is matched to the job's previous event if that is a start, so only the latest start
    is matched, and at most once. An unmatched end has zero duration.
    Pass an existing :func:`run_timeline` as ``timeline`` to avoid a sampling job.
    """
    relevant_events = events.filter(
        is_kind(APP_START, APP_END, JOB_START, JOB_END)
    ).select(
        *_CONTEXT_COLUMNS,
        "job_id",
        "job_result",
        F.array_size("stage_ids").alias("num_stages"),
    )

    def add_previous_event(df: DataFrame, runs: Timeline) -> DataFrame:
        is_job_event = is_kind(JOB_START, JOB_END)
        job_timeline = runs.divided(df.filter(is_job_event), "job_id")
        return job_timeline.scan(
            _add_app_context(df, runs).filter(is_job_event), previous=_previous_event()
        )

    return _build_job_records(
        (timeline or run_timeline(relevant_events)).apply(
            relevant_events, add_previous_event
        )
    )


def _previous_event() -> Measure:
    return LastNonNull(F.struct("kind", "time_ms", "num_stages"), inclusive=False)


def _build_job_records(events: DataFrame) -> DataFrame:
    job_ends = events.filter(is_kind(JOB_END))
    has_start = F.col("job_id").isNotNull() & (F.col("previous.kind") == JOB_START)
    end_ms = F.col("time_ms")
    start_ms = F.when(has_start, F.col("previous.time_ms")).otherwise(end_ms)
    return job_ends.select(
        "run_id",
        "seq",
        "spark_app_id",
        F.col("job_id").alias("spark_job_id"),
        from_epoch_ms(start_ms).alias("start_time"),
        from_epoch_ms(end_ms).alias("end_time"),
        F.try_subtract(end_ms, start_ms).alias("duration_ms"),
        F.when(has_start, F.col("previous.num_stages"))
        .cast("bigint")
        .alias("num_stages"),
        job_status().alias("status"),
        from_epoch_ms(end_ms).alias("created_at"),
    )


def stage_metrics(events: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Return one stage record per completed attempt, prefixed with ``run_id`` and ``seq``."""
    columns = "stage_name", "num_tasks", *STAGE_METRICS
    return _build_stage_records(
        attribute_stages_to_jobs(events, *columns, timeline=timeline)
    )


def _build_stage_records(stages: DataFrame) -> DataFrame:
    derived_columns = {
        "stage_name": clean_name("stage_name"),
        "created_at": from_epoch_ms(F.col("time_ms")),
    }
    return stages.withColumns(derived_columns).select("run_id", "seq", *STAGE.columns)


def attribute_stages_to_jobs(
    events: DataFrame, *columns: str, timeline: Timeline | None = None
) -> DataFrame:
    """Return each completed stage attempt with its application, parent job and ``columns``.

    The parent is the job that last listed the stage before it completed, even if that job has
    since ended. Job starts and stage completions are scanned in order rather than joined, since
    a cached stage can be listed by every job in a run and would cause join fan-out.
    """
    attempt_columns = ("stage_id", "stage_attempt", *columns)
    relevant_events = events.filter(
        is_kind(APP_START, APP_END, JOB_START, STAGE_COMPLETED)
    ).select(*_CONTEXT_COLUMNS, "job_id", "stage_ids", *attempt_columns)

    def add_parent_job(df: DataFrame, runs: Timeline) -> DataFrame:
        stage_timeline = runs.divided(_explode_stage_ids(df), "stage_id")
        return stage_timeline.scan(
            _explode_stage_ids(_add_app_context(df, runs)),
            parent=_latest_job_for_stage("stage_id"),
        )

    timeline = timeline or run_timeline(relevant_events)
    completed = timeline.apply(relevant_events, add_parent_job).filter(
        is_kind(STAGE_COMPLETED)
    )
    parent_job_id = F.col("parent.job_id").alias("spark_job_id")
    return completed.select(
        "run_id", "seq", "time_ms", "spark_app_id", parent_job_id, *attempt_columns
    )


def _latest_job_for_stage(stage_id_column: str) -> Measure:
    return LastNonNull(
        F.when(
            is_kind(JOB_START) & F.col(stage_id_column).isNotNull(), F.struct("job_id")
        )
    )


def _explode_stage_ids(events: DataFrame) -> DataFrame:
    """Return stage completions, plus job starts exploded to one row per distinct ``stage_id``."""
    stage_ids = F.when(is_kind(JOB_START), F.array_distinct("stage_ids")).when(
        is_kind(STAGE_COMPLETED), F.array("stage_id")
    )
    return events.withColumn("stage_id", F.explode(stage_ids))


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return one ``RUN_SUMMARY_SCHEMA`` row per run, including runs that have not ended."""
    return merge_partial_summaries(
        compute_partial_summaries(
            deduplicate_until_app_end(events, *SUMMARY_INPUT_COLUMNS)
        )
    )


def compute_partial_summaries(events: DataFrame) -> DataFrame:
    """Pre-aggregate a run's distinct events: one row per application start and one for the rest.

    Grouping by the start struct leaves only numbers to aggregate, so Spark avoids a sort.
    """
    start = F.when(is_kind(APP_START), F.struct("seq", "time_ms", "app_id", "app_name"))
    return events.groupBy("run_id", start.alias("start")).agg(
        F.max(is_kind(APP_END)).alias("ended"),
        F.max(F.when(is_kind(APP_END), F.col("exit_code"))).alias("exit_code"),
        F.max("seq").alias("last_seq"),
        F.max_by("time_ms", "seq").alias("last_event_ms"),
        F.count_if(is_kind(JOB_START)).alias("total_jobs"),
        F.count_if(is_kind(JOB_END)).alias("jobs_ended"),
        F.count_if(is_kind(JOB_END) & (job_status() == FAILED)).alias("jobs_failed"),
        F.count_if(is_kind(STAGE_COMPLETED)).alias("total_stages"),
        *(
            F.try_sum(null_to_zero(metric)).alias(name)
            for metric, name in TOTALS.items()
        ),
    )


def merge_partial_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per run. A total that overflows becomes null."""
    return summaries.groupBy("run_id").agg(
        F.max("start").alias("start"),
        F.max("ended").alias("ended"),
        F.max("exit_code").alias("exit_code"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_event_ms", "last_seq").alias("last_event_ms"),
        *(
            F.when(F.count(name) == F.count("*"), F.try_sum(name)).alias(name)
            for name in _COUNTER_COLUMNS
        ),
    )


def build_application_records(summaries: DataFrame) -> DataFrame:
    """Build one record per ended run, prefixed with the end event's ``run_id`` and ``seq``."""
    start_ms = null_to_zero("start.time_ms")
    end_ms = F.col("last_event_ms")
    return summaries.filter("ended").select(
        "run_id",
        F.col("last_seq").alias("seq"),
        clean_name("start.app_id").alias("spark_app_id"),
        clean_name("start.app_name").alias("app_name"),
        from_epoch_ms(start_ms).alias("start_time"),
        from_epoch_ms(end_ms).alias("end_time"),
        F.when(start_ms > 0, F.try_subtract(end_ms, start_ms))
        .otherwise(0)
        .alias("duration_ms"),
        "total_jobs",
        "total_stages",
        *TOTALS.values(),
        (null_to_zero("exit_code") == 0).alias("success_flag"),
        from_epoch_ms(end_ms).alias("created_at"),
    )


def application_metrics(events: DataFrame) -> DataFrame:
    """Return one application record per ended run, with its timing, counts, totals and outcome."""
    return build_application_records(summarize_runs(events))


def get_application_spans(events: DataFrame) -> DataFrame:
    """Return the time span of each ended run, reading only its start and end events."""
    records = application_metrics(events.filter(is_kind(APP_START, APP_END)))
    return records.select(
        "run_id", "spark_app_id", "start_time", "end_time", "duration_ms"
    )


def compute_application_counts(events: DataFrame) -> DataFrame:
    """Count started jobs and completed stage attempts per run."""
    return (
        deduplicate_until_app_end(events)
        .groupBy("run_id")
        .agg(
            F.count_if(is_kind(JOB_START)).alias("total_jobs"),
            F.count_if(is_kind(STAGE_COMPLETED)).alias("total_stages"),
        )
    )


def compute_application_totals(events: DataFrame) -> DataFrame:
    """Sum the time, I/O, shuffle and spill metrics of each run's stage attempts."""
    return summarize_runs(events).select("run_id", *TOTALS.values())


def enrich_events(events: DataFrame) -> DataFrame:
    """Enrich events with the context from earlier events needed to build every record type.

    Skew detection, deduplication, late-event filtering and application context are computed once
    for all record types. Jobs and stages then share one scan, partitioned by run and ``subject``.
    """

    def build_subject(is_stage: bool, subject_id: Column) -> Column:
        return F.struct(
            F.lit(is_stage).alias("is_stage"), subject_id.cast("bigint").alias("id")
        )

    stage_subjects = F.transform(
        F.array_distinct("stage_ids"), lambda stage_id: build_subject(True, stage_id)
    )
    event_subject = F.when(
        is_kind(STAGE_COMPLETED), build_subject(True, F.col("stage_id"))
    )
    event_subject = event_subject.when(
        is_kind(JOB_START, JOB_END), build_subject(False, F.col("job_id"))
    )
    subjects = F.coalesce(
        F.when(is_kind(JOB_START), F.concat(F.array(event_subject), stage_subjects)),
        F.array(event_subject),
    )

    def add_context(df: DataFrame, runs: Timeline) -> DataFrame:
        subject_timeline = runs.divided(
            df.withColumn("subject", F.explode(subjects)), "subject"
        )
        exploded = (
            _add_app_context(df, runs)
            .withColumn("subject", F.explode(subjects))
            .drop("stage_ids")
        )
        return subject_timeline.scan(
            exploded,
            previous=_previous_event(),
            parent=_latest_job_for_stage("subject.id"),
        )

    with_stage_counts = events.withColumn("num_stages", F.array_size("stage_ids"))
    enriched = run_timeline(events).apply(with_stage_counts, add_context)
    return enriched.filter(~is_kind(JOB_START) | ~F.col("subject.is_stage")).drop(
        "subject"
    )


def all_records(enriched_events: DataFrame) -> dict[RecordType, DataFrame]:
    """Build every record type from the materialized output of :func:`enrich_events`."""
    stages = enriched_events.filter(is_kind(STAGE_COMPLETED))
    return {
        APP_START_RECORD: _build_start_records(enriched_events),
        APPLICATION: build_application_records(
            merge_partial_summaries(compute_partial_summaries(enriched_events))
        ),
        JOB: _build_job_records(enriched_events),
        STAGE: _build_stage_records(
            stages.withColumn("spark_job_id", F.col("parent.job_id"))
        ),
    }


def build_metric_log(events: DataFrame) -> DataFrame:
    """Return the ``tag`` and metric ``line`` of every event that produces a record."""
    records = all_records(materialize(enrich_events(events)))
    return union_by_name(
        emit_metric_lines(df, record_type) for record_type, df in records.items()
    )


def build_lifecycle_trace(events: DataFrame) -> DataFrame:
    """Format a trace message per event, without dropping late events or cleaning names."""
    app_id = F.coalesce("app_id", F.lit(UNKNOWN))
    # Trace message for each event kind.
    messages = {
        APP_START: F.format_string("Application started: %s (%s)", "app_name", app_id),
        APP_END: F.format_string("Application ended at %s", "time_ms"),
        JOB_START: F.format_string("Job %s started", "job_id"),
        JOB_END: F.format_string("Job %s ended: %s", "job_id", job_status()),
        STAGE_COMPLETED: F.format_string(
            "Stage %s completed: %s", "stage_id", "stage_name"
        ),
    }
    message = F.coalesce(
        *(F.when(is_kind(kind), text) for kind, text in messages.items())
    )
    known_events = events.filter(is_kind(*EVENT_KINDS))
    return known_events.select("run_id", "seq", message.alias("message")).distinct()


RECORD_BUILDERS = {
    APPLICATION: application_metrics,
    JOB: job_metrics,
    STAGE: stage_metrics,
}
