"""Parse lifecycle events from the Spark event logs of any application that writes them."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.json_values import (
    cast_json_text,
    cast_variant,
    parse_json_object,
    expand_struct,
    build_struct_ddl,
    evaluate_once,
)
from runlens.functions.numbers import non_negative, null_to_zero
from runlens.model import (
    APP_END,
    APP_START,
    EVENT_COLUMNS,
    JOB_END,
    JOB_START,
    STAGE_COMPLETED,
)
from runlens.operators.frames import lookup
from runlens.operators.timeline import Timeline, row_number
from runlens.scratch import ScratchDir, materialize
from runlens.sources.text import collapse_unneeded_rows, number_lines, read_lines

# The Spark listener event name for each lifecycle event kind.
EVENT_NAMES = {
    APP_START: "SparkListenerApplicationStart",
    APP_END: "SparkListenerApplicationEnd",
    JOB_START: "SparkListenerJobStart",
    JOB_END: "SparkListenerJobEnd",
    STAGE_COMPLETED: "SparkListenerStageCompleted",
}

# The Spark accumulators summed for each stage metric, listed without their common prefix.
ACCUMULATOR_PREFIX = "internal.metrics."
ACCUMULATORS = {
    "executor_run_time": ["executorRunTime"],
    "executor_cpu_time": ["executorCpuTime"],
    "input_bytes": ["input.bytesRead"],
    "input_records": ["input.recordsRead"],
    "output_bytes": ["output.bytesWritten"],
    "output_records": ["output.recordsWritten"],
    "shuffle_read_bytes": [
        "shuffle.read.localBytesRead",
        "shuffle.read.remoteBytesRead",
    ],
    "shuffle_read_records": ["shuffle.read.recordsRead"],
    "shuffle_write_bytes": ["shuffle.write.bytesWritten"],
    "shuffle_write_records": ["shuffle.write.recordsWritten"],
    "memory_spilled": ["memoryBytesSpilled"],
    "disk_spilled": ["diskBytesSpilled"],
}

# The JSON fields to parse. A variant accepts any JSON type, so a type mismatch nulls only the
# affected column instead of failing the whole event.
_STAGE_INFO = {
    "Stage ID": "variant",
    "Stage Attempt ID": "variant",
    "Stage Name": "variant",
    "Number of Tasks": "variant",
    "Parent IDs": "variant",
    "Submission Time": "variant",
    "Completion Time": "variant",
    "Failure Reason": "string",
}
_EVENT = {
    "Event": "string",
    "Timestamp": "variant",
    "App ID": "variant",
    "App Name": "variant",
    "ExitCode": "variant",
    "Job ID": "variant",
    "Submission Time": "variant",
    "Stage IDs": "variant",
    "Completion Time": "variant",
    "Job Result": "variant",
    "Stage Info": build_struct_ddl({**_STAGE_INFO, "Accumulables": "string"}),
}

# "events_<roll>_<run>" for rolling logs, otherwise "<run>", plus optional codec and state suffixes.
_FILE_NAME = r"/(?:events_([0-9]+)_)?([^/]+?)((?:\.(?:zstd|gz|bz2))?(?:\.inprogress|\.compact)?)\z"
_COMPACTED = ".compact"
_LOG_ORDER = ("roll_no", "line_no")


def scan_lifecycle_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a directory of event logs into ordered, typed events, skipping malformed lines."""
    return number_events(read_event_logs(spark, log_dir, ScratchDir(spark)))


def lifecycle_events(lines_df: DataFrame) -> DataFrame:
    """Parse log lines with ``run_id``, ``roll_no`` and ``line_no`` into ordered, typed events."""
    return number_events(
        materialize(parse_event_lines(lines_df).filter(F.col("kind").isNotNull()))
    )


def read_event_logs(
    spark: SparkSession, log_dir: str, scratch: ScratchDir
) -> DataFrame:
    """Parse the event logs under ``log_dir``, rolling or single-file, plain or compressed.

    Returns lifecycle events and malformed lines. Other lines only count toward line numbers.
    """
    parsed_df = parse_event_lines(read_lines(spark, log_dir))
    materialized_df = scratch.keep(
        collapse_unneeded_rows(parsed_df, is_lifecycle_or_malformed())
    )
    return with_run_and_roll(
        number_lines(
            materialized_df.filter(is_lifecycle_or_malformed()), materialized_df
        )
    )


def is_lifecycle_or_malformed() -> Column:
    """Return a predicate matching parsed lines that are lifecycle events or are malformed."""
    return F.col("kind").isNotNull() | F.col("raw").isNotNull()


def with_run_and_roll(lines_df: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``roll_no``, parsed from the file name, to materialized lines.

    A compacted file supersedes the run's other files up to and including its ``roll_no``, so
    their lines are dropped.
    """
    roll_no, run_id, suffix = (
        F.regexp_extract("file_name", _FILE_NAME, n) for n in (1, 2, 3)
    )
    lines_df = lines_df.withColumns(
        {"run_id": run_id, "roll_no": null_to_zero(roll_no.try_cast("bigint"))}
    )
    is_compacted = F.col("file_name").endswith(_COMPACTED) & (suffix == _COMPACTED)
    sort_key = F.struct("roll_no", is_compacted.alias("is_compacted"))
    latest_compactions_df = (
        lines_df.filter(is_compacted)
        .groupBy("run_id")
        .agg(F.max(sort_key).alias("_start"))
    )
    is_current = F.col("_start").isNull() | (sort_key >= F.col("_start"))
    return (
        lookup(lines_df, latest_compactions_df, ["run_id"])
        .filter(is_current)
        .drop("_start")
    )


def parse_event_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed event columns.

    ``kind`` is null unless the line is a lifecycle event. Truncated or invalid JSON and lifecycle
    events without a timestamp are treated as malformed and keep their text in ``raw``. Complete
    lines for task and other events, which make up most of a log, are not parsed.
    """
    line = F.col("line")
    looks_complete = line.startswith("{") & line.endswith("}")
    text = F.when(~looks_complete | _may_contain(*EVENT_NAMES.values()), line)
    is_invalid_json = F.col("text").isNotNull() & ~F.col("is_object")
    is_malformed = is_invalid_json | (
        F.col("kind").isNotNull() & F.col("time_ms").isNull()
    )
    validation_cols = {
        "kind": F.when(~is_malformed, F.col("kind")),
        "raw": F.when(is_malformed, F.col("text")),
    }
    metric_cols = {
        metric: _sum_accumulators(names) for metric, names in ACCUMULATORS.items()
    }
    return (
        lines_df.withColumn("text", text)
        .select("*", _event_columns())
        .withColumns({**validation_cols, **metric_cols})
        .drop("line", "text", "is_object", "accumulators")
    )


def number_events(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed, materialized lines to lifecycle events and add a 1-based ``seq`` per run."""
    events_df = parsed_df.filter(F.col("kind").isNotNull())
    timeline = Timeline.of(events_df, ["run_id"], _LOG_ORDER)
    return timeline.scan(events_df, seq=row_number()).select(*EVENT_COLUMNS)


def extract_stage_completions(
    lines_df: DataFrame, containing: str | None = None
) -> DataFrame:
    """Return each stage attempt's timing, parent IDs and failure reason, found only in event logs.

    Lines without the substring ``containing`` may be filtered out to avoid parsing them.
    """

    def extract_completion(event: Column) -> Column:
        stage_info = event["Stage Info"]
        return F.struct(
            event["Event"].alias("event"),
            cast_variant(stage_info["Stage ID"], "int").alias("stage_id"),
            cast_variant(stage_info["Parent IDs"], "array<int>").alias("parent_ids"),
            cast_variant(stage_info["Submission Time"], "bigint").alias("submitted_ms"),
            cast_variant(stage_info["Completion Time"], "bigint").alias("completed_ms"),
            stage_info["Failure Reason"].alias("failure_reason"),
        )

    event = parse_json_object(
        F.col("line"), {"Event": "string", "Stage Info": build_struct_ddl(_STAGE_INFO)}
    )
    return (
        lines_df.filter(_may_contain(containing or EVENT_NAMES[STAGE_COMPLETED]))
        .select(
            "run_id",
            *_LOG_ORDER,
            expand_struct(evaluate_once(event, extract_completion)),
        )
        .filter(F.col("event") == EVENT_NAMES[STAGE_COMPLETED])
        .withColumn(
            "wall_ms", non_negative(F.try_subtract("completed_ms", "submitted_ms"))
        )
    )


def _may_contain(*substrings: str) -> Column:
    """Match lines containing any of the substrings, or a Unicode escape that could hide one."""
    return reduce(
        operator.or_, (F.col("line").contains(text) for text in (*substrings, "\\u00"))
    )


@cache
def _event_columns() -> Column:
    # A Stage Info of the wrong type fails the typed parse, so fall back to parsing without it.
    null_stage_info = F.lit(None).cast(_EVENT["Stage Info"])
    untyped_event = parse_json_object(F.col("text"), {**_EVENT, "Stage Info": "string"})
    fallback_event = evaluate_once(
        untyped_event, lambda event: event.withField("`Stage Info`", null_stage_info)
    )
    return expand_struct(
        evaluate_once(
            F.coalesce(parse_json_object(F.col("text"), _EVENT), fallback_event),
            _extract_event_fields,
        )
    )


def _extract_event_fields(event: Column) -> Column:
    def when_kind(value: Column, *kinds: str) -> Column:
        return F.when(event["Event"].isin([EVENT_NAMES[kind] for kind in kinds]), value)

    stage_info = when_kind(event["Stage Info"], STAGE_COMPLETED)
    event_time = F.coalesce(
        when_kind(event["Timestamp"], APP_START, APP_END),
        when_kind(event["Submission Time"], JOB_START),
        when_kind(event["Completion Time"], JOB_END),
        stage_info["Completion Time"],
    )
    job_result = F.try_variant_get(event["Job Result"], "$.Result", "variant")
    return F.struct(
        event.isNotNull().alias("is_object"),
        F.coalesce(*(when_kind(F.lit(kind), kind) for kind in EVENT_NAMES)).alias(
            "kind"
        ),
        cast_variant(event_time, "bigint").alias("time_ms"),
        cast_variant(when_kind(event["App ID"], APP_START), "string").alias("app_id"),
        cast_variant(when_kind(event["App Name"], APP_START), "string").alias(
            "app_name"
        ),
        cast_variant(when_kind(event["ExitCode"], APP_END), "int").alias("exit_code"),
        cast_variant(when_kind(event["Job ID"], JOB_START, JOB_END), "bigint").alias(
            "job_id"
        ),
        cast_variant(when_kind(event["Stage IDs"], JOB_START), "array<int>").alias(
            "stage_ids"
        ),
        cast_variant(when_kind(job_result, JOB_END), "string").alias("job_result"),
        cast_variant(stage_info["Stage ID"], "int").alias("stage_id"),
        cast_variant(stage_info["Stage Attempt ID"], "int").alias("stage_attempt"),
        cast_variant(stage_info["Stage Name"], "string").alias("stage_name"),
        cast_variant(stage_info["Number of Tasks"], "int").alias("num_tasks"),
        when_kind(
            _parse_accumulators(stage_info["Accumulables"]), STAGE_COMPLETED
        ).alias("accumulators"),
    )


def _parse_accumulators(json_col: Column) -> Column:
    """Parse a stage's task metrics into ``names`` and integer ``values`` arrays, in reverse order.

    ``values`` is padded with a leading 0, so a missing name (``array_position`` 0) resolves to 0.
    """

    def unzip_entries(entries: Column) -> Column:
        values = F.transform(
            entries["Value"],
            lambda value: null_to_zero(cast_json_text(value, "bigint")),
        )
        padded_values = F.concat(F.array(F.lit(0)), values)
        return F.struct(entries["Name"].alias("names"), padded_values.alias("values"))

    # A single non-object entry fails the whole array, so fall back to parsing each entry separately.
    entry_schema = "struct<Name: string, Value: string>"
    fallback_entries = F.transform(
        F.from_json(json_col, "array<string>"),
        lambda entry: F.from_json(entry, entry_schema),
    )
    parsed_entries = F.coalesce(
        F.from_json(json_col, f"array<{entry_schema}>"), fallback_entries, F.array()
    )
    metrics = F.filter(
        parsed_entries, lambda entry: entry["Name"].startswith(ACCUMULATOR_PREFIX)
    )
    return evaluate_once(F.reverse(metrics), unzip_entries)


def _sum_accumulators(names: list[str]) -> Column:
    def get_last_value(name: str) -> Column:
        position = F.array_position("accumulators.names", ACCUMULATOR_PREFIX + name)
        return F.get("accumulators.values", position)

    return reduce(F.try_add, map(get_last_value, names))
