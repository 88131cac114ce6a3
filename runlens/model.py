"""Data model for lifecycle events and the three metric record types derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

APP_START = "APP_START"
APP_END = "APP_END"
JOB_START = "JOB_START"
JOB_END = "JOB_END"
STAGE_COMPLETED = "STAGE_COMPLETED"
EVENT_KINDS = (APP_START, JOB_START, STAGE_COMPLETED, JOB_END, APP_END)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


class Field(NamedTuple):
    """One column of a record."""

    name: str
    type: str
    comment: str


@dataclass(frozen=True, kw_only=True)
class RecordType:
    """A record type serialized as JSON Lines."""

    tag: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unlogged: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True, kw_only=True)
class Entity(RecordType):
    """A record type with its own metric table and landing files."""

    name: str
    table: str
    comment: str
    elapsed_column: str

    @property
    def plural(self) -> str:
        """The plural entity name, used as the landing file prefix."""
        return f"{self.name}s"

    @property
    def landing_pattern(self) -> str:
        """The glob pattern for this entity's landing files."""
        return f"{self.plural}*.jsonl"


_METRIC_FIELDS = (
    Field("executor_run_time", "bigint", "Milliseconds that tasks ran for"),
    Field("executor_cpu_time", "bigint", "Nanoseconds that tasks spent on a CPU"),
    Field("input_bytes", "bigint", "Size of the data that tasks scanned"),
    Field("input_records", "bigint", "Rows that tasks scanned"),
    Field("output_bytes", "bigint", "Size of the data that tasks saved"),
    Field("output_records", "bigint", "Rows that tasks saved"),
    Field(
        "shuffle_read_bytes",
        "bigint",
        "Size of the local and remote shuffle blocks fetched",
    ),
    Field("shuffle_read_records", "bigint", "Rows fetched from shuffles"),
    Field("shuffle_write_bytes", "bigint", "Size of the shuffle blocks produced"),
    Field("shuffle_write_records", "bigint", "Rows sent into shuffles"),
    Field("memory_spilled", "bigint", "In-memory size of the data that was spilled"),
    Field("disk_spilled", "bigint", "On-disk size of the data that was spilled"),
)
STAGE_METRICS = tuple(field.name for field in _METRIC_FIELDS)

# Maps each stage metric that is summed per application to its total column.
TOTALS = {
    name: f"total_{name}" for name in STAGE_METRICS if not name.endswith("_records")
}

_APP_ID = Field(
    "spark_app_id", "string", "Id that the cluster manager gave the application"
)
_CREATED_AT = Field("created_at", "timestamp", "When this record was made")

APPLICATION = Entity(
    name="application",
    tag="APPLICATION",
    table="spark_application_metrics",
    comment="One row per application that has ended",
    key=("spark_app_id",),
    elapsed_column="duration_ms",
    fields=(
        _APP_ID,
        Field(
            "app_name", "string", "Name shared by the runs of a recurring application"
        ),
        Field(
            "start_time", "timestamp", "When it started; the epoch if that was not seen"
        ),
        Field("end_time", "timestamp", "When it ended"),
        Field(
            "duration_ms", "bigint", "Milliseconds from start to end; 0 without a start"
        ),
        Field("total_jobs", "bigint", "Jobs that it started"),
        Field(
            "total_stages",
            "bigint",
            "Stage attempts that it completed, retries included",
        ),
        *(
            Field(
                TOTALS[field.name],
                field.type,
                f"{field.comment}, over all stage attempts",
            )
            for field in _METRIC_FIELDS
            if field.name in TOTALS
        ),
        Field("success_flag", "boolean", "False if it exited with a code other than 0"),
        _CREATED_AT,
    ),
)

JOB = Entity(
    name="job",
    tag="JOB",
    table="spark_job_metrics",
    comment="One row per job that has ended",
    key=("spark_app_id", "spark_job_id"),
    elapsed_column="duration_ms",
    unlogged=("num_stages",),
    fields=(
        _APP_ID,
        Field("spark_job_id", "bigint", "Counts from 0 in each application"),
        Field(
            "start_time",
            "timestamp",
            "When it was submitted; its end if that was not seen",
        ),
        Field("end_time", "timestamp", "When it ended"),
        Field("duration_ms", "bigint", "Milliseconds from start to end"),
        Field("num_stages", "bigint", "Stages that it listed, skipped ones included"),
        Field("status", "string", "How it ended: SUCCEEDED or FAILED"),
        _CREATED_AT,
    ),
)

STAGE = Entity(
    name="stage",
    tag="STAGE",
    table="spark_stage_metrics",
    comment="One row per stage attempt that has completed, whether or not it succeeded",
    key=("spark_app_id", "stage_id", "stage_attempt"),
    elapsed_column="executor_run_time",
    unlogged=("spark_job_id",),
    fields=(
        _APP_ID,
        Field("spark_job_id", "bigint", "The job that last listed the stage, if known"),
        Field("stage_id", "int", "Counts from 0 in each application"),
        Field("stage_attempt", "int", "0 for the first try, higher for retries"),
        Field("stage_name", "string", "Usually the call site that defined the stage"),
        Field("num_tasks", "int", "Tasks that the attempt was split into"),
        *_METRIC_FIELDS,
        _CREATED_AT,
    ),
)

ENTITIES = (APPLICATION, JOB, STAGE)

# Logged when an application starts, but not stored in a table.
APP_START_RECORD = RecordType(
    tag="APP_START",
    key=("app_id",),
    fields=(
        Field("app_id", "string", _APP_ID.comment),
        Field("app_name", "string", "The application's name"),
        Field("time", "bigint", "When it started, in epoch milliseconds"),
    ),
)

LOGGED_RECORDS = (APP_START_RECORD, *ENTITIES)

_EVENT_FIELDS = {
    "run_id": "string",
    "seq": "bigint",
    "kind": "string",
    "time_ms": "bigint",
    "app_id": "string",
    "app_name": "string",
    "exit_code": "int",
    "job_id": "bigint",
    "stage_ids": "array<int>",
    "job_result": "string",
    "stage_id": "int",
    "stage_attempt": "int",
    "stage_name": "string",
    "num_tasks": "int",
}
_EVENT_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _EVENT_FIELDS.items()
)

# Raw lifecycle events from producers. Events within a run are ordered only by ``seq``, and rows
# with the same ``run_id`` and ``seq`` are duplicate deliveries of one event.
RAW_EVENT_SCHEMA = f"""{_EVENT_DDL},
    metrics struct<
        executor_run_time: bigint, executor_cpu_time: bigint,
        memory_spilled: bigint, disk_spilled: bigint,
        input: struct<bytes: bigint, records: bigint>,
        output: struct<bytes: bigint, records: bigint>,
        shuffle_read: struct<bytes: bigint, records: bigint>,
        shuffle_write: struct<bytes: bigint, records: bigint>>"""

# Operator input schema. Metrics are flattened, never null for a completed stage, and always
# null for other events.
EVENT_SCHEMA = ", ".join([_EVENT_DDL, *(f"{name} bigint" for name in STAGE_METRICS)])
EVENT_COLUMNS = (*_EVENT_FIELDS, *STAGE_METRICS)

# Header columns are set on every event; detail columns are populated depending on its kind.
EVENT_HEADER_COLUMNS = ("run_id", "seq", "kind", "time_ms")
EVENT_DETAIL_COLUMNS = tuple(
    name for name in EVENT_COLUMNS if name not in EVENT_HEADER_COLUMNS
)
