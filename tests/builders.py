"""Builders for small test events, records and files. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.model import RAW_EVENT_SCHEMA, STAGE_COMPLETED, Entity
from runlens.sources.events import flatten_metrics

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
NEW_YEAR_MS = 1_704_067_200_000


def at(offset_ms: float) -> datetime:
    """Return the timestamp ``offset_ms`` milliseconds after 2024-01-01 00:00 UTC."""
    return NEW_YEAR + timedelta(milliseconds=offset_ms)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_records(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    """Build a DataFrame of records with the entity's table schema."""
    return make_df(spark, rows, entity.schema)


def make_numbered_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of numbered lines for a single log file."""
    rows = [("run/a.log", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return make_df(spark, rows, "file_name string, line_no bigint, line string")


def metrics(scale: int) -> dict:
    """Return stage metrics as distinct multiples of ``scale``, so tests catch swapped fields."""
    return {
        "executor_run_time": scale,
        "executor_cpu_time": 750_000 * scale,
        "memory_spilled": 11 * scale,
        "disk_spilled": 6 * scale,
        "input": {"bytes": 1024 * scale, "records": 2 * scale},
        "output": {"bytes": 512 * scale, "records": 3 * scale},
        "shuffle_read": {"bytes": 7 * scale, "records": 4 * scale},
        "shuffle_write": {"bytes": 9 * scale, "records": 5 * scale},
    }


def make_stage_completion(
    offset_ms: int, stage_id: int | None, attempt: int = 0, **fields: object
) -> tuple:
    """Build a stage-completed event spec for :func:`run`."""
    return (
        STAGE_COMPLETED,
        offset_ms,
        {"stage_id": stage_id, "stage_attempt": attempt, **fields},
    )


def run(run_id: str, *event_specs: tuple[str, int, dict]) -> list[dict]:
    """Build a run's sequenced events from (kind, milliseconds since ``NEW_YEAR``, fields) specs."""
    return [
        {
            "run_id": run_id,
            "seq": seq,
            "kind": kind,
            "time_ms": NEW_YEAR_MS + offset_ms,
            **fields,
        }
        for seq, (kind, offset_ms, fields) in enumerate(event_specs, start=1)
    ]


def events(spark: SparkSession, raw_events: Iterable[dict]) -> DataFrame:
    """Build an events DataFrame with flattened metrics, as the operators expect."""
    return flatten_metrics(make_df(spark, raw_events, RAW_EVENT_SCHEMA))


def write_events(path: Path, raw_events: Iterable[dict]) -> str:
    """Write events to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(raw_events, RAW_EVENT_SCHEMA), path)
    return str(path)


def write_lines(path: Path, *lines: str | dict) -> Path:
    """Write lines to a text file, serializing dicts as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_bytes("".join(f"{text}\n" for text in texts).encode())
    return path


@contextmanager
def stopped_at(owner: object, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject a failure into calls to ``method`` that match ``when``; assert the block raises it."""
    original = getattr(owner, method)

    def fail_on_match(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_match):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
