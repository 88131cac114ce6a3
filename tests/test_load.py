"""Test the loaders and their recovery after an interruption. The invalid lines are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from unittest import mock

import pytest

from runlens.jobs.daily_usage import DailyStageUsage
from runlens.jobs.load import load_driver_logs, load_landing_folder, preview_tables
from runlens.model import APPLICATION, JOB, STAGE
from runlens.session import settings
from runlens.sinks.upsert import UpsertTable
from runlens.sinks.warehouse import Warehouse
from runlens.sources import landing
from runlens.streaming.load import load_incremental, read_journal
from runlens.streaming.runner import StreamOptions
from tests.builders import at, make_records, stopped_at, write_lines
from tests.compare import as_tuples, sorted_rows

DAY_MS = 86_400_000


def make_job(job_id: int | None, **fields: object) -> dict:
    return {"spark_app_id": "a", "spark_job_id": job_id, **fields}


def make_stage(stage_id: int, **fields: object) -> dict:
    return {"spark_app_id": "a", "stage_id": stage_id, "stage_attempt": 0, **fields}


def stored_jobs(warehouse: Warehouse) -> list[tuple]:
    return sorted_rows(warehouse.read(JOB).select("spark_job_id", "status"))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing [1]"


def test_load_inserts_one_record_per_new_key(spark, warehouse, folder):
    warehouse.append(
        JOB,
        make_records(spark, JOB, *[make_job(0, status="stored")] * 2, make_job(None)),
    )
    write_lines(
        folder / "jobs.jsonl",
        make_job(0, status="new"),
        "",
        make_job(1, status="no time"),
        "{",
    )
    write_lines(
        folder / "jobs {2}.jsonl",
        make_job(1, status="later", created_at=2),
        make_job(1, status="tie, greater", created_at=1),
        make_job(1, status="tie", created_at=1),
        make_job(1, created_at=1),
        make_job(None),
    )
    write_lines(folder / "stages.jsonl")

    assert sorted_rows(load_landing_folder(warehouse, str(folder))) == [
        ("application", 0, 0, 0, 0, 0, 0),
        ("job", 8, 2, 5, 1, 0, 4),
        ("stage", 0, 0, 0, 0, 0, 0),
    ]
    assert stored_jobs(warehouse) == [
        (0, "stored"),
        (0, "stored"),
        (1, "tie"),
        (None, None),
    ]
    assert sorted_rows(warehouse.read_quarantine().drop("source")) == [
        ("JOB", 4, "malformed", None, "{"),
        ("JOB", 5, "null_key", "spark_job_id", json.dumps(make_job(None))),
    ]
    assert len(list(folder.glob("jobs*.jsonl.*.loaded"))) == 2
    assert landing.pending_files(spark, str(folder), JOB) == []


def test_loads_boundary_values_of_each_type(warehouse, folder):
    timestamps = {
        "start_time": "0001-01-01T00:00:00Z",
        "created_at": "9999-12-31T23:59:59.999999Z",
    }
    write_lines(
        folder / "jobs.jsonl",
        *(make_job(n, duration_ms=2**63 - 1, **timestamps) for n in range(2)),
    )
    assert as_tuples(load_landing_folder(warehouse, str(folder), [JOB])) == [
        ("job", 2, 0, 0, 2, None, 2)
    ]
    stored_rows = as_tuples(warehouse.read(JOB).select("duration_ms", *timestamps))
    assert (
        stored_rows
        == [(2**63 - 1, *map(datetime.fromisoformat, timestamps.values()))] * 2
    )


def test_scanning_missing_folder_returns_empty_dataframe(spark, folder):
    result_df = landing.scan_metrics_jsonl(spark, str(folder), STAGE)
    assert result_df.dtypes == [
        (name, data_type) for name, data_type, _ in STAGE.fields
    ]
    assert result_df.isEmpty()


def test_scans_single_file_with_any_name(spark, folder):
    for lines, expected_count in [([], 0), ([make_job(0), "oops", make_job(0)], 2)]:
        file = write_lines(folder / f"export-{expected_count}.txt", *lines)
        assert (
            landing.scan_metrics_jsonl(spark, str(file), JOB).count() == expected_count
        )


def test_line_numbers_are_preserved_across_file_splits_and_carriage_returns(
    spark, warehouse, folder
):
    lines = [
        json.dumps(make_job(job_id, status="a_b")).replace("a_b", "a\rb")
        for job_id in range(200)
    ]
    lines[149], lines[170] = "oops", ""
    write_lines(folder / "jobs.jsonl", *(f"{line}\r" for line in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        load_landing_folder(warehouse, str(folder), [JOB])
    assert as_tuples(warehouse.read_quarantine().select("position", "raw")) == [
        (150, "oops")
    ]
    assert [status for _, status in stored_jobs(warehouse)] == ["a\rb"] * 198
    assert [df.count() for df in preview_tables(warehouse).values()] == [0, 10, 0]


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (Warehouse, "append", lambda _, entity, __: entity is STAGE),
        (landing, "retire", lambda *_: True),
    ],
    ids=["between entities", "before retiring"],
)
def test_interrupted_load_completes_on_retry(warehouse, folder, owner, method, when):
    files = [
        write_lines(folder / "applications.jsonl", {"spark_app_id": "a"}, "oops"),
        write_lines(folder / "stages.jsonl", make_stage(0), make_stage(1)),
    ]
    with stopped_at(owner, method, when):
        load_landing_folder(warehouse, str(folder))
    assert all(file.exists() for file in files)
    assert warehouse.read(APPLICATION).count() == 1

    load_landing_folder(warehouse, str(folder))
    assert [df.count() for df in warehouse.read_all().values()] == [1, 0, 2]
    assert warehouse.read_quarantine().count() == 1


def test_lines_appended_during_load_are_ingested_by_next_load(warehouse, folder):
    file = write_lines(folder / "jobs.jsonl", make_job(0))
    with mock.patch.object(
        Warehouse, "quarantine", lambda *_: write_lines(file, make_job(0), make_job(1))
    ):
        load_landing_folder(warehouse, str(folder), [JOB])
    assert file.exists()
    load_landing_folder(warehouse, str(folder), [JOB])
    assert stored_jobs(warehouse) == [(0, None), (1, None)]
    assert not file.exists()


def test_loading_driver_logs_is_idempotent(warehouse, tmp_path):
    write_lines(
        tmp_path / "logs" / "run-1" / "stdout.log",
        "INFO starting",
        f"[SPARK_METRICS][JOB] {json.dumps(make_job(0, duration_ms=40))}",
        "[SPARK_METRICS][STAGE] {",
        "",
        "[SPARK_METRICS][ERROR] onJobEnd: null",
        "[SPARK_METRICS][APP_START] {}",
    )
    first_summary, second_summary = (
        load_driver_logs(warehouse, str(tmp_path / "logs")) for _ in range(2)
    )
    assert sorted_rows(first_summary)[1:] == [
        ("job", 1, 0, 0, 1, 40, 1),
        ("stage", 1, 1, 0, 0, 0, 0),
    ]
    assert sorted_rows(second_summary)[1] == ("job", 1, 0, 1, 0, 0, 1)
    quarantined_df = warehouse.read_quarantine().select("position", "origin", "reason")
    assert sorted_rows(quarantined_df) == [
        (3, "STAGE", "malformed"),
        (5, "onJobEnd", "null"),
        (6, "APP_START", "null_key"),
    ]


def test_incremental_load_processes_each_file_once_and_resumes(
    spark, warehouse, folder, tmp_path
):
    options = StreamOptions(str(tmp_path / "checkpoint"))

    def load(day: int) -> None:
        load_incremental(
            warehouse, str(folder), options, date(2024, 1, day)
        ).awaitTermination()

    load(1)
    write_lines(
        folder / "jobs-1.jsonl", make_job(0, status="first", created_at=9), "oops"
    )
    with stopped_at(Warehouse, "quarantine", lambda *_: True):
        load(2)
    load(3)
    backdated_file = write_lines(
        folder / "jobs-0.jsonl", make_job(0, status="older", created_at=1), make_job(1)
    )
    os.utime(backdated_file, (1e9, 1e9))
    load(4)
    load(5)

    assert stored_jobs(warehouse) == [(0, "first"), (1, None)]
    assert warehouse.read_quarantine().count() == 1
    assert sorted_rows(
        read_journal(spark, options).select("spark_job_id", "load_date")
    ) == [
        (0, date(2024, 1, 2)),
        (1, date(2024, 1, 4)),
    ]


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (Warehouse, "append", lambda *_: True),
        (UpsertTable, "upsert", lambda _, version, __: version == 1),
    ],
    ids=["before the insert", "after the insert"],
)
def test_daily_summary_does_not_double_count(
    spark, warehouse, folder, owner, method, when
):
    usage = DailyStageUsage(warehouse, str(folder.parent / "usage"))
    stored_rows = [
        make_stage(day, executor_run_time=1, created_at=at(day * DAY_MS))
        for day in (0, 1)
    ]
    warehouse.append(STAGE, make_records(spark, STAGE, *stored_rows))
    late_arriving_df = make_records(
        spark,
        STAGE,
        make_stage(0),
        make_stage(2, executor_run_time=10, created_at=at(5)),
    )
    with stopped_at(owner, method, when):
        usage.load(late_arriving_df)

    write_lines(
        folder / "stages.jsonl", make_stage(2), make_stage(3, executor_run_time=100)
    )
    load_landing_folder(warehouse, str(folder), [STAGE], usage.append)
    assert warehouse.read(STAGE).count() == 4
    assert sorted_rows(usage.read()) == [
        (None, None, 1, 1, 100, 0, 0),
        (date(2024, 1, 1), None, 2, 1, 11, 0, 0),
        (date(2024, 1, 2), None, 1, 0, 1, 0, 0),
    ]
