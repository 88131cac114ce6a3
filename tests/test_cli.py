"""End-to-end tests for the CLI, from event capture to reporting."""

from __future__ import annotations

import inspect
from datetime import datetime, timedelta, timezone

import pytest

from runlens.cli import commands
from runlens.cli.reports import REPORTS, Inputs
from runlens.model import APP_END, APP_START, JOB, JOB_END, JOB_START, STAGE
from tests.builders import (
    make_stage_completion,
    metrics,
    make_records,
    run,
    write_events,
    write_lines,
)
from tests.compare import as_tuples


@pytest.fixture
def runlens(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(commands, "build_session", lambda: spark)

    def run_command(*arguments: object) -> str:
        commands.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tables(warehouse):
    return "--namespace", warehouse.namespace, "--location", warehouse.location


@pytest.fixture
def events(tmp_path):
    run_events = run(
        "r",
        (APP_START, 0, {"app_id": "app-1", "app_name": "nightly"}),
        (JOB_START, 1, {"job_id": 0, "stage_ids": [0]}),
        make_stage_completion(2, 0, stage_name="scan", metrics=metrics(10)),
        (JOB_END, 3, {"job_id": 0}),
        (APP_END, 4, {}),
    )
    write_events(tmp_path / "events" / "r.parquet", run_events)
    return tmp_path / "events"


def test_capture_load_compact_and_report_end_to_end(
    spark, runlens, tables, events, tmp_path
):
    runlens("capture-log", events, tmp_path / "log")
    assert "rows_inserted" in runlens("load-logs", tmp_path / "log", *tables)
    runlens("compact", tmp_path / "compact", *tables)
    compacted_args = (
        "--namespace",
        f"{tables[1]}_compact",
        "--location",
        tmp_path / "compact",
    )
    window_args = "--as-of", "2024-01-02", "--lookback-minutes", 24 * 60
    runlens(
        "report",
        "stage_performance",
        *compacted_args,
        *window_args,
        "--output",
        tmp_path / "report",
    )
    assert as_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("scan", 1, 10.0, 70, 110)
    ]


def test_load_prints_row_counts_and_preview(runlens, tables, tmp_path):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "applications.jsonl", {"spark_app_id": "app-9", "created_at": 0}
    )
    assert "application" in runlens("report", "landing_lag", "--landing", landing_dir)
    stdout = runlens("load", landing_dir, *tables)
    assert "rows_read" in stdout and "app-9" in stdout


def test_load_shared_reads_only_files_matching_glob(
    runlens, tables, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for job_id, name in enumerate(["east", "west"]):
        write_lines(
            landing_dir / f"jobs-{name}.jsonl",
            {"spark_app_id": "a", "spark_job_id": job_id},
        )
    assert "rows_read" in runlens(
        "load-shared", landing_dir, "--files", "*-west.*", *tables
    )
    assert as_tuples(warehouse.read(JOB).select("spark_job_id")) == [(1,)]


def test_stream_tables_processes_available_events_and_stops(
    runlens, tables, warehouse, events, tmp_path
):
    runlens("stream-tables", events, *tables, "--checkpoint", tmp_path / "checkpoint")
    assert as_tuples(warehouse.read(STAGE).select("spark_app_id", "spark_job_id")) == [
        ("app-1", 0)
    ]


def test_show_prints_streaming_output_table(runlens, events, tmp_path):
    table_args = tmp_path / "progress", "--table", "progress"
    assert "true" not in runlens("show", *table_args)
    runlens("stream", events, *table_args, "--checkpoint", tmp_path / "checkpoint")
    assert "true" in runlens("show", *table_args)


def test_report_lookback_defaults_to_last_hour(spark, runlens, tables, warehouse):
    now = datetime.now(timezone.utc)
    age_minutes = {"older": 61, "recent": 50, "ahead": -500}
    jobs = (
        {"status": name, "created_at": now - timedelta(minutes=n)}
        for name, n in age_minutes.items()
    )
    warehouse.append(JOB, make_records(spark, JOB, *jobs))
    stdout = runlens("report", "job_status_distribution", *tables)
    assert [name for name in age_minutes if name in stdout] == ["recent", "ahead"]


def test_report_error_names_missing_input_option(runlens, odd_dir):
    assert "start_seq" in runlens("report", "unfinished_jobs", "--archive", odd_dir)
    with pytest.raises(SystemExit, match="--event-logs"):
        runlens("report", "stage_critical_path")


def test_report_inputs_cover_all_required_parameters():
    for report in REPORTS.values():
        for name, parameter in inspect.signature(report).parameters.items():
            assert (
                hasattr(Inputs, name) or parameter.default is not parameter.empty
            ), report
