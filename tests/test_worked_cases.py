"""Tests for reports against a small synthetic archive with hand-computed expected rows."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from runlens.jobs.screening import validate_landed_lines
from runlens.model import (
    APP_END,
    APP_START,
    APPLICATION,
    RAW_EVENT_SCHEMA,
    JOB,
    JOB_END,
    JOB_START,
    STAGE,
    STAGE_COMPLETED,
)
from runlens.operators.capture import RECORD_BUILDERS, all_records, enrich_events
from runlens.plans import capture, cost, recent, runs, trends, upkeep
from runlens.reports.cost import task_sizing
from runlens.reports.sketches import approx_stage_percentiles
from runlens.reports.trends import stage_run_time_outliers, stage_scaling_fit
from runlens.scratch import materialize
from runlens.sources.archive import (
    DRIVER_LOG_SCHEMA,
    EVENT_LOG_SCHEMA,
    LANDING_SCHEMA,
    Archive,
)
from tests.builders import (
    NEW_YEAR_MS,
    make_arrow_table,
    at,
    make_stage_completion,
    metrics,
    make_records,
    run,
)
from tests.compare import as_tuples, assert_same_table, sorted_rows

DAY, NOW = 86_400_000, 30 * 86_400_000
SCAN, JOIN = "scan at a.py:1", "join at a.py:9"


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_stage_failure_json(reason: str | None, start_ms: int, end_ms: int) -> str:
    stage_info = {
        "Failure Reason": reason,
        "Submission Time": start_ms,
        "Completion Time": end_ms,
    }
    return json.dumps(
        {"Event": "SparkListenerStageCompleted", "Stage Info": stage_info}
    )


def make_job_json(job_id: object, status: str, offset_ms: int) -> str:
    fields = {
        "status": status,
        "duration_ms": "10",
        "created_at": NEW_YEAR_MS + offset_ms,
    }
    return json.dumps({"spark_app_id": "a2", "spark_job_id": job_id, **fields})


APPLICATIONS = rows_to_dicts(
    """spark_app_id app_name start_time end_time duration_ms total_jobs total_input_bytes
    total_shuffle_write_bytes success_flag created_at""",
    ("a1", "etl", at(0), at(1000), 1000, 0, 100, 50, True, at(1000)),
    ("a2", "etl", at(0), at(2000), 1500, 0, 100, 350, False, at(2000)),
    ("a3", "etl", None, at(3000), 500, 0, None, 9, False, at(NOW - 3_600_000)),
    ("b1", "adhoc", at(0), at(2500), 2500, 1, 524_288, 0, True, at(NOW + 1)),
    (None, None, None, None, None, -1, 1, 1, None, None),
)
JOBS = rows_to_dicts(
    "spark_app_id spark_job_id status duration_ms created_at",
    *[("a2", 0, "SUCCEEDED", 10, at(10))] * 2,
    ("a2", 3, "FAILED", 30, at(30)),
    ("a3", 1, "failed", 20, at(30)),
    ("ghost", 0, "FAILED", 5, at(40)),
)
STAGES = rows_to_dicts(
    """spark_app_id spark_job_id stage_id stage_attempt stage_name num_tasks executor_run_time
    input_bytes output_bytes shuffle_write_bytes memory_spilled disk_spilled created_at""",
    ("a2", 0, 0, 0, SCAN, 4, 100, 10, 400, None, None, None, at(1)),
    ("a2", 3, 1, 0, JOIN, 2, 200, None, None, 7, 30, 3, at(2)),
    ("a2", 3, 1, 1, JOIN, 2, 300, None, None, None, -5, None, at(2)),
    ("a3", 1, 0, 0, SCAN, 1, 150, 20, 64 << 20, None, 10, None, at(7 * DAY)),
    ("a3", 9, 1, 0, None, 1, 40, None, None, None, None, None, at(4)),
    ("ghost", None, 0, 0, SCAN, 1, 50, None, None, None, None, None, at(21 * DAY)),
)
EVENTS = run(
    "r",
    (APP_START, 0, {"app_id": "x"}),
    (JOB_START, 10, {"job_id": 0, "stage_ids": [0, 1, 1]}),
    make_stage_completion(20, 0, metrics=metrics(1)),
    (JOB_END, 30, {"job_id": 0}),
    (JOB_START, 40, {"job_id": 1, "stage_ids": [0, 2]}),
    make_stage_completion(50, 2, metrics=metrics(2)),
    (APP_END, 100, {}),
    (JOB_END, 90, {"job_id": 1}),
    make_stage_completion(120, 1, metrics=metrics(4)),
) + run("s", (APP_START, 0, {"app_id": "x"}), make_stage_completion(5, 0))
FAILURES = [
    ("r", make_stage_failure_json("Task 17 lost\nat line 3", 10, 50)),
    ("s", make_stage_failure_json("Task 2 lost", 90, 70)),
    ("s", make_stage_failure_json(None, 0, 99)),
]
LANDING_LINES = [
    make_job_json(0, "SUCCEEDED", 10),
    make_job_json(0, "FAILED", 400),
    make_job_json(7, "FAILED", 1200),
    make_job_json("seven", "FAILED", 0),
]
LOG_ENTRIES = [
    ("APP_START", {"app_id": "open", "app_name": "later", "time": 9}),
    ("APP_START", {"app_id": "open", "app_name": "first", "time": 5}),
    *[
        (
            "JOB",
            {"spark_app_id": "open", "spark_job_id": 0, "created_at": NEW_YEAR_MS + 7},
        )
    ]
    * 2,
    ("APP_START", {"app_id": "done", "time": 1}),
    ("APPLICATION", {"spark_app_id": "done"}),
]

EXPECTED_ORDER = {
    recent.recent_applications: ("spark_app_id", ["b1", "a3", "a2", "a1", None]),
    recent.recent_jobs: ("duration_ms", [5, 30, 20, 10, 10]),
    recent.recent_stages: ("executor_run_time", [50, 150, 40, 200, 300, 100]),
}

EXPECTED = {
    recent.application_summary: [("b1", "adhoc", 2.5, 1, None, 0.5, None, at(NOW + 1))],
    capture.events_after_app_end: [
        ("r", 8, JOB_END, 7, -10, 0),
        ("r", 9, STAGE_COMPLETED, 7, 20, 4),
    ],
    runs.unfinished_jobs: [("r", 1, 5, NEW_YEAR_MS + 40, 2, 60, True)],
    runs.skipped_stages: [("r", 2, 0, 2, 0, 1, 1), ("r", 5, 1, 2, 1, 1, 0)],
    runs.running_application_totals: [
        ("r", 3, NEW_YEAR_MS + 20, 1, 1, 1, 750_000, 1024, 512, 7, 9, 11, 6),
        ("r", 6, NEW_YEAR_MS + 50, 2, 2, 3, 2_250_000, 3072, 1536, 21, 27, 33, 18),
        ("s", 2, NEW_YEAR_MS + 5, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    runs.stage_failure_reasons: [("Task # lost", 2, 2, 40, 70)],
    upkeep.orphan_metric_records: [
        ("a3", 0, 0, 1, at(4)),
        ("ghost", 1, 1, 0, at(21 * DAY)),
    ],
    upkeep.merge_conflicts: [("job", "jobs.jsonl", 2, "a2", "status,created_at")],
    upkeep.capture_collisions: [("stage", "x", 1, 1, 1)],
    upkeep.metric_quality_checks: [
        ("application", "null_key", 5, 1),
        ("application", "null_created_at", 5, 1),
        ("application", "negative_value", 5, 1),
        ("application", "unknown_start", 5, 2),
        ("application", "duration_mismatch", 5, 1),
        ("job", "null_key", 5, 0),
        ("job", "null_created_at", 5, 0),
        ("job", "negative_value", 5, 0),
        ("job", "unknown_start", 5, 5),
        ("job", "duration_mismatch", 5, 0),
        ("job", "unknown_status", 5, 1),
        ("stage", "null_key", 6, 0),
        ("stage", "null_created_at", 6, 0),
        ("stage", "negative_value", 6, 1),
    ],
    upkeep.missing_job_ids: [("a2", 1, 2, 2), ("a3", 0, 0, 1)],
    upkeep.landing_lag: [("job", date(2024, 1, 1), 3, 1, 600, 990, 990)],
    upkeep.unfinished_logged_applications: [("open", "first", 5, 1, 0, at(7))],
    cost.job_resource_rollup: [
        ("a2", 0, "SUCCEEDED", 10, 1, 1, 100, 0, 10, 400, 0, 0, 0, 0),
        ("a2", 3, "FAILED", 30, 1, 2, 500, 0, 0, 0, 0, 7, 25, 3),
        ("a3", 1, "failed", 20, 1, 1, 150, 0, 20, 64 << 20, 0, 0, 10, 0),
        ("ghost", 0, "FAILED", 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    cost.failed_job_cost: [("etl", 3, 1, 1 / 3, 750, 500), (None, 1, 1, 1.0, 0, 0)],
    cost.shuffle_amplification: [
        ("etl", 2, 200, 400, 2.0, 1),
        ("adhoc", 1, 524_288, 0, 0.0, 2),
    ],
    cost.spill_hotspots: [(JOIN, 2, 1, 30, 3, 1, 0.75), (SCAN, 3, 1, 10, 0, 2, 1.0)],
    cost.small_file_writers: [(SCAN, 2, 1, 4, 1)],
    cost.call_site_costs: [
        ("a.py", "scan", 3, 3, 300, 0, 10),
        ("a.py", "join", 2, 1, 500, 7, 25),
        (None, None, 1, 1, 40, 0, 0),
    ],
    trends.failure_streaks: [("etl", "a2", 2, at(2000), at(3000), None)],
    trends.compare_latest_runs: [
        ("etl", SCAN, "a2", "a3", 100, 150, 50),
        ("etl", JOIN, "a2", "a3", 500, None, -500),
        ("etl", None, "a2", "a3", None, 40, 40),
    ],
    trends.stage_week_over_week: [
        (JOIN, date(2024, 1, 1), 2, 250.0, 0, None, None),
        (SCAN, date(2024, 1, 1), 1, 100.0, 10, None, None),
        (SCAN, date(2024, 1, 8), 1, 150.0, 20, 100.0, 1.5),
        (SCAN, date(2024, 1, 22), 1, 50.0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("worked")
    log_lines = [
        f"[SPARK_METRICS][{tag}] {json.dumps(record)}" for tag, record in LOG_ENTRIES
    ]
    landing_rows = [
        ("jobs.jsonl", n, at(1000), line) for n, line in enumerate(LANDING_LINES, 1)
    ]
    failure_rows = [
        (run_id, "log", 1, n, line) for n, (run_id, line) in enumerate(FAILURES, 1)
    ]
    tables = {
        APPLICATION.table: (APPLICATIONS, APPLICATION.schema),
        JOB.table: (JOBS, JOB.schema),
        STAGE.table: (STAGES, STAGE.schema),
        "lifecycle_events": (EVENTS + EVENTS[::2], RAW_EVENT_SCHEMA),
        "event_log_lines": (failure_rows, EVENT_LOG_SCHEMA),
        "driver_log_lines": (
            [("log", *line) for line in enumerate(log_lines, 1)],
            DRIVER_LOG_SCHEMA,
        ),
        "landing_applications": ([], LANDING_SCHEMA),
        "landing_jobs": (landing_rows, LANDING_SCHEMA),
        "landing_stages": ([], LANDING_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), archive_dir / f"{name}.parquet")
    return str(archive_dir)


def make_stage_attempts(spark, columns: str, *rows: tuple):
    defaults = {
        "spark_app_id": "a",
        "stage_attempt": 0,
        "stage_name": SCAN,
        "num_tasks": 1,
    }
    stages = (
        {**defaults, "stage_id": n, **row}
        for n, row in enumerate(rows_to_dicts(columns, *rows))
    )
    return make_records(spark, STAGE, *stages)


@pytest.mark.parametrize("plan", EXPECTED_ORDER, ids=lambda plan: plan.__name__)
def test_recent_records_are_sorted_newest_first(spark, folder, plan):
    column, expected_values = EXPECTED_ORDER[plan]
    assert plan(spark, folder).toArrow()[column].to_pylist() == expected_values


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_report_returns_expected_rows(spark, folder, plan):
    assert sorted_rows(plan(spark, folder)) == sorted_rows(EXPECTED[plan])


def test_validation_writes_valid_records_and_reports_errors(spark, folder, tmp_path):
    result = validate_landed_lines(
        Archive(spark, folder).landings, str(tmp_path / "screened")
    )
    valid_df = spark.read.parquet(str(tmp_path / "screened" / "jobs"))
    assert sorted_rows(valid_df.select("line_no", "spark_job_id")) == [
        (1, 0),
        (2, 0),
        (3, 7),
    ]
    assert as_tuples(result.errors.select("line_no", "reason")) == [(4, "bad_value")]


def test_outlier_score_uses_median_absolute_deviation_of_log_run_time(spark):
    stages_df = make_stage_attempts(
        spark, "executor_run_time", *((2**n - 1,) for n in (0, 1, 2, 3, 20))
    )
    assert as_tuples(stage_run_time_outliers(stages_df)) == [
        ("a", 4, 0, SCAN, 2**20 - 1, 3.0, pytest.approx(18 / 1.4826))
    ]


def test_large_bigint_values_do_not_overflow_or_lose_precision(spark):
    sizes = 2**61 + 1, 2**62 + 1, 2**63 - 1
    columns = "input_bytes shuffle_read_bytes executor_run_time"
    stages_df = make_stage_attempts(
        spark, columns, *((size, size, size // 4 | 1) for size in sizes)
    )
    buckets_df = task_sizing(make_records(spark, APPLICATION), stages_df).select(
        "bucket_mb"
    )
    assert sorted(as_tuples(buckets_df)) == [(2**42,), (2**43,)]
    assert stage_scaling_fit(stages_df).first().exponent == pytest.approx(1)
    assert as_tuples(approx_stage_percentiles(stages_df)) == [
        (SCAN, 3, 2**60 + 1, 2**61 - 1, 2**61 - 1)
    ]


def test_single_pass_records_match_per_entity_builders(spark, odd_dir):
    events_df = Archive(spark, odd_dir).events
    records_by_entity = all_records(materialize(enrich_events(events_df)))
    for entity, build_records in RECORD_BUILDERS.items():
        assert_same_table(records_by_entity[entity], build_records(events_df))
