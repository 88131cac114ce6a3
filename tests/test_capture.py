"""Tests for batch capture, covering an example run with hand-computed results and edge cases."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from runlens.model import APP_END, APP_START, JOB, JOB_END, JOB_START
from runlens.operators import capture
from runlens.reports.recent import stage_performance
from tests.builders import NEW_YEAR_MS, at, make_stage_completion, events, metrics, run
from tests.compare import as_tuples, sorted_rows

EXAMPLE_RUN = run(
    "worked",
    (APP_START, 0, {"app_id": "app-1", "app_name": 'etl "x"\r\nnightly'}),
    (JOB_START, 100, {"job_id": 0, "stage_ids": [0, 1]}),
    make_stage_completion(400, 0, stage_name="scan", metrics=metrics(10)),
    make_stage_completion(700, 0, attempt=1, stage_name="scan", metrics=metrics(20)),
    make_stage_completion(900, 1),
    (JOB_END, 1000, {"job_id": 0, "job_result": "JobSucceeded"}),
    (JOB_START, 1100, {"job_id": 1, "stage_ids": [0, 2]}),
    (JOB_START, 1200, {"job_id": 2, "stage_ids": [3]}),
    (JOB_END, 1500, {"job_id": 3, "job_result": "JobFailed"}),
    (APP_END, 2500, {}),
    make_stage_completion(2600, 2, metrics=metrics(99)),
)


def read_output_lines(output_dir: Path) -> list[str]:
    texts = (part_file.read_bytes().decode() for part_file in output_dir.glob("part-*"))
    return sorted(line for text in texts for line in text.split("\n") if line)


def test_example_run_application_metrics(spark):
    assert as_tuples(capture.application_metrics(events(spark, EXAMPLE_RUN * 2))) == [
        ("worked", 10, "app-1", 'etl "x" nightly', at(0), at(2500), 2500, 3, 3)
        + (30, 22_500_000, 30_720, 15_360, 210, 270, 330, 180, True, at(2500))
    ]


def test_example_run_job_metrics(spark):
    assert sorted_rows(capture.job_metrics(events(spark, EXAMPLE_RUN * 2))) == [
        ("worked", 6, "app-1", 0, at(100), at(1000), 900, 2, "SUCCEEDED", at(1000)),
        ("worked", 9, "app-1", 3, at(1500), at(1500), 0, None, "FAILED", at(1500)),
    ]


def test_example_run_stage_metrics_and_performance_report(spark):
    stages_df = capture.stage_metrics(events(spark, reversed(EXAMPLE_RUN)))
    first_attempt, retry, unnamed_stage = (row[3:] for row in sorted_rows(stages_df))
    expected_metrics = (10, 7_500_000, 10_240, 20, 5_120, 30, 70, 40, 90, 50, 110, 60)
    assert first_attempt == (0, 0, 0, "scan", None, *expected_metrics, at(400))
    assert retry == (
        0,
        0,
        1,
        "scan",
        None,
        *(2 * value for value in expected_metrics),
        at(700),
    )
    assert unnamed_stage == (0, 1, 0, "unknown", None, *[0] * 12, at(900))
    assert as_tuples(stage_performance(stages_df, as_of=at(3000))) == [
        ("scan", 2, 15.0, 210, 330),
        ("unknown", 1, 0.0, 0, 0),
    ]


def test_job_end_matches_latest_start_at_most_once(spark):
    kinds = (JOB_START, JOB_START, JOB_END, JOB_END)
    event_specs = [
        (kind, 10**n, {"job_id": job_id})
        for job_id in (7, None)
        for n, kind in enumerate(kinds)
    ]
    jobs_df = capture.job_metrics(events(spark, run("r", *event_specs)))
    assert sorted_rows(jobs_df.select("seq", "duration_ms")) == [
        (3, 90),
        (4, 0),
        (7, 0),
        (8, 0),
    ]


def test_attributes_stage_to_latest_job_that_lists_it(spark):
    shared_stage_run = run(
        "r",
        make_stage_completion(9, 4),
        (JOB_START, 8, {"job_id": 1, "stage_ids": [4, 4, None]}),
        (JOB_START, 7, {"job_id": 0, "stage_ids": [4]}),
        (JOB_END, 6, {"job_id": 0}),
        make_stage_completion(5, 4),
        make_stage_completion(4, None),
        (JOB_START, 3, {"job_id": None, "stage_ids": [4]}),
        make_stage_completion(2, 4),
    )
    attributed_df = capture.attribute_stages_to_jobs(
        events(spark, shared_stage_run)
    ).select("seq", "spark_job_id")
    assert sorted_rows(attributed_df) == [(1, None), (5, 0), (6, None), (8, None)]


@pytest.mark.parametrize(
    ("exit_code", "succeeded"), [(0, True), (None, True), (137, False)]
)
def test_first_app_end_determines_outcome_when_app_start_is_missing(
    spark, exit_code, succeeded
):
    end_events = run(
        "r", (APP_END, 5, {"exit_code": exit_code}), (APP_END, 1, {"exit_code": 1})
    )
    assert as_tuples(capture.application_metrics(events(spark, end_events))) == [
        (
            "r",
            1,
            "unknown",
            "unknown",
            at(-NEW_YEAR_MS),
            at(5),
            *[0] * 11,
            succeeded,
            at(5),
        )
    ]


def test_metric_lines_escape_only_what_json_requires(spark):
    start_events = run("r", (APP_START, 0, {"app_name": 'a"\\/\t\x1f\x7f é \nz\r'}))
    (line,) = as_tuples(
        capture.build_metric_log(events(spark, start_events)).select("line")
    )[0]
    assert line == (
        '[SPARK_METRICS][APP_START] {"app_id":"unknown",'
        '"app_name":"a\\"\\\\/\\t\\u001F\x7f é  z","time":1704067200000}'
    )


def test_invalid_events_do_not_fail_the_batch(spark):
    overflow_metrics = {"executor_cpu_time": 2**62}
    invalid_run = run(
        "faulty",
        (APP_START, 0, {}),
        (JOB_START, 0, {"job_id": 0, "time_ms": -(2**63)}),
        (JOB_END, 0, {"job_id": 0, "time_ms": 2**63 - 1}),
        ("HEARTBEAT", 0, {}),
        *[make_stage_completion(0, 0, metrics=overflow_metrics)] * 3,
        (APP_END, 1, {}),
    )
    log_df = capture.build_metric_log(events(spark, EXAMPLE_RUN + invalid_run))
    payloads = {
        (run_id, tag): json.loads(line.split(" ", 1)[1])
        for run_id, _, tag, line in as_tuples(log_df)
    }
    assert payloads["worked", "APPLICATION"]["total_executor_run_time"] == 30
    assert payloads["faulty", "APPLICATION"]["total_executor_cpu_time"] is None
    assert payloads["faulty", "JOB"]["duration_ms"] is None
