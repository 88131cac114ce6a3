"""Boundary-case tests for reports, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from runlens.functions.times import MS_PER_HOUR
from runlens.model import APPLICATION, JOB, STAGE
from runlens.reports import cost, recent, timing, trends
from tests.builders import NEW_YEAR_MS, at, make_records
from tests.compare import as_tuples, sorted_rows

MAX_LONG = 2**63 - 1


def make_application(app_id: str = "a", **overrides: object) -> dict:
    return {"spark_app_id": app_id, "app_name": "etl", **overrides}


def span(start_ms: int, end_ms: int) -> dict:
    return {
        "start_time": at(start_ms),
        "end_time": at(end_ms),
        "created_at": at(end_ms),
    }


def jobs(spark, *spans: tuple[int, int]):
    rows = (
        {"spark_app_id": "a", "spark_job_id": n, **span(*bounds)}
        for n, bounds in enumerate(spans)
    )
    return make_records(spark, JOB, *rows)


def stages(spark, *overrides: dict):
    defaults = {"spark_app_id": "a", "stage_id": 0, "stage_name": "map"}
    rows = (
        {**defaults, "stage_attempt": attempt, **row}
        for attempt, row in enumerate(overrides)
    )
    return make_records(spark, STAGE, *rows)


def test_filter_recent_has_exclusive_lower_bound_and_no_upper_bound(spark):
    timestamps = [at(0), at(0.001), at(9 * MS_PER_HOUR), None]
    jobs_df = make_records(spark, JOB, *({"created_at": ts} for ts in timestamps))
    recent_df = recent.filter_recent(
        jobs_df, as_of=at(MS_PER_HOUR).replace(tzinfo=None)
    )
    assert sorted(as_tuples(recent_df.select("created_at"))) == [
        (at(0.001),),
        (at(9 * MS_PER_HOUR),),
    ]


def test_back_to_back_jobs_are_not_concurrent(spark):
    peaks_df = timing.job_concurrency_peaks(
        jobs(spark, (0, 5), (5, 9), (7, 8), (8, 20), (3, 3))
    )
    assert as_tuples(peaks_df) == [("a", 4, 2, at(7))]


def test_idle_time_merges_overlapping_jobs_and_clips_to_application_span(spark):
    applications = make_application(**span(0, 100)), make_application(
        "jobless", **span(0, 7)
    )
    jobs_df = jobs(spark, (-50, 10), (20, 60), (30, 40), (95, 500), (100, 900))
    assert sorted_rows(
        timing.idle_time(make_records(spark, APPLICATION, *applications), jobs_df)
    ) == [
        ("a", 100, 55, 45, 35),
        ("jobless", 7, 0, 7, 7),
    ]


def test_fleet_load_sums_to_total_duration_with_multi_decade_span(spark):
    half_hour = MS_PER_HOUR // 2
    applications_df = make_records(
        spark,
        APPLICATION,
        make_application("old", **span(1 - NEW_YEAR_MS, 0)),
        make_application(
            total_executor_run_time=6 * MS_PER_HOUR, **span(half_hour, 4 * half_hour)
        ),
    )
    hourly_df = timing.hourly_fleet_load(applications_df)
    assert (
        hourly_df.groupBy().sum("application_ms").first()[0]
        == NEW_YEAR_MS - 1 + 3 * half_hour
    )
    assert sorted(as_tuples(hourly_df.filter("busy_cores > 0"))) == [
        (at(0), 1, half_hour, 2.0),
        (at(MS_PER_HOUR), 1, MS_PER_HOUR, 4.0),
    ]


def test_percentiles_are_not_interpolated(spark):
    rows = ({"created_at": at(-1), "duration_ms": 10 * n} for n in range(1, 21))
    assert as_tuples(
        timing.job_duration_percentiles(make_records(spark, JOB, *rows))
    ) == [(date(2023, 12, 31), None, 20, 100, 190, 200, 200)]


def test_exactly_twice_the_baseline_duration_is_not_a_regression(spark):
    runs = (
        make_application(
            str(n), success_flag=True, duration_ms=duration, end_time=at(n)
        )
        for n, duration in enumerate([10, 20, 31])
    )
    assert sorted_rows(
        trends.duration_regressions(make_records(spark, APPLICATION, *runs))
    ) == [
        ("1", "etl", 20, 1, 10.0, 2.0, False),
        ("2", "etl", 31, 2, 15.0, 31 / 15, True),
    ]


def test_task_sizes_are_bucketed_by_powers_of_two(spark):
    sizes = [2**20 - 1, 2**20, 2**22 - 1, 2**22, 2**60 - 1]
    stages_df = stages(
        spark, *({"num_tasks": 3, "input_bytes": 3 * size} for size in sizes)
    )
    buckets_df = cost.task_sizing(make_records(spark, APPLICATION), stages_df).select(
        "bucket_mb"
    )
    assert sorted(as_tuples(buckets_df)) == [(0,), (1,), (2,), (4,), (2**39,)]


def test_quadratic_stage_has_scaling_exponent_two(spark):
    rows = (
        {"shuffle_read_bytes": size, "executor_run_time": size**2}
        for size in (2, 3, 50)
    )
    (fit,) = as_tuples(trends.stage_scaling_fit(stages(spark, *rows)))
    assert fit == pytest.approx(("map", 3, 2.0, 0.0, 1.0))
