"""Check that capture scales by adding tasks while task size stays bounded. Events are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.jobs import backfill
from runlens.model import APP_END, APP_START, JOB_END, JOB_START
from runlens.operators import capture
from runlens.session import PARTITION_ROWS_SETTING, TASK_ROWS_SETTING, settings
from runlens.sources.events import read_events
from tests.builders import make_stage_completion, run, write_events
from tests.compare import as_tuples, sorted_rows
from tests.test_plan_shapes import physical_plan

SMALL_TASK_SETTINGS = {
    TASK_ROWS_SETTING: "32",
    PARTITION_ROWS_SETTING: "150",
    "spark.sql.shuffle.partitions": "2",
}
SHORT_RUNS, LONG_RUN_JOBS = 400, 400


def make_run_with_jobs(run_id: str, app_id: str, num_jobs: int) -> list[dict]:
    event_specs = [(APP_START, 0, {"app_id": app_id})]
    for n in range(num_jobs):
        job_start = JOB_START, n, {"job_id": n, "stage_ids": [n]}
        event_specs += [
            job_start,
            make_stage_completion(n, n),
            (JOB_END, n + 1, {"job_id": n}),
        ]
    return run(run_id, *event_specs, (APP_END, num_jobs, {}))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Return a directory of events from many short runs and one long run."""
    events_dir = tmp_path_factory.mktemp("events")
    short_run_events = [
        event
        for n in range(SHORT_RUNS)
        for event in make_run_with_jobs(f"run-{n}", f"app-{n}", 1)
    ]
    write_events(
        events_dir / "events.parquet",
        [*short_run_events, *make_run_with_jobs("long", "app-0", LONG_RUN_JOBS)],
    )
    return str(events_dir)


def max_partition_rows(df: DataFrame, partition_col: Column) -> int:
    """Return the largest partition's row count, collecting all columns so none are pruned."""
    partition_ids = [row[-1] for row in as_tuples(df.withColumn("part", partition_col))]
    return max(map(partition_ids.count, set(partition_ids)))


def test_metric_log_is_built_from_bounded_partitions(spark, source):
    events_df = read_events(spark, source)
    expected = sorted_rows(capture.build_metric_log(events_df))
    with settings(spark, SMALL_TASK_SETTINGS):
        assert (
            max_partition_rows(capture.enrich_events(events_df), F.spark_partition_id())
            < 300
        )
        assert sorted_rows(capture.build_metric_log(events_df)) == expected


def test_metric_tables_are_backfilled_from_bounded_partitions(
    spark, source, warehouse, monkeypatch
):
    partition_sizes = []

    def all_records_spy(enriched_df: DataFrame) -> dict:
        partition_sizes.append(max_partition_rows(enriched_df, F.input_file_name()))
        return capture.all_records(enriched_df)

    monkeypatch.setattr(backfill, "all_records", all_records_spy)
    with settings(spark, SMALL_TASK_SETTINGS):
        backfill.backfill_from_events(warehouse, read_events(spark, source))
    assert max(partition_sizes) < 300
    num_keys = SHORT_RUNS + LONG_RUN_JOBS - 1
    assert [df.count() for df in warehouse.read_all().values()] == [
        SHORT_RUNS,
        num_keys,
        num_keys,
    ]


def test_stages_are_matched_to_jobs_in_bounded_partitions(spark, source):
    expected = {(f"run-{n}", f"app-{n}", 0, 0) for n in range(SHORT_RUNS)}
    expected |= {("long", "app-0", n, n) for n in range(LONG_RUN_JOBS)}
    with settings(spark, SMALL_TASK_SETTINGS):
        stages_df = capture.stage_metrics(read_events(spark, source))
        assert max_partition_rows(stages_df, F.spark_partition_id()) < 150
        actual = as_tuples(
            stages_df.select("run_id", "spark_app_id", "spark_job_id", "stage_id")
        )
    assert sorted(actual) == sorted(expected)


def test_deduplication_adds_shuffle_partitions_for_long_run(spark, source):
    with settings(spark, SMALL_TASK_SETTINGS):
        plan_text = physical_plan(capture.stage_metrics(read_events(spark, source)))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*\bseq#.*, (\d+)\), ", plan_text
    )
    assert partition_counts and min(map(int, partition_counts)) >= 5
