"""Test that a job's joins, sorts and scans are partitioned by input size. Events are synthetic."""

from __future__ import annotations

from hashlib import sha512

import pytest
from pyspark.sql import functions as F

from runlens.jobs.backfill import backfill_from_events
from runlens.model import APP_START, STAGE
from runlens.operators.capture import stage_metrics
from runlens.session import settings, size_tasks_for
from runlens.sources.events import read_events
from tests.builders import make_stage_completion, metrics, run, write_events
from tests.compare import sorted_rows
from tests.test_task_sizes import SMALL_TASK_SETTINGS, max_partition_rows

LARGE_SCALE_SETTINGS = {
    **SMALL_TASK_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
}
MAX_ROWS = 300


def make_run_with_stages(run_id: str, stage_count: int) -> list[dict]:
    """Build a run with incompressible stage names, so that file size scales with row count."""
    names = (sha512(f"{run_id} {n}".encode()).hexdigest() for n in range(stage_count))
    completions = (
        make_stage_completion(n, n, stage_name=name, metrics=metrics(n))
        for n, name in enumerate(names)
    )
    return run(run_id, (APP_START, 0, {"app_id": run_id}), *completions)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Return a folder of eight Parquet files with events from many short runs and one long run."""
    folder = tmp_path_factory.mktemp("events")
    events = [
        event for n in range(200) for event in make_run_with_stages(f"run-{n}", 4)
    ]
    events += make_run_with_stages("long", 800)
    for index in range(8):
        write_events(folder / f"{index}.parquet", events[index::8])
    return str(folder)


def test_task_sizing_keeps_smaller_limits_and_restores_config_on_exit(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with settings(spark, {**SMALL_TASK_SETTINGS, max_bytes_key: "4KB"}):
        original_conf = spark.conf.getAll
        with size_tasks_for(spark.range(150)):
            assert spark.conf.getAll == original_conf
        for row_count, expected_partitions in (1_500, "10"), (15_000, "100"):
            with size_tasks_for(spark.range(row_count)):
                assert [
                    *map(
                        spark.conf.get,
                        (max_bytes_key, advisory_size_key, initial_partitions_key),
                    )
                ] == ["4KB", "19200", expected_partitions]
        assert spark.conf.getAll == original_conf


def test_records_are_inserted_by_small_tasks(spark, source, warehouse):
    events_df = read_events(spark, source)
    with settings(spark, LARGE_SCALE_SETTINGS):
        backfill_from_events(warehouse, events_df)
    stored_df = warehouse.read(STAGE)
    assert max_partition_rows(stored_df, F.input_file_name()) < MAX_ROWS
    assert sorted_rows(stored_df) == sorted_rows(
        stage_metrics(events_df).select(*STAGE.columns)
    )
