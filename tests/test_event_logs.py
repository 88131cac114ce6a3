"""Test reading Spark event logs from files. The truncated and mistyped lines are synthetic."""

from __future__ import annotations

import json
import subprocess
import sys

from runlens.jobs.backfill import backfill_from_folder, export_events
from runlens.model import APPLICATION, JOB, STAGE
from runlens.scratch import ScratchDir
from runlens.session import settings
from runlens.sinks.warehouse import Warehouse
from runlens.sources.event_logs import read_event_logs, scan_lifecycle_events
from runlens.sources.events import read_events
from tests.builders import stopped_at, write_lines
from tests.compare import as_tuples, assert_same_table, sorted_rows

WORKLOAD = """
import contextlib, sys
from pyspark.sql import SparkSession

spark = (
    SparkSession.builder.master("local[2]").appName("observed")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", sys.argv[1])
    .config("spark.ui.enabled", "false").getOrCreate()
)
spark.range(1_000_000).selectExpr("id % 10 AS bucket").groupBy("bucket").count().collect()
with contextlib.suppress(Exception):
    spark.range(1).selectExpr("raise_error('on purpose')").collect()
spark.stop()
"""


def make_job_start_event(job_id: object, **fields: object) -> dict:
    return {
        "Event": "SparkListenerJobStart",
        "Job ID": job_id,
        "Submission Time": 5,
        **fields,
    }


def make_stage_completed_event(**stage_info: object) -> dict:
    return {
        "Event": "SparkListenerStageCompleted",
        "Stage Info": {"Completion Time": 9, **stage_info},
    }


def make_accumulator(name: str, value: object) -> dict:
    return {"Name": f"internal.metrics.{name}", "Value": value}


def test_events_are_numbered_across_rolled_files_and_splits(
    spark, tmp_path, any_task_size
):
    for index, roll_no in enumerate([1, 2, 10]):
        job_starts = (
            make_job_start_event(100 * index + line_index) for line_index in range(100)
        )
        write_lines(
            tmp_path / "eventlog_v2_app_1_x" / f"events_{roll_no}_app_1_x", *job_starts
        )
    write_lines(tmp_path / "eventlog_v2_app_1_x" / "appstatus_app_1_x")
    write_lines(
        tmp_path / "local-7.inprogress",
        make_job_start_event(0),
        json.dumps(make_job_start_event(1))[:-9],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        events_df = scan_lifecycle_events(spark, str(tmp_path))
    assert sorted(as_tuples(events_df.select("run_id", "seq", "job_id"))) == [
        *(("app_1_x", job_id + 1, job_id) for job_id in range(300)),
        ("local-7", 1, 0),
    ]


def test_mistyped_value_becomes_null_without_dropping_event(spark, tmp_path):
    write_lines(
        tmp_path / "app",
        make_job_start_event(
            "3", **{"Stage IDs": "none", "App ID": "not for this kind"}
        ),
        make_job_start_event(4.0, **{"Stage IDs": [1, None]}),
        make_job_start_event(5, **{"Submission Time": "5"}),
        json.dumps(make_job_start_event(6, **{"Stage IDs": []})).replace(
            "JobStart", "Job\\u0053tart"
        ),
        make_stage_completed_event(
            **{"Stage Name": 12, "Stage ID": 2**31, "Accumulables": "lost"}
        ),
    )
    events_df = scan_lifecycle_events(spark, str(tmp_path)).orderBy("seq")
    columns = ("job_id", "stage_ids", "app_id", "stage_name", "stage_id", "input_bytes")
    assert as_tuples(events_df.select(*columns)) == [
        (None, None, None, None, None, None),
        (None, [1, None], None, None, None, None),
        (6, [], None, None, None, None),
        (None, None, None, None, None, 0),
    ]


def test_duplicate_accumulator_names_use_last_value(spark, tmp_path):
    accumulators = [
        make_accumulator("executorRunTime", 1),
        make_accumulator("executorRunTime", "2"),
        make_accumulator("executorCpuTime", 3),
        make_accumulator("executorCpuTime", 3.5),
        make_accumulator("shuffle.read.localBytesRead", 10),
        make_accumulator("shuffle.read.remoteBytesRead", 20),
        make_accumulator("updatedBlockStatuses", [{"Block ID": "rdd_1_0"}]),
        {"Name": "executorRunTime", "Value": 99},
    ]
    write_lines(tmp_path / "app", make_stage_completed_event(Accumulables=accumulators))
    columns = (
        "executor_run_time",
        "executor_cpu_time",
        "shuffle_read_bytes",
        "disk_spilled",
    )
    events_df = scan_lifecycle_events(spark, str(tmp_path))
    assert as_tuples(events_df.select(*columns)) == [(2, 0, 30, 0)]


def test_compacted_file_supersedes_rolled_files_up_to_its_index(spark, tmp_path):
    names = ["1_run a+b.compact", "2_run a+b", "2_run a+b.compact", "3_run a+b"]
    for job_id, name in enumerate(names):
        write_lines(
            tmp_path / f"events_{name}",
            {"Event": "Other"},
            make_job_start_event(job_id),
        )
    events_df = scan_lifecycle_events(spark, str(tmp_path)).select(
        "run_id", "seq", "job_id"
    )
    assert sorted_rows(events_df) == [("run a+b", 1, 2), ("run a+b", 2, 3)]


def test_mistyped_stage_info_and_accumulators_do_not_affect_other_fields(
    spark, tmp_path
):
    accumulators = [make_accumulator("executorRunTime", 4), 7, "text", None, [1]]
    lines = make_job_start_event(3, **{"Stage Info": 5}), make_stage_completed_event(
        Accumulables=accumulators
    )
    write_lines(tmp_path / "app", *lines)
    events_df = scan_lifecycle_events(spark, str(tmp_path)).select(
        "job_id", "executor_run_time"
    )
    assert sorted_rows(events_df) == [(3, None), (None, 4)]


def test_non_lifecycle_events_are_counted_but_not_stored(spark, tmp_path):
    task_events = [
        {"Event": "SparkListenerTaskEnd", "Task": task_id} for task_id in range(500)
    ]
    write_lines(
        tmp_path / "app",
        *task_events,
        make_job_start_event(0),
        *task_events,
        "{",
        *task_events,
    )
    with ScratchDir(spark) as scratch:
        lines = read_event_logs(spark, str(tmp_path), scratch)
        assert sorted(as_tuples(lines.select("line_no"))) == [(501,), (1002,)]
        assert spark.read.parquet(*lines.inputFiles()).count() == 3


def test_exporting_growing_log_writes_each_event_once(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "events")
    accumulators = [
        make_accumulator("executorRunTime", 4),
        make_accumulator("output.recordsWritten", 6),
    ]
    lines = [
        json.dumps(event)
        for event in (
            make_job_start_event(0),
            make_stage_completed_event(Accumulables=accumulators),
        )
    ]
    for snapshot in ([lines[0], lines[1][:20]], lines):
        write_lines(log_dir / "events_1_app", *snapshot)
        export_events(spark, str(log_dir), output_dir)
    assert read_events(spark, output_dir).count() == 2
    assert_same_table(
        read_events(spark, output_dir), scan_lifecycle_events(spark, str(log_dir))
    )


def test_interrupted_backfill_completes_on_retry(warehouse, tmp_path):
    log_file = write_lines(
        tmp_path / "logs" / "events_1_crashed",
        {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": 7},
        make_stage_completed_event(**{"Stage ID": 0, "Stage Attempt ID": 0}),
        make_stage_completed_event(**{"Stage ID": 1}),
        '{"Event":"SparkListenerTaskE',
    )
    with stopped_at(Warehouse, "append", lambda _, entity, __: entity is STAGE):
        backfill_from_folder(warehouse, str(log_file.parent))
    backfill_from_folder(warehouse, str(log_file.parent))
    assert [df.count() for df in warehouse.read_all().values()] == [0, 1, 1]
    assert sorted_rows(warehouse.read_quarantine().drop("raw")) == [
        ("EVENT_LOG", f"file:{log_file}", 4, "malformed", None),
        ("STAGE", "crashed", 3, "null_key", "stage_attempt"),
    ]


def test_real_application_log_populates_all_three_tables(warehouse, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    command = [sys.executable, "-c", WORKLOAD, str(log_dir)]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=300)
    backfill_from_folder(warehouse, str(log_dir))

    (application,) = warehouse.read(APPLICATION).collect()
    jobs = warehouse.read(JOB).orderBy("spark_job_id").collect()
    stages = warehouse.read(STAGE).collect()
    assert (application.app_name, application.success_flag) == ("observed", True)
    assert [job.status for job in jobs] == ["SUCCEEDED", "SUCCEEDED", "FAILED"]
    assert (application.total_jobs, application.total_stages) == (
        len(jobs),
        len(stages),
    )
    assert application.total_executor_run_time == sum(
        stage.executor_run_time for stage in stages
    )
    assert sorted(stage.spark_job_id for stage in stages) == [0, 1, 2]
    assert max(stage.input_records for stage in stages) == 1_000_000
    assert (
        application.total_shuffle_read_bytes
        == application.total_shuffle_write_bytes
        > 0
    )
    assert warehouse.read_quarantine().isEmpty()
