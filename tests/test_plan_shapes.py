"""Check that physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.model import JOB_START, STAGE
from runlens.operators.capture import enrich_events
from runlens.operators.frames import lookup
from runlens.operators.keys import deduplicate_by_key, get_new_records
from runlens.plans import capture, cost, loading, recent, runs, timing, trends, upkeep
from runlens.session import DEFAULT_TASK_ROWS, settings, get_max_task_rows
from runlens.sources.archive import Archive
from runlens.sources.events import read_events
from tests.builders import run, write_events


def physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def columns_read(df: DataFrame) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "plan",
    [
        capture.scan_lifecycle_events,
        capture.application_metrics,
        capture.stage_metrics,
        loading.quarantine_errors,
        upkeep.reconcile_application_totals,
        cost.failed_job_cost,
        cost.top_stages_per_application,
        runs.skipped_stages,
        timing.idle_time,
        timing.hourly_fleet_load,
        trends.duration_regressions,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, plan
):
    plan_text = physical_plan(plan(spark, odd_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "plan",
    [capture.job_metrics, capture.stage_metrics, runs.running_application_totals],
)
def test_typical_runs_are_captured_with_one_shuffle(spark, odd_dir, plan):
    assert physical_plan(plan(spark, odd_dir)).count("Exchange") == 1


def test_enriching_all_record_types_adds_no_scans_or_shuffles(
    spark, tmp_path, any_task_size
):
    job_starts = ((JOB_START, n, {"job_id": n, "stage_ids": [n]}) for n in range(200))
    path = write_events(tmp_path / "events.parquet", run("long", *job_starts))
    plan_text = physical_plan(enrich_events(read_events(spark, path)))
    scans, max_shuffles = (
        (1, 1) if get_max_task_rows(spark) == DEFAULT_TASK_ROWS else (3, 7)
    )
    assert (
        plan_text.count("FileScan") == scans
        and plan_text.count("Exchange") <= max_shuffles
    )


def test_stage_performance_pushes_down_filters_and_prunes_columns(spark, odd_dir):
    report_df = recent.stage_performance(spark, odd_dir)
    assert "GreaterThan(created_at" in physical_plan(report_df)
    assert columns_read(report_df) == [
        {
            "stage_name",
            "executor_run_time",
            "shuffle_read_bytes",
            "memory_spilled",
            "created_at",
        }
    ]
    events_plan = physical_plan(recent.stage_performance_from_events(spark, odd_dir))
    assert (
        "GreaterThan(time_ms" in events_plan and "EqualTo(kind,APP_END)" in events_plan
    )
    assert "executor_cpu_time" not in events_plan


def test_each_json_line_is_parsed_once(spark, odd_dir):
    assert (
        physical_plan(loading.normalize_stages(spark, odd_dir)).count("from_json") == 1
    )


def test_keys_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    deduped_df = deduplicate_by_key(Archive(spark, odd_dir).stages, STAGE, "stage_name")
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(deduped_df)
    )
    assert columns_read(deduped_df) == [
        {*STAGE.key, "spark_job_id", "stage_name", "created_at"}
    ]


def test_merge_reads_only_key_columns_from_target(spark, odd_dir, sample_dir):
    new_df = get_new_records(
        Archive(spark, odd_dir).stages, Archive(spark, sample_dir).stages, STAGE
    )
    assert sorted(map(len, columns_read(new_df))) == [3, 3, len(STAGE.columns)]


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        offsets_df = (
            lookup(skewed_df, min_ids_df, ["key"])
            .groupBy("key")
            .agg(F.expr("sum(id - first)"))
        )
        assert len(offsets_df.collect()) == 40_001
    assert "SortMergeJoin(skew=true)" in physical_plan(offsets_df)
