"""Tests for live table compaction, retention, and archiving of loaded files."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from runlens.jobs import maintenance
from runlens.jobs.upkeep import compact_live_tables, expire_history, maintain_tables
from runlens.model import APPLICATION, ENTITIES, JOB
from runlens.plans.common_sql import union, utc_date
from runlens.plans.loading_sql import LOAD_JOURNAL
from runlens.plans.upkeep import maintain_live_tables
from runlens.sinks.warehouse import Warehouse
from runlens.sources.landing import pending_files, read_files
from runlens.streaming.load import load_incremental
from runlens.streaming.runner import StreamOptions
from tests.builders import at, make_records, stopped_at, write_lines
from tests.compare import as_tuples, assert_same_table, run_sql, sorted_rows


def make_job(job_id: int, app_id: str | None = "a", **fields: object) -> dict:
    return {"spark_app_id": app_id, "spark_job_id": job_id, **fields}


def job_ids(warehouse: Warehouse) -> list[int]:
    return sorted(
        job_id for (job_id,) in as_tuples(warehouse.read(JOB).select("spark_job_id"))
    )


def test_later_loads_and_sessions_use_compacted_files(spark, warehouse, tmp_path):
    warehouse.append(JOB, make_records(spark, JOB, make_job(0), make_job(0)))
    landing_dir = write_lines(tmp_path / "landing" / "jobs.jsonl", make_job(1)).parent
    with stopped_at(Warehouse, "_point_at", lambda _, table, __: table == JOB.table):
        maintain_tables(warehouse, str(landing_dir))
    write_lines(landing_dir / "jobs.jsonl", make_job(1), make_job(2))
    old_locations = maintain_tables(warehouse, str(landing_dir))

    reopened = replace(warehouse, namespace=f"{warehouse.namespace}_again").create()
    assert job_ids(warehouse) == job_ids(reopened) == [0, 0, 1, 2]
    assert len(warehouse.read(JOB).inputFiles()) == 1
    assert len(list(Path(warehouse.location).glob(f"{JOB.table}.*"))) == 1
    assert old_locations == [
        f"file:{warehouse.location}/{entity.table}" for entity in ENTITIES
    ]


def test_compaction_keeps_original_files_when_verification_fails(
    spark, warehouse, monkeypatch
):
    managed = Warehouse(spark, f"{warehouse.namespace}_managed").create()
    managed.append(JOB, make_records(spark, JOB, make_job(0)))
    original_files = managed.read(JOB).inputFiles()
    monkeypatch.setattr(
        maintenance, "_read_back", lambda source_df, _: source_df.limit(0)
    )
    with pytest.raises(RuntimeError, match="differs from its source"):
        compact_live_tables(managed)
    assert managed.create().read(JOB).inputFiles() == original_files


def test_large_compacted_file_is_splittable(spark, tmp_path):
    hash_exprs = (f"xxhash64(id, {i}) AS metric_{i}" for i in range(12))
    df = spark.range(400_000).selectExpr(
        "timestamp_millis(id) AS created_at", *hash_exprs
    )
    assert maintenance.compact_table(df, str(tmp_path / "new")).count() == 400_000
    (file,) = (tmp_path / "new").glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_files = 40 + sc.defaultParallelism
    for job_id in range(num_files):
        write_lines(tmp_path / f"jobs-{job_id}.jsonl", make_job(job_id))
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        lines_df = read_files(spark, pending_files(spark, str(tmp_path), JOB))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines_df.count() == num_files
    (listing_job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    assert (
        tracker.getStageInfo(listing_job.stageIds[0]).numTasks <= sc.defaultParallelism
    )


def test_expiration_archives_whole_applications_after_partial_failure(
    spark, warehouse, tmp_path
):
    archive = Warehouse(spark, f"{warehouse.namespace}_old", str(tmp_path / "old"))
    applications = (
        {"spark_app_id": app_id, "created_at": at(0)} for app_id in ("a", "active")
    )
    warehouse.append(APPLICATION, make_records(spark, APPLICATION, *applications))
    jobs = [
        make_job(0),
        make_job(0),
        make_job(1, "active", created_at=at(1)),
        make_job(2, "undated"),
    ]
    jobs += [make_job(3, None, created_at=at(0)), make_job(4, None, created_at=at(1))]
    warehouse.append(JOB, make_records(spark, JOB, *jobs))

    expire_args = warehouse, archive, timedelta(seconds=1), at(1000)
    with stopped_at(Warehouse, "rewrite", lambda _, entity, __: entity is JOB):
        expire_history(*expire_args)
    expire_history(*expire_args)
    assert expire_history(*expire_args) == []
    assert (job_ids(warehouse), job_ids(archive)) == ([1, 2, 4], [0, 0, 3])
    assert sorted_rows(archive.read(APPLICATION).select("spark_app_id")) == [("a",)]
    with pytest.raises(ValueError, match="of its own"):
        expire_history(warehouse, warehouse, timedelta(0))


def test_daily_maintenance_archives_all_files_and_inserts_all_new_keys(spark, odd_dir):
    load_date_sql = utc_date("landed_at")
    lines_sql = union(
        ENTITIES, lambda e: f"SELECT '{e.name}' AS entity, * FROM landing_{e.plural}"
    )
    counts_sql = union(
        ENTITIES, lambda e: f"SELECT '{e.name}' AS entity, count(*) n FROM {e.table}"
    )
    as_of_filter = "x.entity = s.entity AND x.load_date <= d.load_date"
    expected_sql = f"""
        WITH lines AS (SELECT *, {load_date_sql} AS load_date FROM ({lines_sql})), added AS ({LOAD_JOURNAL})
        SELECT load_date, entity, 0::BIGINT AS pending_files,
            (SELECT count(DISTINCT (load_date, file_name)) FROM lines x WHERE {as_of_filter})
                AS retired_files,
            (SELECT count(*) FROM lines x WHERE {as_of_filter}) AS retired_lines,
            n + (SELECT count(*) FROM added x WHERE {as_of_filter}) AS row_count, 1::BIGINT AS data_files
        FROM (SELECT DISTINCT load_date FROM lines) d, ({counts_sql}) s"""
    actual_df = maintain_live_tables(spark, odd_dir).drop("recent_rows", "total_ms")
    assert_same_table(actual_df, run_sql(expected_sql, odd_dir))


def test_incremental_load_can_archive_loaded_files(warehouse, tmp_path):
    options = StreamOptions(str(tmp_path / "checkpoint"))
    archive_dir = tmp_path / "archive"
    for job_id in range(2):
        file = write_lines(
            tmp_path / "landing" / f"jobs-{job_id}.jsonl", make_job(job_id)
        )
        query = load_incremental(
            warehouse, str(file.parent), options, archive=str(archive_dir)
        )
        query.awaitTermination()
    deadline = time.monotonic() + 10
    while not list(archive_dir.rglob("jobs-0.jsonl")) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        list(archive_dir.rglob("jobs-0.jsonl"))
        and not (file.parent / "jobs-0.jsonl").exists()
    )
    assert job_ids(warehouse) == [0, 1]
