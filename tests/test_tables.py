"""Tests for table creation, appends, upserts and rewrites."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from runlens.jobs import maintenance
from runlens.model import ENTITIES, JOB, STAGE
from runlens.operators.keys import has_complete_key, merge_records
from runlens.plans.upkeep import create_metric_tables
from runlens.scratch import ScratchDir, materialize, scratch_scope, get_checkpoint_dir
from runlens.session import run_concurrently, settings
from runlens.sinks.upsert import UpsertTable
from runlens.sinks.warehouse import Warehouse
from runlens.sources.archive import Archive
from tests.builders import make_arrow_table, at, make_df, make_records
from tests.compare import as_tuples, assert_same_table, sorted_rows

SAMPLE_JOB = {"spark_app_id": "a", "spark_job_id": 0}


def test_table_descriptions_match_stored_data(spark, odd_dir):
    description_df = create_metric_tables(spark, odd_dir)
    expected = []
    for entity in ENTITIES:
        table = pq.read_table(f"{odd_dir}/{entity.table}.parquet")
        expected += [
            (
                entity.table,
                name,
                position,
                dtype,
                table.num_rows,
                table[name].null_count,
            )
            for position, (name, dtype, _) in enumerate(entity.fields, start=1)
        ]
    assert len(expected) == 44
    assert sorted_rows(description_df.drop("column_comment")) == sorted_rows(expected)
    assert all(
        comment for (comment,) in as_tuples(description_df.select("column_comment"))
    )


def test_declared_schemas_match_sample_tables(spark, sample_dir):
    for entity in ENTITIES:
        sample_df = spark.read.parquet(f"{sample_dir}/{entity.table}.parquet")
        assert sample_df.dtypes == [(name, dtype) for name, dtype, _ in entity.fields]


def test_create_preserves_existing_table_definition_and_rows(spark, warehouse):
    def get_table_ddl() -> str:
        return spark.sql(
            f"SHOW CREATE TABLE {warehouse.namespace}.{JOB.table}"
        ).first()[0]

    warehouse.append(JOB, make_records(spark, JOB, SAMPLE_JOB))
    original_ddl = get_table_ddl()
    replace(warehouse, table_format="json", properties={"team": "other"}).create()
    assert get_table_ddl() == original_ddl
    assert "'runlens.key' = 'spark_app_id,spark_job_id'" in original_ddl
    assert warehouse.read(JOB).count() == 1


def test_namespace_location_and_format_are_configurable(spark, warehouse, tmp_path):
    location = tmp_path / "it's here"
    orc_warehouse = Warehouse(
        spark, f"spark_catalog.{warehouse.namespace}_2", str(location), "orc"
    )
    orc_warehouse.create().insert_new(
        JOB, make_records(spark, JOB, SAMPLE_JOB, SAMPLE_JOB)
    )
    assert list((location / JOB.table).glob("*.orc"))
    assert warehouse.read(JOB).isEmpty()
    assert (
        replace(orc_warehouse, namespace=f"{warehouse.namespace}_3")
        .create()
        .read(JOB)
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="not a plain name"):
        Warehouse(spark, "a`; SELECT 1").create()


def test_uncommitted_files_from_killed_writer_are_not_published(spark, warehouse):
    orphan_dir = Path(
        warehouse.location, JOB.table, "_temporary/0/task_202401010000_0001_m_000000"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([SAMPLE_JOB], JOB.schema),
        orphan_dir / "part-00000-killed.parquet",
    )
    warehouse.insert_new(JOB, make_records(spark, JOB, SAMPLE_JOB))
    assert warehouse.read(JOB).count() == 1


def test_appends_allow_data_skipping_by_time_and_split_skewed_timestamps(
    spark, warehouse
):
    timestamps = [None] * 1500 + [at(n * 7919 % 3000) for n in range(3000)]
    rows = (
        {**SAMPLE_JOB, "spark_job_id": n, "created_at": ts}
        for n, ts in enumerate(timestamps)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.insert_new(JOB, make_records(spark, JOB, *rows))
    files = Path(warehouse.location, JOB.table).glob("*.parquet")
    column_index = JOB.columns.index("created_at")
    file_stats = [
        pq.read_metadata(file).row_group(0).column(column_index).statistics
        for file in files
    ]
    assert len(file_stats) == 8
    assert sum(stats.has_min_max and stats.max > at(2900) for stats in file_stats) == 1
    assert sum(stats.null_count > 0 for stats in file_stats) >= 2


def test_merge_is_idempotent(spark, odd_dir):
    stages_df = Archive(spark, odd_dir).stages
    merged_df = merge_records(
        stages_df, stages_df.filter(F.col("stage_attempt") == 0), STAGE
    )
    assert_same_table(
        merge_records(stages_df.repartition(5), merged_df, STAGE), merged_df
    )


def test_upsert_updates_and_deletes_idempotently(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )

    def make_batch(*pairs: tuple):
        return make_df(spark, pairs, table.schema)

    assert table.read().isEmpty()
    table.upsert(0, make_batch(("a", 0), ("b", 0), ("stale", 0), (None, 0)))
    for _ in range(2):
        table.upsert(
            1, make_batch(("a", 1), (None, 1)), removed=make_batch(("a", 0), ("b", 0))
        )
    assert sorted_rows(table.read()) == [("a", 1), ("stale", 0), (None, 1)]
    table.upsert(2, make_batch(("b", 2)))
    table.upsert(
        3,
        make_batch(("c", 3)),
        make_batch(("a", 1)),
        prune=lambda df: df.filter("value > 0"),
    )
    assert sorted_rows(table.read()) == [("b", 2), ("c", 3), (None, 1)]
    assert all("version=3" in file for file in table.read().inputFiles())
    assert sorted_rows(table.read(2, among=make_batch(("a", 0)).select("key"))) == [
        ("a", 1)
    ]
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(0, make_batch())


def test_compacted_files_are_bounded_disjoint_and_have_statistics(spark, tmp_path):
    timestamps = [None] * 50 + [at(77)] * 300 + [at(n * 37 % 500) for n in range(500)]
    rows = [
        {**SAMPLE_JOB, "stage_name": "n" * 9000, "created_at": ts} for ts in timestamps
    ]
    source_df = make_records(spark, STAGE, *rows)
    compacted_df = maintenance.compact_table(
        source_df, str(tmp_path / "new"), file_rows=150
    )
    assert_same_table(compacted_df, source_df)

    time_ranges = []
    for file in (tmp_path / "new").glob("*.parquet"):
        row_group = pq.ParquetFile(file).metadata.row_group(0)
        stats = {
            name: row_group.column(n).statistics for n, name in enumerate(STAGE.columns)
        }
        assert row_group.num_rows <= 150
        assert stats["spark_app_id"].has_min_max and stats["stage_name"].has_min_max
        time_ranges.append((stats["created_at"].min, stats["created_at"].max))
    time_ranges.sort()
    assert 6 <= len(time_ranges) <= 10
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(time_ranges, time_ranges[1:])
    )


def test_compaction_does_not_overwrite_existing_path(spark, tmp_path):
    pq.write_table(
        make_arrow_table([SAMPLE_JOB], JOB.schema), tmp_path / "jobs.parquet"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.compact_table(spark.read.parquet(str(tmp_path)), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["jobs.parquet"]


def test_compaction_detects_changed_row(spark, tmp_path, monkeypatch):
    source_df, corrupted_df = (
        make_records(spark, JOB, {column: 1})
        for column in ("duration_ms", "num_stages")
    )
    monkeypatch.setattr(maintenance, "_read_back", lambda *_: corrupted_df)
    with pytest.raises(RuntimeError, match="differs from its source"):
        maintenance.compact_table(source_df, str(tmp_path / "new"))


def test_deduplicate_tables_is_idempotent_and_quarantines_null_keys(
    spark, odd_dir, tmp_path
):
    jobs_df = Archive(spark, odd_dir).jobs
    assert not maintenance.deduplicate_tables(
        {JOB: jobs_df}, str(tmp_path / "once")
    ).isEmpty()
    deduped_df = spark.read.parquet(str(tmp_path / "once" / JOB.table))
    assert maintenance.deduplicate_tables(
        {JOB: deduped_df}, str(tmp_path / "twice")
    ).isEmpty()
    quarantined_df = spark.read.parquet(str(tmp_path / "once" / "quarantine"))
    assert quarantined_df.count() == jobs_df.filter(~has_complete_key(JOB)).count() > 0


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = ScratchDir(spark).keep(spark.range(3))
    with ScratchDir(spark) as scratch:
        file, *_ = scratch.keep(spark.range(3)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file
    assert not Path(file.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_scratch_scope_cleans_up_its_tables_on_exit(spark):
    with scratch_scope():
        materialized_dfs = [materialize(spark.range(3))]
        materialized_dfs += run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file:")) for df in materialized_dfs
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(spark.range(3)).count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
