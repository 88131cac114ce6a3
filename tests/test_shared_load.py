"""Tests for concurrent loads into the same tables. The malformed lines are synthetic."""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from graphlib import TopologicalSorter
from pathlib import Path

import pytest

from runlens import filesystem
from runlens.jobs.load import load_landing_folder, load_shared
from runlens.model import JOB
from runlens.plans import loading, loading_sql
from runlens.session import run_concurrently
from runlens.sinks import turns as turns_module
from runlens.sinks.turns import AppendCoordinator, writer_label
from tests.builders import make_records, stopped_at, write_lines
from tests.compare import as_tuples, run_sql, sorted_rows
from tests.test_load import make_job, stored_jobs
from tests.test_plan_shapes import physical_plan


def write_landing_jobs(tmp_path: Path, label: str, *job_ids: int) -> str:
    write_lines(
        tmp_path / label / "jobs.jsonl", *(make_job(n, status=label) for n in job_ids)
    )
    return str(tmp_path / label)


def test_concurrent_loads_deduplicate_keys_and_quarantined_rows(
    spark, warehouse, tmp_path
):
    warehouse.append(
        JOB,
        make_records(spark, JOB, *[make_job(0, status="stored")] * 2, make_job(None)),
    )
    folder = write_landing_jobs(tmp_path, "new", 0, 1, 2, 2)
    write_lines(Path(folder) / "jobs-2.jsonl", "{")
    loads = [
        partial(load_shared, warehouse, folder, label, entities=[JOB])
        for label in "abc"
    ]
    inserted = [
        counts.first().rows_inserted for counts in run_concurrently(spark, loads)
    ]
    assert sorted(inserted) == [0, 0, 2]
    assert stored_jobs(warehouse) == [
        *[(0, "stored")] * 2,
        (1, "new"),
        (2, "new"),
        (None, None),
    ]
    assert as_tuples(warehouse.read_quarantine().select("raw")) == [("{",)]


@pytest.mark.parametrize("taken", [2, 3], ids=["same key", "other key"])
def test_load_losing_commit_race_drops_only_conflicting_keys(
    warehouse, tmp_path, monkeypatch, taken
):
    claim = AppendCoordinator._claim
    competing_dirs = [write_landing_jobs(tmp_path, "quick", taken)]

    def claim_after_competing_load(
        coordinator: AppendCoordinator, version: int, staged_batch: str
    ) -> bool:
        if competing_dirs:
            load_shared(warehouse, competing_dirs.pop(), "quick", entities=[JOB])
        return claim(coordinator, version, staged_batch)

    monkeypatch.setattr(AppendCoordinator, "_claim", claim_after_competing_load)
    load_shared(
        warehouse, write_landing_jobs(tmp_path, "slow", 1, 2), "slow", entities=[JOB]
    )
    expected = sorted(({1: "slow", 2: "slow"} | {taken: "quick"}).items())
    assert stored_jobs(warehouse) == expected
    assert (
        sorted_rows(warehouse.read(JOB).select("spark_job_id", writer_label()))
        == expected
    )


@pytest.mark.parametrize("size, broadcasts", [(5, True), (50_000, False)])
def test_only_a_small_load_broadcasts_its_keys(
    warehouse, tmp_path, monkeypatch, size, broadcasts
):
    claim = AppendCoordinator._claim
    competing_dirs = [write_landing_jobs(tmp_path, "quick", *range(size))]
    plans = []

    def claim_after_competing_load(
        coordinator: AppendCoordinator, version: int, staged_batch: str
    ) -> bool:
        if competing_dirs:
            load_shared(warehouse, competing_dirs.pop(), "quick", entities=[JOB])
        return claim(coordinator, version, staged_batch)

    def capture_join_plan(join_fn, left_df, right_df, key):
        result = join_fn(left_df, right_df, key)
        if key == JOB.key:
            result.collect()
            plans.append(physical_plan(result))
        return result

    monkeypatch.setattr(AppendCoordinator, "_claim", claim_after_competing_load)
    for name in ("absent_from", "having_keys_of"):
        monkeypatch.setattr(
            turns_module, name, partial(capture_join_plan, getattr(turns_module, name))
        )
    load_shared(
        warehouse,
        write_landing_jobs(tmp_path, "slow", *range(2, size + 2)),
        "slow",
        entities=[JOB],
    )
    assert ["Broadcast" in plan for plan in plans] == [broadcasts] * 4
    expected = [(n, "quick" if n < size else "slow") for n in range(size + 2)]
    assert sorted(stored_jobs(warehouse)) == expected


@pytest.mark.parametrize("step, winner", [("_claim", "other"), ("_move_in", "dead")])
def test_crashed_load_does_not_block_others_and_can_be_retried(
    warehouse, tmp_path, step, winner
):
    run_load = partial(
        load_shared,
        warehouse,
        write_landing_jobs(tmp_path, "dead", 1, 2),
        "dead",
        entities=[JOB],
    )
    with stopped_at(AppendCoordinator, step, lambda *_: True):
        run_load()
    load_shared(
        warehouse, write_landing_jobs(tmp_path, "other", 2, 3), "other", entities=[JOB]
    )
    run_load()
    assert stored_jobs(warehouse) == [(1, "dead"), (2, winner), (3, "other")]


def test_create_recovers_pending_commit_before_single_writer_load(warehouse, tmp_path):
    with stopped_at(AppendCoordinator, "_move_in", lambda *_: True):
        load_shared(
            warehouse, write_landing_jobs(tmp_path, "dead", 1), "dead", entities=[JOB]
        )
    load_landing_folder(
        warehouse.create(), write_landing_jobs(tmp_path, "lone", 1), [JOB]
    )
    assert stored_jobs(warehouse.create()) == [(1, "dead")]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path, monkeypatch):
    def unchecked_rename(_, path: str, new_path: str) -> None:
        fs, source = filesystem.resolve_path(spark, path)
        fs.rename(source, filesystem.resolve_path(spark, new_path)[1])

    monkeypatch.setattr(filesystem, "rename", unchecked_rename)
    coordinator = AppendCoordinator(spark, str(tmp_path))
    for version in range(3):
        claims = [
            partial(coordinator._claim, version, f"offer-{number}")
            for number in range(8)
        ]
        assert sum(run_concurrently(spark, claims)) == 1


def test_rejects_path_traversal_in_label(warehouse, tmp_path):
    with pytest.raises(ValueError, match="not a plain label"):
        load_shared(
            warehouse, write_landing_jobs(tmp_path, "new", 1), "../new", entities=[JOB]
        )


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir"])
def test_concurrent_daily_loads_are_serializable(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    candidate_table = run_sql(loading_sql.NEW_RECORDS_BY_DAY, data_dir)
    result = loading.load_concurrently(spark, data_dir)
    inserted = as_tuples(result)
    candidates = as_tuples(candidate_table)
    writer_by_key = {row[:5]: row[-1] for row in inserted}
    assert result.columns == candidate_table.column_names
    assert (
        inserted
        and len(inserted) == len(writer_by_key)
        and set(inserted) <= set(candidates)
    )
    assert set(writer_by_key) == {row[:5] for row in candidates}
    predecessors = defaultdict(set)
    for row in candidates:
        if (writer := writer_by_key[row[:5]]) != row[-1]:
            predecessors[row[0], row[-1]].add((row[0], writer))
    TopologicalSorter(predecessors).prepare()
