"""Check that streams match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from runlens.jobs.backfill import export_events
from runlens.model import JOB
from runlens.sinks.upsert import UpsertTable
from runlens.streaming import reports, sessions
from runlens.streaming.runner import StreamOptions
from tests.builders import (
    NEW_YEAR_MS,
    at,
    make_stage_completion,
    run,
    stopped_at,
    write_events,
    write_lines,
)
from tests.compare import as_tuples, sorted_rows

MINUTE_MS = 60_000
DAY_MS = 86_400_000


class StreamHarness:
    """Run a stream with its own source, output and checkpoint, one file per micro-batch."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.source = folder / "source"
        self.output = str(folder / "output")
        self.options = StreamOptions(
            str(folder / "checkpoint"), max_files=1, snapshot_every=2
        )
        self._numbers = count(1)

    def deliver(self, events: list[dict]) -> None:
        file_id = next(self._numbers)
        os.utime(
            write_events(self.source / f"{file_id}.parquet", events), (file_id, file_id)
        )

    def run(self, start_stream, **kwargs: object) -> None:
        query = start_stream(
            self.spark, str(self.source), self.output, self.options, **kwargs
        )
        query.awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_late_event_merges_two_sessions(spark, feed):
    def read_spans() -> list[tuple]:
        rows = as_tuples(sessions.read_activity_sessions(spark, feed.output))
        return sorted(
            (start - NEW_YEAR_MS, end - NEW_YEAR_MS, n) for _, start, end, n, *_ in rows
        )

    gap = 10 * MINUTE_MS
    events = run(
        "r",
        *(
            make_stage_completion(time_ms, 0)
            for time_ms in (0, 2 * gap, 3 * gap + 1, gap, -1)
        ),
    )
    feed.deliver(events[:3])
    feed.run(sessions.stream_activity_sessions)
    assert read_spans() == [
        (0, 0, 1),
        (2 * gap, 2 * gap, 1),
        (3 * gap + 1, 3 * gap + 1, 1),
    ]
    feed.deliver(events[1:])
    with stopped_at(UpsertTable, "upsert", lambda *_: True):
        feed.run(sessions.stream_activity_sessions)
    feed.run(sessions.stream_activity_sessions)
    assert read_spans() == [(-1, 2 * gap, 4), (3 * gap + 1, 3 * gap + 1, 1)]


def test_running_stream_deduplicates_and_accepts_late_events(spark, feed):
    options = replace(feed.options, interval="100 milliseconds")
    events = run(
        "r", *(make_stage_completion(day * DAY_MS, 0) for day in (0, 30, 30, 1))
    )
    feed.source.mkdir()
    query = sessions.stream_activity_sessions(
        spark, str(feed.source), feed.output, options
    )
    try:
        for file_id, batch in enumerate([events[:2], events[1:3], events]):
            staged_path = write_events(feed.source.parent / f"{file_id}.parquet", batch)
            os.link(staged_path, feed.source / f"{file_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    sessions_df = sessions.read_activity_sessions(spark, feed.output).select(
        "first_ms", "events"
    )
    counts_by_day = {0: 1, 1: 1, 30: 2}
    assert sorted_rows(sessions_df) == [
        (NEW_YEAR_MS + day * DAY_MS, n) for day, n in counts_by_day.items()
    ]


def test_copied_log_is_deduplicated_across_restarts(spark, feed):
    def make_job_line(job_id: int, duration_ms: int) -> str:
        record = {
            "spark_job_id": job_id,
            "duration_ms": duration_ms,
            "created_at": NEW_YEAR_MS + 9,
        }
        return f"[SPARK_METRICS][JOB] {json.dumps({'spark_app_id': 'a', **record})}"

    # The truncated line is synthetic.
    write_lines(
        feed.source / "run" / "stdout.log",
        make_job_line(0, 10),
        make_job_line(1, 5)[:-4],
    )
    feed.run(reports.stream_job_status)
    write_lines(feed.source / "run" / "stdout-copy.log", make_job_line(0, 10))
    write_lines(feed.source / "other" / "stdout.log", make_job_line(0, 30))
    with stopped_at(UpsertTable, "upsert", lambda _, version, __: version == 2):
        feed.run(reports.stream_job_status)
    feed.run(reports.stream_job_status)
    assert as_tuples(reports.read_job_status(spark, feed.output)) == [
        (at(0), None, 2, 20.0)
    ]


def test_late_stage_records_are_not_dropped(spark, feed):
    for file_id, offset_ms in enumerate([0, 30 * DAY_MS, 0]):
        record = {"spark_app_id": "a", "stage_id": 0, "stage_attempt": 0}
        path = feed.source / f"stages-{file_id}.jsonl"
        write_lines(path, {**record, "created_at": NEW_YEAR_MS + offset_ms})
        feed.run(reports.stream_stage_performance)
    windows_df = reports.read_stage_performance(spark, feed.output)
    assert sorted(as_tuples(windows_df.select("window_start", "execution_count")))[
        :4
    ] == [(at(-minutes * MINUTE_MS), 2) for minutes in (45, 30, 15, 0)]
