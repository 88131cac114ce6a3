"""Test that writes to append-only folders are idempotent."""

from __future__ import annotations

from runlens.sinks.folders import append_missing_lines


def test_appends_only_missing_occurrences_of_each_line(spark, tmp_path):
    folder = str(tmp_path / "log")

    def append_and_read(*lines: str) -> list[str]:
        append_missing_lines(
            spark.createDataFrame(zip(lines), "line string").coalesce(1), folder
        )
        return sorted(row.value for row in spark.read.text(folder).collect())

    assert append_and_read("a", "b", "b", "old") == ["a", "b", "b", "old"]
    for _ in range(2):
        stored_lines = append_and_read("a", "a", "a", "b", "é", "é")
        assert stored_lines == ["a", "a", "a", "b", "b", "old", "é", "é"]
