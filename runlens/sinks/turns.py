"""Lock-free appends to a shared Parquet directory, using optimistic concurrency for unique keys.

A writer stages its new rows (an "offer") and claims the next commit version (a "turn") with an
atomic rename that only one writer can win. The winner or any later writer then publishes the staged
files, so a crashed writer never blocks the others. A writer that loses the race checks for key
conflicts against only the commits it missed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.functions.numbers import sum_or_zero
from runlens.operators.frames import absent_from, having_keys_of
from runlens.scratch import ScratchDir
from runlens.session import run_concurrently, use_write_settings

# These object stores rename a directory by copying its files, so two writers could both win.
_NON_ATOMIC_RENAME_SCHEMES = ("s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss", "cosn")
# Incoming keys up to this total size may be broadcast, which avoids shuffling the existing keys.
_BROADCAST_KEY_BYTES = 256 << 10


@dataclass(frozen=True)
class AppendCoordinator:
    """Coordinates concurrent appends to ``folder``. Requires atomic renames, as on HDFS or NFS."""

    spark: SparkSession
    folder: str

    def append_missing(
        self,
        rows: DataFrame,
        key: Sequence[str],
        label: str,
        apply_layout: Callable[[DataFrame], DataFrame],
        scratch: ScratchDir,
    ) -> DataFrame:
        """Append the rows with new keys, and return them as a table in ``scratch``.

        ``apply_layout`` partitions and sorts them into files, whose names include ``label``.
        ``rows`` is scanned several times, so pass a materialized table.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
            raise ValueError(f"not a plain label: {label!r}")
        if (
            filesystem.qualify_path(self.spark, self.folder).partition(":")[0]
            in _NON_ATOMIC_RENAME_SCHEMES
        ):
            raise ValueError(
                f"{self.folder} cannot be shared, as its renames are not atomic"
            )
        reader = self.spark.read.schema(rows.schema)
        pattern = filesystem.escape_glob(self.folder)
        can_broadcast = _total_key_bytes(rows, key) <= _BROADCAST_KEY_BYTES

        def with_join_hint(df: DataFrame) -> DataFrame:
            # Keys compress so well that Spark would broadcast even a large batch, on every retry.
            return df if can_broadcast else df.hint("merge")

        version = self.settle()
        existing_rows = reader.parquet(pattern)
        while not (
            rows := scratch.keep(absent_from(with_join_hint(rows), existing_rows, key))
        ).isEmpty():
            staging_id = f"{label}-{uuid4().hex}"
            has_conflict = False
            with use_write_settings(self.spark):
                apply_layout(rows).write.parquet(self._offer_path(staging_id))
            while not has_conflict:
                if self._claim(version, staging_id):
                    self._move_in(version)
                    return rows
                attempted_version = version
                version = self.settle()
                missed_versions = ",".join(map(str, range(attempted_version, version)))
                existing_rows = reader.parquet(
                    pattern, pathGlobFilter=f"turn-{{{missed_versions}}}-*"
                )
                has_conflict = not having_keys_of(
                    existing_rows, with_join_hint(rows), key
                ).isEmpty()
            fs, hadoop_path = filesystem.resolve_path(
                self.spark, self._offer_path(staging_id)
            )
            fs.delete(hadoop_path, True)
        return rows

    def settle(self) -> int:
        """Publish the latest commit, in case its writer has not, and return the next version."""

        def is_unclaimed(version: int) -> bool:
            return not filesystem.exists(self.spark, self._turn_path(version))

        upper_bound = 0
        while not is_unclaimed(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if next_version := bisect_left(range(upper_bound), True, key=is_unclaimed):
            self._move_in(next_version - 1)
        return next_version

    def _claim(self, version: int, staging_id: str) -> bool:
        """Try to claim ``version`` by renaming a directory that holds a ``staging_id`` marker.

        A losing writer's directory ends up nested inside the winner's.
        """
        commit_path = self._turn_path(version)
        with ScratchDir(self.spark, within=f"{self.folder}/_turns") as scratch:
            claim_path = scratch.path(uuid4().hex)
            filesystem.touch(self.spark, f"{claim_path}/{staging_id}")
            _rename_if_absent(self.spark, claim_path, commit_path)
        return filesystem.exists(self.spark, f"{commit_path}/{staging_id}")

    def _move_in(self, version: int) -> None:
        (marker,) = filesystem.list_files(self.spark, self._turn_path(version), "*")
        staging_id = basename(marker.path)
        prefix = f"{self.folder}/turn-{version}-{staging_id}"
        renames = [
            partial(
                _rename_if_absent,
                self.spark,
                file.path,
                f"{prefix}-{basename(file.path)}",
            )
            for file in filesystem.list_files(
                self.spark, self._offer_path(staging_id), "part-*"
            )
        ]
        run_concurrently(self.spark, renames)

    def _turn_path(self, version: int) -> str:
        return f"{self.folder}/_turns/{version}"

    def _offer_path(self, staging_id: str) -> str:
        return f"{self.folder}/_offers/{staging_id}"


def writer_label() -> Column:
    """Extract the writer's label from a row's file name, or null for uncoordinated appends."""
    label = F.regexp_extract(
        "_metadata.file_name", r"\Aturn-\d+-(.+)-[0-9a-f]{32}-part-", 1
    )
    return F.when(label != "", label)


def _total_key_bytes(rows: DataFrame, key: Sequence[str]) -> int:
    key_string = F.concat_ws(",", *(F.col(name).cast("string") for name in key))
    return rows.agg(sum_or_zero(F.octet_length(key_string))).first()[0]


def _rename_if_absent(spark: SparkSession, path: str, new_path: str) -> None:
    try:
        filesystem.rename(spark, path, new_path)
    except (OSError, Py4JJavaError):
        if not filesystem.exists(spark, new_path):
            raise
