"""Upserts on plain Parquet, for tables maintained by a streaming or scheduled job."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.operators.frames import (
    absent_from,
    having_keys_of,
    create_empty_df,
    union_by_name,
)
from runlens.operators.keys import top_n_per_key
from runlens.sinks.folders import append_missing

DEFAULT_SNAPSHOT_EVERY = 16

_COMMITTED = "_COMMITTED"
_SNAPSHOT = "_SNAPSHOT"
_REMOVED = "_removed"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed, merge-on-read table stored as numbered versions, e.g. one per micro-batch.

    Each version directory contains only the changed rows, and reads use the latest row per key.
    Every ``snapshot_every``-th version is a full snapshot instead, which limits how far back a
    read must scan. Nothing is overwritten, so an interrupted write can be retried. Directories
    older than the last two snapshots can be deleted by a storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        markers = filesystem.list_files(
            self.spark, self.path, f"version=*/{_COMMITTED}"
        )
        versions = (
            re.findall(r"version=([0-9]+)", marker.path)[-1] for marker in markers
        )
        return max(map(int, versions), default=-1)

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the table as of ``version``, by default the latest.

        ``among`` contains a subset of the key columns. If given, it filters the rows with a semi
        join before the deduplication shuffle.
        """
        version = self.latest_version() if version is None else version
        if version < 0:
            return create_empty_df(self.spark, self.schema)
        base_version = version
        while base_version > 0 and not filesystem.exists(
            self.spark, self._folder(base_version, _SNAPSHOT)
        ):
            base_version -= 1
        versions = range(base_version, version + 1)
        df = union_by_name(self._changes(v) for v in versions)
        if among is not None:
            df = having_keys_of(df, among, among.columns)
        if len(versions) > 1:
            df = top_n_per_key(df, self.key, [F.desc("_version")], 1).drop("position")
        return df.filter(~F.col(_REMOVED)).drop(_REMOVED, "_version")

    def upsert(
        self,
        version: int,
        updates_df: DataFrame,
        removed: DataFrame | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write ``version``: delete the keys in ``removed``, then upsert ``updates_df``.

        When a snapshot is written, ``prune`` filters out existing rows that are no longer needed.
        """
        if filesystem.exists(self.spark, self._folder(version + 1)):
            raise ValueError(
                f"{self.path} is past version {version}: was its checkpoint reset?"
            )
        upserts_df = updates_df.withColumn(_REMOVED, F.lit(False))
        changes_df = upserts_df
        if removed is not None:
            deletes_df = absent_from(removed.select(*self.key), updates_df, self.key)
            changes_df = union_by_name(
                [upserts_df, deletes_df.withColumn(_REMOVED, F.lit(True))]
            )
        is_snapshot = version > 0 and version % self.snapshot_every == 0
        if is_snapshot:
            unchanged_df = absent_from(self.read(version - 1), changes_df, self.key)
            unchanged_df = prune(unchanged_df) if prune else unchanged_df
            changes_df = union_by_name(
                [upserts_df, unchanged_df.withColumn(_REMOVED, F.lit(False))]
            )
        append_missing(changes_df, self._folder(version), self.key)
        if is_snapshot:
            filesystem.touch(self.spark, self._folder(version, _SNAPSHOT))
        filesystem.touch(self.spark, self._folder(version, _COMMITTED))

    def _folder(self, version: int, *marker: str) -> str:
        return "/".join([self.path, f"version={version}", *marker])

    def _changes(self, version: int) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_REMOVED} boolean")
        changes_df = reader.parquet(filesystem.escape_glob(self._folder(version)))
        return changes_df.withColumn("_version", F.lit(version))
