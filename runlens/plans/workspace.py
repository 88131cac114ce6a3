"""Scratch copies of an archive's tables and files, for the plans that run jobs and streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from runlens.model import Entity
from runlens.scratch import ScratchDir
from runlens.session import run_concurrently
from runlens.sinks.warehouse import Warehouse
from runlens.sources import replay
from runlens.streaming.runner import StreamOptions

# Plans default to a fixed reference time so that their results are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


class Workspace:
    """Temporary directories for a job's ``source`` files, ``output``, checkpoint and tables.

    The files are deleted when the application ends. With Spark's default catalog the namespace
    is discarded too; a persistent catalog retains the namespace entry, prefixed ``runlens_``.
    """

    def __init__(self, spark: SparkSession) -> None:
        scratch = ScratchDir(spark)
        self.source = scratch.path("source")
        self.output = scratch.path("output")
        self.options = StreamOptions(
            scratch.path("checkpoint"),
            state_partitions=spark.sparkContext.defaultParallelism,
        )
        self.warehouse = Warehouse(
            spark, f"runlens_{uuid4().hex}", scratch.path("tables")
        )

    def with_tables(self, tables: Mapping[Entity, DataFrame]) -> Workspace:
        """Create the metric tables and copy ``tables`` into them."""
        self.warehouse.create()
        append_tasks = [
            partial(self.warehouse.append, *pair) for pair in tables.items()
        ]
        run_concurrently(self.warehouse.spark, append_tasks)
        return self

    def with_landing_files(self, landings: Mapping[Entity, DataFrame]) -> Workspace:
        """Write all landed lines to ``source`` as JSON Lines files."""
        return self._after(
            replay.replay_landing(landings, self.source, replay.single_delivery())
        )

    def with_log_files(self, lines: DataFrame) -> Workspace:
        """Write all log lines to ``source`` as text files."""
        return self._after(
            replay.replay_logs(lines, self.source, replay.single_delivery())
        )

    def _after(self, deliveries: Iterable[str]) -> Workspace:
        for _ in deliveries:
            pass
        return self
