"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from runlens import filesystem
from runlens.session import run_concurrently

K = TypeVar("K")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="runlens-"))
    return context.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory under the checkpoint directory, or hidden under ``within``.

    It is deleted on exit from a ``with`` block or from the :func:`scratch_scope` in which it was
    created, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, within: str | None = None) -> None:
        self._spark = spark
        name = f"runlens-{uuid4().hex}"
        self._root = (
            f"{within}/_{name}" if within else f"{get_checkpoint_dir(spark)}/{name}"
        )
        self._system, self._location = filesystem.resolve_path(spark, self._root)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        if (scope := _SCOPE.get()) is not None:
            scope.push(self)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return a path inside the scratch directory."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table and return that table.

        This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows downstream
        column pruning, and Spark plans joins using the table's actual size.
        """
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(
            filesystem.escape_glob(path)
        )

    def keep_all(self, dfs: Mapping[K, DataFrame]) -> dict[K, DataFrame]:
        """Materialize several DataFrames concurrently."""
        steps = [partial(self.keep, df) for df in dfs.values()]
        return dict(zip(dfs, run_concurrently(self._spark, steps)))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that exists until the current scope exits."""
    return ScratchDir(df.sparkSession).keep(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created inside the block when it exits.

    Write or collect any results that depend on them before then. Scratch tables created outside
    a scope are retained until the application ends.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield
