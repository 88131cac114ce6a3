"""Session defaults, tuning settings and concurrent execution of Spark jobs."""

from __future__ import annotations

import math
import re
import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.runlens.taskRows"
DEFAULT_TASK_ROWS = 50_000
PARTITION_ROWS_SETTING = "spark.runlens.partitionRows"
DEFAULT_PARTITION_ROWS = 125_000

# These defaults do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A load or stream runs more distinct stages per batch than the default codegen cache size of
    # 100, and compiled stages are only shared between sessions that are not isolated.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_WRITE_SETTINGS = {
    # Parquet has no usable min/max statistics for the default INT96 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parquet omits min/max statistics for very long strings unless it can truncate them.
    "parquet.statistics.truncate.length": "256",
    # Hadoop's committer commits every task directory under the attempt ID, which defaults to 0.
    # A per-process ID prevents a killed writer's orphaned files from being committed to a table.
    "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30)),
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Compressed bytes budgeted per row when sizing file, shuffle and skew join partitions.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 128,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 128,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 128,
    # A partition below this size is coalesced even if the adjacent partition is already full.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 24,
}


def build_session(app_name: str = "runlens") -> SparkSession:
    """Return a session for the command line; the master and sizing come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process before the key is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_required_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count needed to sort ``row_count`` rows within the per-task limit."""
    rows_per_partition = int(
        spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    return max(1, math.ceil(row_count / rows_per_partition))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    changed = [name for name in values if previous[name] != values[name]]
    for name in changed:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings used to write all persistent tables."""
    return settings(spark, _WRITE_SETTINGS)


def size_tasks_for(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune partition settings to bound the task size of Spark jobs that read ``df``.

    Joins, aggregations and sorts start with enough partitions for the row count, and AQE coalesces
    them only up to the target task size. Small inputs and settings that are already stricter are
    unaffected. This triggers a count, so ``df`` should be cheap to scan.
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = get_required_partitions(spark, row_count)
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return settings(spark, {})
    limits = {
        name: row_bytes * row_count // num_partitions
        for name, row_bytes in _BYTES_PER_ROW.items()
    }
    overrides = {
        name: size
        for name, size in limits.items()
        if size < _parse_byte_size(spark.conf.get(name))
    }
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    ):
        overrides[_INITIAL_PARTITIONS] = num_partitions
    return settings(spark, {name: str(size) for name, size in overrides.items()})


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    A failed step does not interrupt the others; its error is raised once all have finished.
    The write settings apply throughout, so one step cannot reset them while another is running.
    """
    with use_write_settings(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Parse a size string, such as ``64MB``, into a number of bytes."""
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
