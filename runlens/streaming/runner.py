"""Helpers for running streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens import filesystem
from runlens.operators.frames import create_empty_df
from runlens.scratch import ScratchDir
from runlens.session import settings
from runlens.sinks.upsert import DEFAULT_SNAPSHOT_EVERY, UpsertTable

BatchHandler = Callable[[DataFrame, int, ScratchDir], None]

_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"

# Without a watermark, state grows unbounded, so default to RocksDB to keep it off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a streaming query.

    Without a trigger ``interval``, such as ``"30 seconds"``, the query processes the available data
    and stops. ``max_files`` limits the files per micro-batch; the rest are left for later batches.

    Late data is never dropped: clocks can move backwards, so state is not evicted by event time.
    ``snapshot_every`` is the number of batches between full snapshots of an upsert table.
    ``state_partitions`` sets the number of state store partitions, which otherwise follows the
    shuffle partition count. It only takes effect the first time the query starts.
    """

    checkpoint: str
    interval: str | None = None
    max_files: int | None = None
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY
    state_partitions: int | None = None

    def writing(self, table: UpsertTable, batch_df: DataFrame) -> UpsertTable:
        """Return a copy of ``table`` using the batch's SparkSession and this snapshot interval."""
        return replace(
            table, spark=batch_df.sparkSession, snapshot_every=self.snapshot_every
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each batch, its ID and a per-batch scratch dir.

    Spark may replay the last batch after a restart, so ``handler`` must be idempotent.
    """
    spark = stream_df.sparkSession
    # Spark pins these configs for streaming operators, but the handler is a regular batch job.
    batch_conf = {name: spark.conf.get(name) for name in (_ADAPTIVE, _PARTITIONS)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, batch_conf), ScratchDir(
            batch_df.sparkSession
        ) as scratch:
            handler(batch_df, batch_id, scratch)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{options.checkpoint}/progress")
        .trigger(**trigger)
    )
    state_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_DEFAULTS.items()
    }
    if options.state_partitions:
        state_conf[_PARTITIONS] = str(options.state_partitions)
    with settings(spark, state_conf):
        return writer.start()


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Deduplicates on all columns, or on ``key_columns``, which must determine the other columns.
    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    key_columns = key_columns or stream_df.columns
    value_aggs = (
        F.max(name).alias(name) for name in stream_df.columns if name not in key_columns
    )
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(
            *value_aggs,
            F.min("_batch_time").alias("_first"),
            F.max("_batch_time").alias("_last"),
        )
        .filter(F.col("_first") == F.col("_last"))
        .drop("_first", "_last")
    )


def batch_folder(output: str, batch_id: int) -> str:
    """Return a batch's partition path in an append-only table, which is also checked on replay."""
    return f"{output}/batch={batch_id}"


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read all batches appended to ``output`` so far."""
    if not filesystem.exists(spark, output):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(filesystem.escape_glob(output))
