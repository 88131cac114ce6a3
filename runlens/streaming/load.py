"""Incremental load: each run ingests only the files that have landed since the previous run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.times import to_utc
from runlens.jobs.load import load_landed_lines
from runlens.model import ENTITIES, Entity
from runlens.operators.keys import padded_key_columns
from runlens.scratch import ScratchDir
from runlens.sinks.folders import append_missing
from runlens.sinks.warehouse import Warehouse
from runlens.sources import landing
from runlens.sources.text import with_line_positions
from runlens.streaming.runner import (
    StreamOptions,
    batch_folder,
    read_batches,
    start_foreach_batch,
)

_JOURNAL_SCHEMA = """
    entity string, spark_app_id string, spark_job_id bigint, stage_id int, stage_attempt int,
    created_at timestamp, load_date date"""


def load_incremental(
    warehouse: Warehouse,
    landing_dir: str,
    options: StreamOptions,
    load_date: date | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Load new files from a landing directory and record each inserted key in a journal.

    The checkpoint tracks files by name, so each file must have a unique name and be complete when
    it lands. ``load_date`` is written to the journal and defaults to the current UTC date.
    If ``archive`` is set, loaded files are moved there to keep landing directory listings fast.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        batch_warehouse = replace(warehouse, spark=batch_df.sparkSession)

        def journal_and_append(entity: Entity, new_df: DataFrame) -> None:
            # Write the journal first: a retry after the append would find no new keys to record.
            journal_path = batch_folder(f"{_journal(options)}/{entity.name}", batch_id)
            append_missing(
                _to_journal_entries(new_df, entity, load_date), journal_path, entity.key
            )
            batch_warehouse.append(entity, new_df)

        basename = F.substring_index("file_name", "/", -1)
        landing_dfs = {
            entity: with_line_positions(
                batch_df.filter(basename.startswith(entity.plural))
            )
            for entity in ENTITIES
        }
        load_landed_lines(batch_warehouse, landing_dfs, scratch, journal_and_append)

    stream_df = landing.stream_files(
        warehouse.spark, landing_dir, "*.jsonl", options.max_files, archive
    )
    return start_foreach_batch(stream_df, process_batch, options)


def read_journal(spark: SparkSession, options: StreamOptions) -> DataFrame:
    """Return the key and load date of every record inserted by the incremental load."""
    return read_batches(spark, _journal(options), _JOURNAL_SCHEMA)


def _journal(options: StreamOptions) -> str:
    return f"{options.checkpoint}/journal"


def _to_journal_entries(
    df: DataFrame, entity: Entity, load_date: date | None
) -> DataFrame:
    return df.select(
        F.lit(entity.name).alias("entity"),
        *padded_key_columns(entity.columns),
        "created_at",
        F.lit((load_date or to_utc(None).date()).isoformat())
        .cast("date")
        .alias("load_date"),
    )
