"""Stage usage aggregated by day and stage name, updated incrementally as records are loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.functions.numbers import sum_or_zero
from runlens.functions.times import utc_date
from runlens.model import STAGE, Entity
from runlens.operators.frames import union_by_name
from runlens.operators.keys import get_new_records
from runlens.sinks.folders import append_missing
from runlens.sinks.upsert import UpsertTable
from runlens.sinks.warehouse import Warehouse

_GROUP_KEYS = ("usage_date", "stage_name")
_SUM_COLUMNS = (
    "execution_count",
    "new_rows",
    "run_time",
    "shuffle_read_bytes",
    "memory_spilled",
)
_SCHEMA = "usage_date date, stage_name string, " + ", ".join(
    f"{name} bigint" for name in _SUM_COLUMNS
)


class DailyStageUsage:
    """Loads stage records, including late arrivals, and updates only the affected summary groups.

    Each batch is written to a write-ahead journal, inserted into the stage table, then merged into
    the summary. If a load is interrupted, the next one replays the journal without double counting.
    Once the summary exists, all stage records must be loaded through this class.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self._warehouse = warehouse
        self._folder = folder
        self._summary = _summary(warehouse.spark, folder)

    def read(self) -> DataFrame:
        """Return the summary. ``new_rows`` counts the records loaded since it was first built."""
        return self._summary.read()

    def append(self, entity: Entity, records: DataFrame) -> None:
        """Write new records. Use as a loader's ``append`` callback to keep the summary in sync."""
        if entity is STAGE:
            self.load(records)
        else:
            self._warehouse.append(entity, records)

    def load(self, records: DataFrame) -> None:
        """Insert records with new keys and merge them into the summary."""
        version = self._summary.latest_version() + 1
        if version == 0:
            self._summary.upsert(
                0,
                _aggregate_usage(
                    _to_usage_rows(self._warehouse.read(STAGE), new=False)
                ),
            )
            version += 1
        elif filesystem.exists(self._warehouse.spark, self._journal(version)):
            self._apply(version, records.limit(0), self._warehouse.insert_new)
            version += 1
        new_records = get_new_records(records, self._warehouse.read(STAGE), STAGE)
        self._apply(version, new_records, self._warehouse.append)

    def _apply(
        self,
        version: int,
        records: DataFrame,
        write_fn: Callable[[Entity, DataFrame], None],
    ) -> None:
        journal_records = append_missing(
            records.select(*STAGE.columns), self._journal(version), STAGE.key
        )
        write_fn(STAGE, journal_records)
        new_usage = _to_usage_rows(journal_records, new=True)
        existing_usage = self._summary.read(
            version - 1, among=new_usage.select(*_GROUP_KEYS)
        )
        self._summary.upsert(
            version, _aggregate_usage(union_by_name([existing_usage, new_usage]))
        )

    def _journal(self, version: int) -> str:
        return f"{self._folder}/journal/version={version}"


def read_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary stored in ``folder`` without opening the metric tables."""
    return _summary(spark, folder).read()


def _summary(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/summary", _SCHEMA, _GROUP_KEYS)


def _to_usage_rows(stages: DataFrame, new: bool) -> DataFrame:
    return stages.select(
        utc_date("created_at").alias("usage_date"),
        "stage_name",
        F.lit(1).alias("execution_count"),
        F.lit(int(new)).alias("new_rows"),
        F.col("executor_run_time").alias("run_time"),
        "shuffle_read_bytes",
        "memory_spilled",
    )


def _aggregate_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*_GROUP_KEYS).agg(
        *(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS)
    )
