"""A telemetry archive: a directory with one Parquet table per source and per metric table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runlens import filesystem
from runlens.model import APPLICATION, ENTITIES, JOB, STAGE, Entity
from runlens.sources.events import read_events

DRIVER_LOG_SCHEMA = "file_name string, line_no bigint, line string"
EVENT_LOG_SCHEMA = (
    "run_id string, file_name string, roll_no bigint, line_no bigint, line string"
)
LANDING_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line string"

# JSON lines compress well, so this many bytes on disk justify a separate parsing task.
_BYTES_PER_PARSE_TASK = 128 * 1024


@dataclass(frozen=True)
class Archive:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    @property
    def events_path(self) -> str:
        """The path of the lifecycle events table."""
        return self.path("lifecycle_events")

    @property
    def events(self) -> DataFrame:
        """The lifecycle events, with flattened metrics."""
        return read_events(self.spark, self.events_path)

    @property
    def event_log_lines(self) -> DataFrame:
        """The raw Spark event log lines."""
        return self._read_lines("event_log_lines", EVENT_LOG_SCHEMA)

    @property
    def driver_log_lines(self) -> DataFrame:
        """The applications' stdout and stderr log lines."""
        return self._read_lines("driver_log_lines", DRIVER_LOG_SCHEMA)

    @property
    def verbose_log_lines(self) -> DataFrame:
        """The driver log lines from applications with verbose logging."""
        return self._read_lines("verbose_driver_log_lines", DRIVER_LOG_SCHEMA)

    @property
    def applications(self) -> DataFrame:
        """The stored application records."""
        return self.stored(APPLICATION)

    @property
    def jobs(self) -> DataFrame:
        """The stored job records."""
        return self.stored(JOB)

    @property
    def stages(self) -> DataFrame:
        """The stored stage records."""
        return self.stored(STAGE)

    @property
    def tables(self) -> dict[Entity, DataFrame]:
        """The stored records, keyed by entity."""
        return {entity: self.stored(entity) for entity in ENTITIES}

    @property
    def landings(self) -> dict[Entity, DataFrame]:
        """The raw landing lines, keyed by entity."""
        return {entity: self.landing(entity) for entity in ENTITIES}

    def stored(self, entity: Entity) -> DataFrame:
        """Return an entity's stored records."""
        return self._read(entity.table, entity.schema)

    def landing(self, entity: Entity) -> DataFrame:
        """Return an entity's raw landing lines, pending ingestion."""
        return self._read_lines(f"landing_{entity.plural}", LANDING_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_lines(self, table: str, schema: str) -> DataFrame:
        """Read a table of lines, repartitioning if too few input splits would leave cores idle."""
        lines_df = self._read(table, schema)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = lines_df.rdd.getNumPartitions()
        if num_partitions >= num_cores:
            return lines_df
        num_tasks = min(
            num_cores,
            filesystem.size(self.spark, self.path(table)) // _BYTES_PER_PARSE_TASK,
        )
        return (
            lines_df.repartition(num_tasks, "file_name", "line_no")
            if num_tasks > num_partitions
            else lines_df
        )
