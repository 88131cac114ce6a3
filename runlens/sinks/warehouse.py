"""The catalog namespace containing the three metric tables and the quarantine table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.model import ENTITIES, Entity, Field
from runlens.operators.frames import absent_from, union_by_name
from runlens.operators.keys import deduplicate_by_key, get_new_records
from runlens.scratch import ScratchDir
from runlens.session import use_write_settings
from runlens.sinks.generations import TableGenerations
from runlens.sinks.turns import AppendCoordinator

QUARANTINE_TABLE = "metric_quarantine"
_QUARANTINE_COMMENT = "Input that was set aside so that the rest could load"
_QUARANTINE_KEY = ("origin", "source", "position", "raw")
_QUARANTINE_FIELDS = (
    Field(
        "origin",
        "string",
        "The kind of record, or the capture step that reported an error",
    ),
    Field("source", "string", "The file or the run that the input came from"),
    Field(
        "position",
        "bigint",
        "The line number in that file, or the event's seq in that run",
    ),
    Field("reason", "string", "Why it was set aside"),
    Field("column_name", "string", "The first column at fault, if one is"),
    Field("raw", "string", "The input as text"),
)


@dataclass(frozen=True)
class Warehouse:
    """Manages the metric tables in one namespace.

    If ``location`` is set, the tables are external, and a session with an empty catalog can
    re-register them with :meth:`create`. Inserts check for existing keys before appending, so
    they are idempotent in any table format as long as each table has a single writer at a time.
    Concurrent writers must all use :meth:`insert_in_turn` and :meth:`quarantine_in_turn`.
    """

    spark: SparkSession
    namespace: str
    location: str | None = None
    table_format: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> Warehouse:
        """Create the namespace and tables if they do not exist, preserving existing ones."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_sql_identifier(self.namespace)} "
            f"COMMENT 'Execution telemetry of Spark applications' {self._location_clause()}"
        )
        for entity in ENTITIES:
            self._create_table(entity.table, entity.comment, entity.fields, entity.key)
        self._create_table(
            QUARANTINE_TABLE, _QUARANTINE_COMMENT, _QUARANTINE_FIELDS, _QUARANTINE_KEY
        )
        return self

    def read(self, entity: Entity) -> DataFrame:
        """Return the current rows of an entity's table."""
        return self._read(entity.table)

    def read_all(self) -> dict[Entity, DataFrame]:
        """Return the current rows of the three metric tables."""
        return {entity: self.read(entity) for entity in ENTITIES}

    def read_quarantine(self) -> DataFrame:
        """Return all quarantined rows."""
        return self._read(QUARANTINE_TABLE)

    def append(self, entity: Entity, records: DataFrame) -> None:
        """Append records without deduplicating, clustered by time for data skipping."""
        self._append(entity.table, _cluster_by_time(entity, records))

    def rewrite(self, entity: Entity, write_fn: Callable[[str], object]) -> list[str]:
        """Call ``write_fn`` to populate a new Parquet directory, then point the table at it.

        The table is unchanged until ``write_fn`` returns. Returns the superseded directories
        left by earlier processes, which should be deleted by a retention policy.
        """
        if self.table_format != "parquet":
            raise ValueError("only Parquet tables can be rewritten")
        generations = self._generations(entity.table)
        write_fn(new_path := generations.propose())
        generations.adopt(new_path)
        self._point_at(entity.table, new_path)
        return generations.free_replaced()

    def size(self, entity: Entity) -> int:
        """Return the total size of a table's current files, in bytes."""
        return filesystem.size(
            self.spark, self._generations(entity.table).adopted()[-1]
        )

    def insert_new(self, entity: Entity, records: DataFrame) -> None:
        """Append one record for each key that is not already in the table."""
        self.append(entity, get_new_records(records, self.read(entity), entity))

    def quarantine(self, errors_df: DataFrame) -> None:
        """Append rows from :func:`to_quarantine_rows` that are not already quarantined."""
        with ScratchDir(errors_df.sparkSession) as scratch:
            errors_df = scratch.keep(errors_df)
            if not errors_df.isEmpty():
                new_errors_df = absent_from(
                    errors_df, self.read_quarantine(), _QUARANTINE_KEY
                )
                self._append(QUARANTINE_TABLE, _rebalance(new_errors_df))

    def insert_in_turn(
        self, entity: Entity, records: DataFrame, label: str, scratch: ScratchDir
    ) -> DataFrame:
        """Like :meth:`insert_new`, but safe for concurrent writers. Return the inserted records."""
        deduped_df = scratch.keep(deduplicate_by_key(records, entity))
        cluster_fn = partial(_cluster_by_time, entity)
        return self._turns(entity.table).append_missing(
            deduped_df, entity.key, label, cluster_fn, scratch
        )

    def quarantine_in_turn(
        self, errors_df: DataFrame, label: str, scratch: ScratchDir
    ) -> None:
        """Like :meth:`quarantine`, but safe for concurrent writers."""
        coordinator = self._turns(QUARANTINE_TABLE)
        coordinator.append_missing(
            scratch.keep(errors_df), _QUARANTINE_KEY, label, _rebalance, scratch
        )

    def describe(self) -> DataFrame:
        """Return each column's catalog metadata and null count, with its table's row count."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {_sql_identifier(self.namespace)}")
        expected = [entity.table for entity in ENTITIES]
        existing = {
            row.tableName
            for row in tables_df.filter(F.col("tableName").isin(expected)).take(3)
        }
        if missing := sorted(set(expected) - existing):
            raise LookupError(f"{self.namespace} lacks the tables {', '.join(missing)}")
        return union_by_name(
            _profile_columns(table, self._read(table)) for table in expected
        )

    def _create_table(
        self, table: str, comment: str, fields: Sequence[Field], key_cols: Sequence[str]
    ) -> None:
        columns_ddl = ", ".join(
            f"{name} {data_type} COMMENT {_sql_string_literal(col_comment)}"
            for name, data_type, col_comment in fields
        )
        properties = {"runlens.key": ",".join(key_cols), **self.properties}
        properties_ddl = ", ".join(
            f"{_sql_string_literal(name)} = {_sql_string_literal(value)}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns_ddl}) "
            f"USING {_sql_identifier(self.table_format, quoted=False)} {self._location_clause(table)} "
            f"COMMENT {_sql_string_literal(comment)} TBLPROPERTIES ({properties_ddl})"
        )
        *previous_paths, current_path = self._generations(table).adopted()
        if previous_paths:
            self._point_at(table, current_path)
        AppendCoordinator(self.spark, current_path).settle()

    def _turns(self, table: str) -> AppendCoordinator:
        if self.table_format != "parquet":
            raise ValueError("only Parquet tables can be written in turn")
        return AppendCoordinator(self.spark, self._generations(table).adopted()[-1])

    def _generations(self, table: str) -> TableGenerations:
        catalog = self.spark.catalog
        base_path = (
            self.location
            or catalog.getDatabase(_sql_identifier(self.namespace)).locationUri
        )
        return TableGenerations(
            self.spark, filesystem.qualify_path(self.spark, base_path), table
        )

    def _point_at(self, table: str, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET LOCATION {_sql_string_literal(path)}"
        )

    def _location_clause(self, *table: str) -> str:
        """Create the namespace or table directory and return its ``LOCATION`` clause."""
        if self.location is None:
            return ""
        path = filesystem.qualify_path(self.spark, "/".join([self.location, *table]))
        filesystem.make_folder(self.spark, path)
        return f"LOCATION {_sql_string_literal(path)}"

    def _name(self, table: str) -> str:
        return _sql_identifier(f"{self.namespace}.{table}")

    def _read(self, table: str) -> DataFrame:
        # Streaming queries append from their own session, so the cached file listing can be stale.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def _append(self, table: str, rows: DataFrame) -> None:
        with use_write_settings(rows.sparkSession):
            rows.write.insertInto(self._name(table))


def to_quarantine_rows(
    rows: DataFrame,
    *,
    origin: Column,
    source: str = "file_name",
    position: str = "line_no",
    reason: Column | None = None,
) -> DataFrame:
    """Convert invalid ``rows``, with their original text in ``raw``, to the quarantine schema."""
    column_name = F.col("column_name") if "column_name" in rows.columns else F.lit(None)
    return rows.select(
        origin.alias("origin"),
        F.col(source).alias("source"),
        F.col(position).alias("position"),
        (F.col("reason") if reason is None else reason).alias("reason"),
        column_name.cast("string").alias("column_name"),
        "raw",
    )


def _cluster_by_time(entity: Entity, records: DataFrame) -> DataFrame:
    """Range-partition and sort by time. The key hash spreads out skewed values, such as null."""
    df = records.select(*entity.columns)
    partitioned_df = df.repartitionByRange("created_at", F.xxhash64(*entity.key))
    return partitioned_df.sortWithinPartitions("created_at")


def _rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance partitions so output files are sized by bytes, not by upstream task count."""
    return rows.hint("rebalance")


def _profile_columns(table: str, rows: DataFrame) -> DataFrame:
    column_profiles = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(column.metadata.get("comment"))
            .cast("string")
            .alias("column_comment"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(column.name)).alias("null_count"),
        )
        for position, column in enumerate(rows.schema, start=1)
    ]
    non_null_counts = [F.count(name).alias(name) for name in rows.columns]
    return rows.agg(F.count("*").alias("_rows"), *non_null_counts).select(
        F.inline(F.array(*column_profiles))
    )


def _sql_identifier(name: str, quoted: bool = True) -> str:
    parts = name.split(".")
    if not all(part.replace("-", "_").isidentifier() for part in parts):
        raise ValueError(f"not a plain name: {name!r}")
    return ".".join(f"`{part}`" for part in parts) if quoted else name


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
