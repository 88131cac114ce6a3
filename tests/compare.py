"""Compare Spark results with DuckDB's, or with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in their original order, with timezone-aware UTC timestamps."""
    return list(
        zip(*(column.to_pylist() for column in _cast_to_utc(_as_arrow(table)).columns))
    )


def sorted_rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key, comparing floats last to limit the effect of rounding error."""

    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(table if isinstance(table, list) else as_tuples(table), key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert _column_types(actual_table) == _column_types(expected_table)
    actual_rows = sorted_rows(actual_table)
    expected_rows = sorted_rows(expected_table)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return pa.timestamp("us", "UTC")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _cast_to_utc(table: pa.Table) -> pa.Table:
    return table.cast(pa.schema(_column_types(table)))
