"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per join key.

    The join is null-safe, which also lets adaptive query execution (AQE) split a skewed key.
    AQE only splits a join that reads two shuffles directly and whose partitioning no downstream
    step relies on. With plain equality, an aggregation on the same key just before or after the
    join would share its partitioning and keep the skewed key in one task.
    """
    aliases = {name: f"_table_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def having_keys_of(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key exists in ``other``. Both sides may be skewed."""
    return lookup(rows, other.select(*join_keys).distinct(), join_keys, "left_semi")


def absent_from(
    rows: DataFrame, target: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key does not exist in ``target``, which may be much larger.

    The target is first filtered to the keys in ``rows``. If ``rows`` is small enough to
    broadcast, the target's key columns are scanned but never shuffled.
    """
    existing_keys = having_keys_of(
        target.select(*join_keys), rows, join_keys
    ).distinct()
    return lookup(rows, existing_keys, join_keys, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)
