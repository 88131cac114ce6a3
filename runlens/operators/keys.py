"""Key-based deduplication and insert-only merges."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.model import STAGE, Entity
from runlens.operators.frames import having_keys_of

_KEY_COLUMNS = ("spark_app_id", "spark_job_id", "stage_id", "stage_attempt")


def has_complete_key(entity: Entity) -> Column:
    """Return a predicate matching records whose key columns are all non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in entity.key))


def padded_key_columns(available_columns: Sequence[str]) -> list[Column]:
    """Return the key columns of all three entities, filling unavailable ones with null."""
    return [
        (
            F.col(name)
            if name in available_columns
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type, _ in STAGE.fields
        if name in _KEY_COLUMNS
    ]


def top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    Spark also applies the row number limit before the shuffle, so a skewed key shuffles at most
    ``n`` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def deduplicate_by_key(records: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Drop records with a null key column and keep one record per key.

    Keeps the earliest ``created_at``, breaking ties by the other columns in schema order
    (ascending, nulls last) so the result is deterministic. If ``columns`` is given, only those
    and the key are returned. Later schema columns cannot affect the result and are not read.
    """
    output_columns = [
        name
        for name in entity.columns
        if not columns or name in (*entity.key, *columns)
    ]
    last_index = max(
        entity.columns.index(name) for name in output_columns if name != "created_at"
    )
    tie_breakers = [
        name for name in entity.columns[: last_index + 1] if name not in entity.key
    ]
    order_by = [F.asc_nulls_last(name) for name in ("created_at", *tie_breakers)]
    return top_n_per_key(
        records.filter(has_complete_key(entity)), entity.key, order_by, 1
    ).select(*output_columns)


def get_new_records(source: DataFrame, target: DataFrame, entity: Entity) -> DataFrame:
    """Return the records an insert-only merge would add: one per key missing from the target.

    Only the target's key columns are read, and they are first filtered to the source's keys.
    If the source is small enough to broadcast, the target is never shuffled.
    """
    existing_keys = having_keys_of(
        target.select(*entity.key), source, entity.key
    ).distinct()
    deduplicated = deduplicate_by_key(source, entity)
    return deduplicated.join(existing_keys, list(entity.key), "left_anti").select(
        *entity.columns
    )


def merge_records(source: DataFrame, target: DataFrame, entity: Entity) -> DataFrame:
    """Return the target after an insert-only merge. Existing rows are never updated."""
    return target.select(*entity.columns).unionByName(
        get_new_records(source, target, entity)
    )
