"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.frames import lookup
from runlens.scratch import materialize
from runlens.session import settings

BROADCAST_THRESHOLD_KEY = "spark.runlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_BYTES_PER_VALUE = 16


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name and treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, for operators that expect unique ids.

    Rows with a null key are dropped. Among duplicates, the row whose JSON representation sorts
    first is kept. If keys are already unique, the check only scans the key column.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_keys.count() == 0:
        return df
    duplicate_keys = materialize(duplicate_keys)
    row_struct = F.struct("*")
    deduplicated = (
        join_with_auto_broadcast(df, duplicate_keys, key, "left_semi")
        .select(F.col(key).alias("key"), row_struct.alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return join_with_auto_broadcast(df, duplicate_keys, key, "left_anti").union(
        deduplicated.select("row.*")
    )


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a wide ``df`` to a materialized, flat-schema ``lookup_df``, shuffling only if needed.

    ``lookup_df`` is broadcast if its estimated size is within ``spark.runlens.broadcastBytes``.
    Otherwise this uses a shuffle join whose skewed keys adaptive query execution can split.
    """
    row_bytes = F.lit(_BYTES_PER_VALUE * len(lookup_df.columns)).cast("long")
    for name, dtype in lookup_df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold:
        lookup_df = F.broadcast(lookup_df)
    joined = lookup(df.select(key, F.struct("*").alias("_row")), lookup_df, [key], how)
    return joined.select("_row.*", *joined.columns[2:])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as their query ends, for jobs that materialize every step."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
