"""Exact quantiles per key, without collecting a key's values in a single task.

Spark's exact ``percentile`` holds every distinct value of a group in memory. This module counts
the occurrences of each value first, then computes cumulative counts with a :class:`Timeline`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from runlens.operators.timeline import KeyTotal, RunningSum, Timeline


def build_distribution(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    like: DataFrame | None = None,
) -> GroupedData:
    """Build each key's cumulative distribution of non-null values for this module's aggregates.

    There is one row per key and distinct value, with its frequency in ``copies``. ``like`` is an
    optional DataFrame with the same distribution that is cheaper to sample for hot keys.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*key_cols, value_col).count()
    )
    frequency = F.col("copies")
    cumulative_counts = Timeline.of(
        df if like is None else like, key_cols, [value_col]
    ).scan(
        counts.withColumnRenamed("count", "copies"),
        _at_or_below=RunningSum(frequency),
        _size=KeyTotal(frequency),
    )
    return cumulative_counts.groupBy(*key_cols)


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of a key's values (1-based rank, no interpolation)."""
    return F.min(
        F.when(
            F.col("_at_or_below") * 100 >= F.col("_size") * percent, F.col(value_col)
        )
    )


def median(value: Column | str) -> Column:
    """Return the median, averaging the two middle values when the count is even.

    ``value`` can be any monotonically non-decreasing expression of the distribution's value.
    """
    numeric_value = (F.col(value) if isinstance(value, str) else value).cast("double")
    lower = F.min(F.when(F.col("_at_or_below") * 2 >= F.col("_size"), numeric_value))
    upper = F.min(F.when(F.col("_at_or_below") * 2 > F.col("_size"), numeric_value))
    return (lower + upper) / 2
