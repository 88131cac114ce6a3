"""Global ranking of DataFrame rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.timeline import Measure, Timeline, row_number
from runlens.scratch import materialize


def rank_rows(
    df: DataFrame, score_col: str, name_col: str, **measures: Measure
) -> DataFrame:
    """Add a global ``position`` by ``score_col`` descending, then ``name_col``, both nulls last.

    ``measures`` are computed in the same order. The input is treated as a single
    :class:`Timeline` key, so it is split into blocks when it is too large for one task.
    """
    sort_key = F.struct(
        F.isnull(score_col), -F.col(score_col), F.isnull(name_col), name_col
    )
    with_sort_key = materialize(df).withColumn("_place", sort_key)
    timeline = Timeline.of(with_sort_key, [], ["_place"])
    return timeline.scan(with_sort_key, position=row_number(), **measures).drop(
        "_place"
    )
