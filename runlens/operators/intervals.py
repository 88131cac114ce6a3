"""Aggregate the intervals covering each point without a range join.

A range join emits one row per covering interval, which is quadratic when many overlap. Instead,
each interval is split at the single boundary between aligned power-of-two cells that it contains.
Each half then touches an edge of its cell, so within a cell the halves that cover a point form
a prefix of one sort order and can be counted with running aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import floor_log2, sum_or_zero
from runlens.operators.frames import having_keys_of, lookup, union_by_name
from runlens.operators.timeline import RunningMax, RunningSum, Timeline
from runlens.scratch import ScratchDir


def count_covering_intervals(
    points: DataFrame, intervals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each point's count of ``covering`` intervals and their maximum rank as ``best``.

    Points and intervals are matched on ``join_keys``.
    ``points`` are distinct rows with an integer ``at``; a null ``at`` matches no interval.
    ``intervals`` span from a non-negative ``first`` to ``last`` inclusive and have a ``rank``.
    """
    scratch = ScratchDir(points.sparkSession)
    points = scratch.keep(points)
    first, last = F.col("first"), F.col("last")
    candidate_intervals = having_keys_of(
        intervals.filter(first <= last), points, join_keys
    )
    intervals_with_level = scratch.keep(
        candidate_intervals.withColumn("level", floor_log2(first.bitwiseXOR(last + 1)))
    )

    half_positions = F.array(
        _cell_and_offset(first, first), _cell_and_offset(last + 1, last)
    )
    half_intervals = intervals_with_level.select(
        *join_keys, "level", "rank", F.inline(half_positions)
    )
    levels = intervals_with_level.groupBy(*join_keys).agg(
        F.collect_set("level").alias("levels")
    )
    probes = (
        lookup(points, levels, join_keys)
        .select(*points.columns, F.explode_outer("levels").alias("level"))
        .select("*", F.inline(F.array(_cell_and_offset(F.col("at"), F.col("at")))))
    )
    combined = union_by_name([half_intervals, probes]).withColumns(
        {"is_probe": F.col("rank").isNull(), "tie": F.xxhash64("rank", *points.columns)}
    )
    cell_timeline = Timeline.of(
        combined, [*join_keys, "level", "cell"], ["offset", "is_probe", "tie"]
    )
    scanned = cell_timeline.scan(
        combined,
        covering=RunningSum(F.when(~F.col("is_probe"), 1)),
        best=RunningMax(F.col("rank")),
    )
    return (
        scanned.filter("is_probe")
        .groupBy(*points.columns)
        .agg(sum_or_zero("covering").alias("covering"), F.max("best").alias("best"))
    )


def _cell_and_offset(anchor: Column, position: Column) -> Column:
    """Return the cell containing ``anchor`` and an offset increasing towards the split point."""
    cell = F.call_function("shiftright", anchor, F.col("level"))
    return F.struct(
        cell.alias("cell"),
        F.when(cell % 2 == 0, position).otherwise(-position).alias("offset"),
    )
