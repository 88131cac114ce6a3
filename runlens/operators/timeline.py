"""Skew-tolerant running aggregates over the ordered rows of each key.

A window partitioned by the key alone sorts each key in one task. A :class:`Timeline` samples
its input first and splits hot keys into consecutive blocks. Each block is reduced to a partial
aggregate, the aggregates of earlier blocks are prepended to it as a seed row, and the window
then runs per block. The sample also estimates the row count, so that a larger input gets more
partitions instead of larger ones. Sampling affects only partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from runlens.functions.numbers import floor_to_multiple
from runlens.operators.frames import union_by_name
from runlens.session import (
    get_required_partitions,
    get_shuffle_partitions,
    get_max_task_rows,
)

_BLOCK = "_block"
_IS_SEED = "_is_seed"
_CUT_INDEX = "_cut_place"
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32
_SAMPLE_SEED = 17


@dataclass(frozen=True)
class Measure:
    """A running aggregate per key, which includes the current row if ``inclusive`` is set."""

    value: Column
    inclusive: bool = True

    def fold(self, value: Column) -> Column:
        """Aggregate values that arrive in sort order."""
        raise NotImplementedError

    def summarize(self, value: Column, order_cols: Sequence[str]) -> Column:
        """Compute the partial aggregate of one block, whose values may arrive in any order."""
        return self.fold(value)

    def seed(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Merge the partial aggregates of the preceding blocks into a block's seed value."""
        return self.fold(partial_agg).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def over(self, value: Column, rows: WindowSpec) -> Column:
        """Return the window aggregate for each row of a block."""
        frame_end = Window.currentRow if self.inclusive else -1
        return self.fold(value).over(
            rows.rowsBetween(Window.unboundedPreceding, frame_end)
        )


class RunningSum(Measure):
    """The cumulative sum."""

    def fold(self, value: Column) -> Column:
        return F.sum(value)


class RunningMax(Measure):
    """The cumulative maximum."""

    def fold(self, value: Column) -> Column:
        return F.max(value)


class LastNonNull(Measure):
    """The most recent non-null value (forward fill)."""

    def fold(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def summarize(self, value: Column, order_cols: Sequence[str]) -> Column:
        sortable_value = F.when(
            value.isNotNull(), F.struct(*order_cols, value.alias("_value"))
        )
        return F.max(sortable_value)["_value"]


class KeyTotal(RunningSum):
    """The sum over all rows of the key, including those after the current row."""

    def seed(self, partial_agg: Column, window: WindowSpec) -> Column:
        return self.over(partial_agg, window) - F.coalesce(partial_agg, F.lit(0))

    def over(self, value: Column, rows: WindowSpec) -> Column:
        unbounded_window = rows.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(unbounded_window)


class _HotKeySplits(NamedTuple):
    """A hot-key predicate and ``count`` sorted split ``points`` on the sort key ``place``.

    ``size`` is the estimated row count across all hot keys. ``crowded`` lists the sort key
    values, if any, that are frequent enough to fill at least one block.
    """

    is_hot: Column
    place: Column
    points: Column
    count: int
    size: int
    crowded: Column | None

    def number_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign hot-key rows a block index by binary search of the split points. Others get 0."""
        rows = rows.withColumns(
            {_CUT_INDEX: F.when(self.is_hot, self.place), _BLOCK: F.lit(0)}
        )
        block_index = F.col(_BLOCK)
        for bit in reversed(range(self.count.bit_length())):
            probe_index = block_index + (1 << bit)
            can_advance = F.try_element_at(self.points, probe_index) <= F.col(
                _CUT_INDEX
            )
            rows = rows.withColumn(
                _BLOCK, F.when(can_advance, probe_index).otherwise(block_index)
            )
        return rows.drop(_CUT_INDEX)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and sorted by ``order`` ascending, nulls first.

    ``size`` estimates the number of rows to repartition. It is 0 if the input is small or
    already partitioned.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _HotKeySplits | None
    size: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Sample ``rows`` to find hot keys and their split points. This triggers a Spark job.

        Only the key and order columns are read. Any DataFrame with the same distribution as the
        one to be scanned works, so pass the one that is cheapest to compute.
        """
        return cls(
            tuple(key_cols),
            tuple(order_cols),
            *_find_hot_key_splits(rows, key_cols, order_cols),
        )

    def divided(self, rows: DataFrame, column: str) -> Timeline:
        """Add ``column`` to the partition key. Only the ``rows`` of hot keys are sampled."""
        key_cols = (*self.key, column)
        if self.cuts is None:
            return replace(self, key=key_cols)
        return Timeline.of(rows.filter(self.cuts.is_hot), key_cols, self.order)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows while bounding the number of rows per task.

        Rows with a skewed sort key skip the repartition, so that partial aggregation removes
        their duplicates before the shuffle.
        """
        num_partitions = _required_partitions(rows.sparkSession, self.size)
        if not num_partitions:
            return rows.distinct()
        if self.cuts is None or self.cuts.crowded is None:
            return rows.repartition(num_partitions, *self.key, *self.order).distinct()
        is_skewed = F.array_contains(self.cuts.crowded, self.cuts.place).eqNullSafe(
            True
        )
        repartitioned = rows.filter(~is_skewed).repartition(
            num_partitions, *self.key, *self.order
        )
        return repartitioned.distinct().unionByName(rows.filter(is_skewed).distinct())

    def scan(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column for each measure, named after its keyword argument."""
        rows = rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
        if self.cuts is None:
            rows = _repartition_if_needed(rows, self.size, *self.key)
            return _apply_window_measures(
                rows, Window.partitionBy(*self.key).orderBy(*self.order), measures
            )

        rows = self.cuts.number_blocks(rows).withColumn(_IS_SEED, F.lit(False))
        seeds = self._seeds(rows.filter(self.cuts.is_hot), measures)
        block_window = Window.partitionBy(*self.key, _BLOCK).orderBy(
            F.desc(_IS_SEED), *self.order
        )
        seeded = _repartition_if_needed(
            union_by_name([rows, seeds]), self.size, *self.key, _BLOCK
        )
        scanned = _apply_window_measures(seeded, block_window, measures)
        return scanned.filter(~F.col(_IS_SEED)).drop(_BLOCK, _IS_SEED)

    def preceding(
        self, rows: DataFrame, value_col: str, lookback: int, output_col: str
    ) -> DataFrame:
        """Collect ``value_col`` from up to ``lookback`` preceding rows into ``output_col``.

        Hot keys are split into chunks by row number, and the last rows of each chunk are
        replicated into the next so that the window can cross chunk boundaries.
        """

        def collect_preceding(window: WindowSpec) -> Column:
            return F.collect_list(value_col).over(
                window.orderBy(*self.order).rowsBetween(-lookback, -1)
            )

        if self.cuts is None:
            rows = _repartition_if_needed(rows, self.size, *self.key)
            return rows.withColumn(
                output_col, collect_preceding(Window.partitionBy(*self.key))
            )
        chunk_size = max(lookback, get_max_task_rows(rows.sparkSession))
        row_num = F.col("_number")
        chunks = F.array_distinct(
            F.array(
                floor_to_multiple(row_num, chunk_size),
                floor_to_multiple(row_num + lookback, chunk_size),
            )
        )
        return (
            self.scan(rows, _number=row_number())
            .withColumn("_chunk", F.explode(chunks))
            .withColumn(
                output_col, collect_preceding(Window.partitionBy(*self.key, "_chunk"))
            )
            .filter(F.col("_chunk") == floor_to_multiple(row_num, chunk_size))
            .drop("_number", "_chunk")
        )

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step, per-key ``transform``, shuffling non-hot keys only once.

        Only hot keys incur the cost of blocks, seed rows and a shuffle at every step.
        """
        if self.cuts is None:
            num_partitions = _required_partitions(rows.sparkSession, self.size)
            repartitioned = (
                rows.repartition(num_partitions, *self.key)
                if num_partitions
                else rows.repartition(*self.key)
            )
            return transform(repartitioned, replace(self, size=0))
        hot_timeline = replace(self, size=self.cuts.size)
        non_hot_timeline = replace(self, cuts=None, size=self.size - hot_timeline.size)
        non_hot_result = non_hot_timeline.apply(
            rows.filter(~self.cuts.is_hot), transform
        )
        return non_hot_result.unionByName(
            transform(rows.filter(self.cuts.is_hot), hot_timeline)
        )

    def _seeds(self, rows: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Build one seed row per block from the partial aggregates of its key's other blocks."""
        partial_aggs = rows.groupBy(*self.key, _BLOCK).agg(
            *(
                measure.summarize(F.col(name), self.order).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self.key).orderBy(_BLOCK)
        seeds = {
            name: measure.seed(F.col(name), window)
            for name, measure in measures.items()
        }
        return partial_aggs.withColumns({**seeds, _IS_SEED: F.lit(True)})


def row_number() -> Measure:
    """Return a measure that numbers the rows of each key, starting at 1."""
    return RunningSum(F.lit(1))


def _apply_window_measures(
    rows: DataFrame, window: WindowSpec, measures: dict[str, Measure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.over(F.col(name), window) for name, measure in measures.items()}
    )


def _required_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if Spark's default suffices.

    Spark never exceeds the configured shuffle partition count, and AQE coalesces partitions by
    compressed size, down to one per core. Neither bounds the number of rows that a task sorts.
    """
    required_partitions = get_required_partitions(spark, row_count)
    default_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_partitions if required_partitions > default_partitions else None


def _repartition_if_needed(
    rows: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition by ``key_cols`` if a window's own shuffle would produce too few partitions."""
    num_partitions = _required_partitions(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *key_cols) if num_partitions else rows


def _find_hot_key_splits(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[_HotKeySplits | None, int]:
    """Choose split points for hot keys, at most a few per task, and estimate the row count."""
    key_hash = F.xxhash64(F.lit(0), *key_cols)
    hot_key_sizes, block_size, total_rows = _find_hot_keys(
        rows.select(key_hash.alias("key_hash"))
    )
    if not hot_key_sizes:
        return None, total_rows

    is_hot = key_hash.isin(list(hot_key_sizes))
    sort_key = F.struct(key_hash.alias("_key_hash"), *order_cols)
    sample = _sample(rows.filter(is_hot).select(sort_key.alias("place")), block_size)
    sorted_sample = F.sort_array(F.collect_list("place"))
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    splits = sample.agg(
        F.filter(sorted_sample, lambda _, index: index % stride == 0).alias("points")
    )
    duplicates = F.filter(
        "points", lambda point, index: point == F.get("points", index - 1)
    )
    points_json, num_points, duplicates_json = splits.select(
        F.to_json("points"), F.size("points"), F.to_json(F.array_distinct(duplicates))
    ).first()
    points_schema = splits.schema["points"].dataType
    points = F.sort_array(F.from_json(F.lit(points_json), points_schema))
    skewed_points = (
        None
        if duplicates_json == "[]"
        else F.from_json(F.lit(duplicates_json), points_schema)
    )
    return (
        _HotKeySplits(
            is_hot,
            sort_key,
            points,
            num_points,
            sum(hot_key_sizes.values()),
            skewed_points,
        ),
        total_rows,
    )


def _find_hot_keys(hashes: DataFrame) -> tuple[dict[int, int], int, int]:
    """Return estimated row counts by hot-key hash, the block size and the estimated total rows.

    A key is hot if it is larger than a block. A block is a fixed fraction of the average
    partition, so there are at most ``max_blocks`` hot keys. The average partition size is
    bounded regardless of the input size.
    """
    spark = hashes.sparkSession
    min_block_size = get_max_task_rows(spark)
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    largest_keys = (
        _sample(hashes, min_block_size)
        .rollup("key_hash")
        .agg((F.count("*") / _sample_rate(min_block_size)).alias("size"))
        .filter(F.col("size") > min_block_size)
        .orderBy(F.desc("size"))
    )
    key_sizes = dict(largest_keys.take(max_blocks + 1))
    total_rows = int(key_sizes.get(None, 0))
    has_more = len(key_sizes) > max_blocks
    if (
        required_blocks := _BLOCKS_PER_PARTITION
        * get_required_partitions(spark, total_rows)
    ) > max_blocks:
        max_blocks = required_blocks
        if has_more:
            key_sizes = dict(largest_keys.take(max_blocks + 1))
    key_sizes.pop(None, None)
    block_size = max(min_block_size, total_rows // max_blocks)
    hot_key_sizes = {
        key_hash: int(size) for key_hash, size in key_sizes.items() if size > block_size
    }
    return hot_key_sizes, block_size, total_rows


def _sample_rate(block_size: int) -> float:
    return min(1.0, _SAMPLES_PER_BLOCK / block_size)


def _sample(rows: DataFrame, block_size: int) -> DataFrame:
    return rows.sample(fraction=_sample_rate(block_size), seed=_SAMPLE_SEED)
