"""Approximate aggregates over the full stage history, using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import utc_date
from runlens.scratch import materialize

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
_HLL_BITS = 14

# A KLL sketch's worst-case normalized rank error is roughly this constant / sketch size.
_KLL_ERROR = 3
_MAX_KLL_SIZE = 65_535

# A frequent-items sketch's count error is at most this constant * row count / items tracked.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def approx_stage_percentiles(
    stages: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate p50, p95 and p99 run times per stage name. Each estimate is an observed value."""
    percents = (50, 95, 99)
    # The KLL sketch stores exact integers, whereas percentile_approx rounds them to doubles.
    sketch_size = min(math.ceil(_KLL_ERROR / rank_error), _MAX_KLL_SIZE)
    sketch = F.kll_sketch_agg_bigint("executor_run_time", sketch_size)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([p / 100 for p in percents])
    )
    return (
        stages.dropna(subset=["executor_run_time"])
        .groupBy("stage_name")
        .agg(
            F.count("*").alias("execution_count"),
            *(
                estimates[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
    )


def approx_active_applications(stages: DataFrame) -> DataFrame:
    """Estimate daily distinct applications and stage names, and rolling 7-day applications.

    The input is scanned once; the 7-day count comes from the union of the daily sketches.
    """
    daily_sketches = (
        stages.dropna(subset=["created_at"])
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            _distinct_sketch("spark_app_id").alias("ids"),
            _distinct_sketch("stage_name").alias("names"),
        )
    )

    def get_daily_value(value: Column) -> Column:
        return F.max(F.when(F.col("day") == F.col("activity_date"), value))

    return (
        daily_sketches.withColumn(
            "activity_date", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("activity_date")
        .agg(
            get_daily_value(F.col("rows")).alias("stage_rows"),
            get_daily_value(F.hll_sketch_estimate("ids")).alias("applications"),
            get_daily_value(F.hll_sketch_estimate("names")).alias("stage_names"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("applications_7d"),
        )
        .filter(F.col("stage_rows").isNotNull())
    )


def frequent_stage_names(
    stages: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the stage names with at least ``share`` of the rows, without shuffling rare names.

    Each count is accurate to within ``error`` times the row count. There are no false negatives,
    and names with less than ``share - 2 * error`` of the rows are never reported.
    """
    # A name omitted from a group's top-k has a count of at most twice that group's sketch error.
    max_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    k = math.ceil(2 / error)
    top_k = F.call_function(
        "approx_top_k", F.col("stage_name"), F.lit(k), F.lit(max_tracked)
    )
    # Use several merge groups to avoid merging every partition's sketch in a single task.
    groups = materialize(
        stages.dropna(subset=["stage_name"])
        .select(
            "stage_name", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), top_k.alias("top"))
    )
    return (
        groups.select(F.inline("top"))
        .groupBy(F.col("item").alias("stage_name"))
        .agg(F.sum("count").alias("estimated_count"))
        .withColumn("total_rows", groups.agg(F.sum("rows")).scalar())
        .filter(F.col("estimated_count") >= (share - error) * F.col("total_rows"))
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would treat an empty string as null.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_BITS
    )
