"""Check running aggregates and quantiles against plain Python, with and without key splitting."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from runlens.operators.quantiles import build_distribution, median, percentile
from runlens.operators.timeline import (
    KeyTotal,
    LastNonNull,
    RunningMax,
    RunningSum,
    Timeline,
)
from runlens.session import PARTITION_ROWS_SETTING, TASK_ROWS_SETTING, settings
from tests.builders import make_df
from tests.compare import as_tuples, sorted_rows

SCHEMA = "key string, tick int, name string, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed across a few keys, with most rows tied on the first sort column."""
    rng = Random(3)
    keys = rng.choices(["hot", None, "", "small", "tiny"], [60, 25, 10, 3, 1], k=400)
    return [
        (
            key,
            rng.choice([7, 7, n]),
            f"{n:03}",
            rng.choice([None, None, rng.randrange(-9, 40)]),
        )
        for n, key in enumerate(keys)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups


def values(rows: list[tuple]) -> list[int]:
    return [row[3] for row in rows if row[3] is not None]


def test_window_aggregates_match_python_reference(spark, rows, any_task_size):
    df = make_df(spark, rows, SCHEMA)
    value_col = F.col("value")
    result_df = Timeline.of(df, ["key"], ["tick", "name"]).scan(
        df,
        so_far=RunningSum(value_col),
        record=RunningMax(value_col, inclusive=False),
        rare=LastNonNull(F.when(value_col > 37, value_col)),
        whole=KeyTotal(value_col),
    )
    expected = []
    for group in group_by_key(rows).values():
        for index, row in enumerate(group):
            window_values = values(group[: index + 1])
            expected.append(
                (
                    *row,
                    sum(window_values) if window_values else None,
                    max(values(group[:index]), default=None),
                    next(
                        (value for value in reversed(window_values) if value > 37), None
                    ),
                    sum(values(group)) if values(group) else None,
                )
            )
    assert sorted_rows(result_df) == sorted_rows(expected)


@pytest.mark.parametrize("count", [3, 20])
def test_preceding_rows_match_python_reference(spark, rows, any_task_size, count):
    df = make_df(spark, rows, SCHEMA)
    result_df = Timeline.of(df, ["key"], ["tick", "name"]).preceding(
        df, "name", count, "before"
    )
    assert dict(as_tuples(result_df.select("name", "before"))) == {
        row[2]: [prev_row[2] for prev_row in group[max(0, index - count) : index]]
        for group in group_by_key(rows).values()
        for index, row in enumerate(group)
    }


def test_unrepresentative_sample_does_not_change_results(spark, rows, tiny_tasks):
    df = make_df(spark, rows, SCHEMA)
    biased_df = df.filter("key = 'hot'").withColumn("tick", F.col("tick") * 3 - 200)
    results = [
        Timeline.of(sample_df, ["key"], ["tick", "name"]).scan(
            df, sum=RunningSum(F.col("value"))
        )
        for sample_df in (df.limit(0), biased_df)
    ]
    assert sorted_rows(results[0]) == sorted_rows(results[1])


def test_quantiles_match_python_reference(spark, rows, any_task_size):
    quantiles_df = build_distribution(
        make_df(spark, rows, SCHEMA), ["key"], "value"
    ).agg(median("value"), percentile("value", 95))
    values_by_key = {
        key: sorted(values(group))
        for key, group in group_by_key(rows).items()
        if values(group)
    }
    assert {key: (p50, p95) for key, p50, p95 in as_tuples(quantiles_df)} == {
        key: (
            statistics.median(ordered),
            ordered[math.ceil(len(ordered) * 95 / 100) - 1],
        )
        for key, ordered in values_by_key.items()
    }


def test_skewed_key_is_split_across_partitions(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "id")
    no_coalesce_conf = {
        TASK_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        result_df = Timeline.of(df, ["key"], ["id"]).scan(
            df, sum=RunningSum(F.col("id"))
        )
        partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("sum")
        )
        assert max(size for _, size in as_tuples(partition_sizes_df)) < 9_000


@pytest.mark.parametrize("keys", [1, 12, 6000])
def test_partition_size_is_bounded_with_few_shuffle_partitions(spark, keys):
    df = spark.range(60_000).selectExpr(f"id % {keys} AS key", "id")
    few_partitions_conf = {
        TASK_ROWS_SETTING: "250",
        PARTITION_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, few_partitions_conf):
        result_df = Timeline.of(df, ["key"], ["id"]).scan(
            df, number=RunningSum(F.lit(1))
        )
        is_correct = F.col("number") == F.floor(F.col("id") / keys) + 1
        partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(is_correct)
        )
        sizes = [size for _, size in as_tuples(partition_sizes_df)]
    assert sum(sizes) == 60_000 and max(sizes) < 4_000


@pytest.mark.parametrize("repeated", ["id DIV 2", "-1", "null"])
def test_distinct_removes_duplicates_in_bounded_partitions(spark, repeated):
    df = spark.range(30_000).selectExpr(
        "id < 0 AS key",
        f"if(id < 20000, id DIV 2, {repeated}) AS at",
        "id % 3 = 0 AS detail",
    )
    few_partitions_conf = {
        TASK_ROWS_SETTING: "250",
        PARTITION_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, few_partitions_conf):
        timeline = Timeline.of(df, ["key"], ["at"])
        actual = as_tuples(
            timeline.distinct(df).withColumn("task", F.spark_partition_id())
        )
    assert (timeline.cuts.crowded is None) == (repeated == "id DIV 2")
    assert sorted_rows([row[:-1] for row in actual]) == sorted_rows(df.distinct())
    assert max(Counter(row[-1] for row in actual).values()) < 2_000
