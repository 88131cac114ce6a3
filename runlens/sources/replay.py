"""Replay archived tables as source files, to run a batch or streaming job on historical data.

Rows are written unchanged. Each replay function adds one delivery (a batch of files) at a time
to ``target_dir`` and yields its label, so the caller can run its job between deliveries.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.functions.times import utc_date
from runlens.model import Entity
from runlens.operators.frames import union_by_name
from runlens.scratch import ScratchDir
from runlens.session import run_concurrently, settings


def single_delivery() -> Column:
    """Assign all rows to a single delivery."""
    return F.lit(0)


def random_deliveries(num_deliveries: int) -> Column:
    """Randomly assign each row to one of ``num_deliveries`` deliveries."""
    return F.floor(F.rand(seed=1) * num_deliveries)


def seq_ordered_deliveries(events_df: DataFrame, num_deliveries: int) -> Column:
    """Bucket events into similar-sized deliveries by ``seq`` quantile, preserving per-run order."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        events_df.approxQuantile("seq", probabilities, 0.01) if probabilities else []
    )
    bucket = sum(((F.col("seq") > bound).cast("int") for bound in bounds), F.lit(0))
    return F.format_string("%06d", bucket)


def replay_events(
    raw_df: DataFrame, target_dir: str, delivery_col: Column
) -> Iterator[str]:
    """Replay lifecycle events as Parquet files."""
    return _deliver(
        raw_df.withColumn("stem", F.lit("events")), target_dir, delivery_col, "parquet"
    )


def replay_logs(
    lines_df: DataFrame, target_dir: str, delivery_col: Column
) -> Iterator[str]:
    """Replay driver log lines as text files."""
    return _deliver(
        lines_df.select("line", F.lit("stdout").alias("stem")),
        target_dir,
        delivery_col,
        "log",
    )


def replay_landing(
    landing_dfs: Mapping[Entity, DataFrame], target_dir: str, delivery_col: Column
) -> Iterator[str]:
    """Replay landing lines as per-entity JSON Lines files."""
    lines_df = union_by_name(
        df.select(
            "line", F.lit(entity.plural).alias("stem"), delivery_col.alias("delivery")
        )
        for entity, df in landing_dfs.items()
    )
    return _deliver(lines_df, target_dir, F.col("delivery"), "jsonl")


def replay_landed_files(
    landing_dfs: Mapping[Entity, DataFrame], target_dir: str
) -> Iterator[str]:
    """Recreate the original landing files one UTC date at a time, yielding each date.

    File names that the loader would not match are hashed and given the entity's prefix and suffix.
    """
    spark = next(iter(landing_dfs.values())).sparkSession

    def with_partition_columns(entity: Entity) -> DataFrame:
        name = F.col("file_name")
        fallback_name = F.format_string(f"{entity.plural}-%s.jsonl", F.sha1(name))
        output_name = F.when(
            name.rlike(rf"\A{entity.plural}[\w.-]*\.jsonl\z"), name
        ).otherwise(fallback_name)
        day = utc_date("landed_at").alias("day")
        return landing_dfs[entity].select(
            day, output_name.alias("file"), "line_no", "line"
        )

    filesystem.make_folder(spark, target_dir)
    with ScratchDir(spark) as scratch:
        staging_dir = scratch.path("staged")
        renames_by_day = defaultdict(list)
        lines_df = union_by_name(map(with_partition_columns, landing_dfs)).repartition(
            "day", "file"
        )
        sorted_df = lines_df.sortWithinPartitions("day", "file", "line_no").drop(
            "line_no"
        )
        sorted_df.write.partitionBy("day", "file").text(staging_dir)
        for file in filesystem.list_files(spark, staging_dir, "day=*/file=*/part-*"):
            day, name = re.findall(r"/day=([^/]+)/file=([^/]+)/", file.path)[-1]
            renames_by_day[day].append(
                partial(filesystem.rename, spark, file.path, f"{target_dir}/{name}")
            )
        for day in sorted(renames_by_day):
            run_concurrently(spark, renames_by_day[day])
            yield day


def _deliver(
    df: DataFrame, target_dir: str, delivery_col: Column, extension: str
) -> Iterator[str]:
    """Stage all files in one Spark job, then move them to ``target_dir`` in label order."""
    spark = df.sparkSession
    filesystem.make_folder(spark, target_dir)
    with ScratchDir(spark) as scratch:
        staging_dir = scratch.path("staged")
        writer = df.withColumn("delivery", delivery_col).write.partitionBy(
            "delivery", "stem"
        )
        # Concurrent output writers let a task avoid sorting its rows by delivery.
        with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
            writer.format("parquet" if extension == "parquet" else "text").save(
                staging_dir
            )
        files_by_label = defaultdict(list)
        for file in filesystem.list_files(
            spark, staging_dir, "delivery=*/stem=*/part-*"
        ):
            label, stem = re.findall(r"/delivery=([^/]+)/stem=([^/]+)/", file.path)[-1]
            files_by_label[label].append((stem, file.path))
        for label in sorted(files_by_label):
            for index, (stem, path) in enumerate(files_by_label[label]):
                filesystem.rename(
                    spark, path, f"{target_dir}/{stem}-{label}-{index}.{extension}"
                )
            yield label
