"""Run-over-run trends and similarity grouping for recurring applications and stages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.numbers import null_to_zero, sum_or_zero, widen_integer
from runlens.functions.times import utc_week_start
from runlens.model import APPLICATION, STAGE
from runlens.operators.app_names import with_app_name
from runlens.operators.frames import having_keys_of, lookup
from runlens.operators.keys import deduplicate_by_key, top_n_per_key
from runlens.operators.quantiles import build_distribution, median
from runlens.operators.similarity import group_by_similarity
from runlens.operators.timeline import RunningSum, Timeline
from runlens.scratch import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_SIGMA = 1.4826


def failure_streaks(applications: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed runs per application name, and when each recovered."""
    required_columns = ["app_name", "end_time", "success_flag"]
    runs = deduplicate_by_key(applications, APPLICATION, *required_columns).dropna(
        subset=required_columns
    )
    succeeded = F.col("success_flag")
    end_time = F.col("end_time")
    # A streak and the success that ends it have the same number of prior successes.
    prior_successes = RunningSum(F.when(succeeded, 1), inclusive=False)
    first_failure = F.min(F.when(~succeeded, F.struct(end_time, "spark_app_id")))
    return (
        _run_history(applications)
        .scan(runs, successes=prior_successes)
        .groupBy("app_name", "successes")
        .agg(
            first_failure["spark_app_id"].alias("first_app_id"),
            F.count_if(~succeeded).alias("failed_runs"),
            first_failure["end_time"].alias("first_failed_at"),
            F.max(F.when(~succeeded, end_time)).alias("last_failed_at"),
            F.max(F.when(succeeded, end_time)).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("successes")
    )


def duration_regressions(
    applications: DataFrame, baseline_runs: int = 10, factor: float = 2.0
) -> DataFrame:
    """Compare each successful run's duration with the trailing median for its application name."""
    required_columns = ["app_name", "end_time", "duration_ms", "success_flag"]
    runs = (
        deduplicate_by_key(applications, APPLICATION, *required_columns)
        .dropna(subset=required_columns)
        .filter(F.col("success_flag") & (F.col("duration_ms") > 0))
    )
    runs_with_history = _run_history(applications).preceding(
        runs, "duration_ms", baseline_runs, "earlier"
    )
    prior_durations = F.sort_array("earlier")
    count = F.size("earlier")
    middle_values = (
        F.get(prior_durations, F.shiftright(index, 1)).cast("double")
        for index in (count - 1, count)
    )
    slowdown = F.col("duration_ms") / F.col("baseline_ms")
    return (
        runs_with_history.filter(count > 0)
        .select(
            "spark_app_id",
            "app_name",
            "duration_ms",
            count.alias("baseline_runs"),
            (sum(middle_values) / 2).alias("baseline_ms"),
        )
        .withColumns({"slowdown": slowdown, "regressed": slowdown > factor})
    )


def compare_latest_runs(applications: DataFrame, stages: DataFrame) -> DataFrame:
    """Compare run times per stage name between the two latest runs of each application name."""
    runs = deduplicate_by_key(
        applications, APPLICATION, "app_name", "end_time"
    ).dropna()
    side_ranks = {"previous": 2, "latest": 1}
    id_columns = [f"{side}_app_id" for side in side_ranks]
    run_pairs = materialize(
        top_n_per_key(
            runs, ["app_name"], [F.desc("end_time"), F.desc("spark_app_id")], 2
        )
        .groupBy("app_name")
        .agg(
            *(
                F.max(F.when(F.col("position") == rank, F.col("spark_app_id"))).alias(
                    f"{side}_app_id"
                )
                for side, rank in side_ranks.items()
            )
        )
        .dropna()
        .withColumn("spark_app_id", F.explode(F.array(*id_columns)))
    )
    matched_stages = having_keys_of(stages, run_pairs, ["spark_app_id"])
    run_times = (
        deduplicate_by_key(matched_stages, STAGE, "stage_name", "executor_run_time")
        .groupBy("spark_app_id", "stage_name")
        .agg(sum_or_zero("executor_run_time").alias("run_time"))
    )
    is_side = {
        side: F.col("spark_app_id") == F.col(f"{side}_app_id") for side in side_ranks
    }
    return (
        lookup(run_times, run_pairs, ["spark_app_id"], "inner")
        .groupBy("app_name", "stage_name", *id_columns)
        .agg(
            *(
                F.sum(F.when(is_side[s], F.col("run_time"))).alias(f"{s}_run_time")
                for s in side_ranks
            )
        )
        .withColumn(
            "change_ms",
            null_to_zero("latest_run_time") - null_to_zero("previous_run_time"),
        )
    )


def stage_run_time_outliers(stages: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find stage attempts with unusually long run times for their stage name.

    The score is a robust z-score of log run time: the distance above the stage name's median, in
    scaled median absolute deviations. This prevents outliers from masking each other.
    """
    run_time = F.col("executor_run_time")
    attempts = deduplicate_by_key(
        stages, STAGE, "stage_name", "executor_run_time"
    ).filter(F.col("stage_name").isNotNull() & (run_time >= 0))
    medians = build_distribution(
        attempts, ["stage_name"], "executor_run_time", like=stages
    ).agg(
        median(run_time).alias("median_ms"), median(F.log1p(run_time)).alias("centre")
    )
    residual = F.log1p(run_time) - F.col("centre")
    attempts_with_median = materialize(lookup(attempts, medians, ["stage_name"]))
    deviations = attempts_with_median.withColumn("deviation", F.abs(residual))
    scaled_mads = build_distribution(deviations, ["stage_name"], "deviation").agg(
        (_MAD_TO_SIGMA * median("deviation")).alias("spread")
    )
    return (
        lookup(
            attempts_with_median.filter(residual > 0),
            scaled_mads,
            ["stage_name"],
            "inner",
        )
        .withColumn("score", F.try_divide(residual, "spread"))
        .filter(F.col("score") > threshold)
        .select(*STAGE.key, "stage_name", run_time, "median_ms", "score")
    )


def stage_week_over_week(stages: DataFrame) -> DataFrame:
    """Compute weekly volume, average run time and week-over-week run time ratio per stage name."""
    weekly_stats = (
        stages.dropna(subset=["stage_name", "created_at", "executor_run_time"])
        .groupBy("stage_name", utc_week_start("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("execution_count"),
            F.avg("executor_run_time").alias("avg_run_time"),
            sum_or_zero("input_bytes").alias("input_bytes"),
        )
    )
    # Window partitions stay small: a stage name has one row per week, however often it runs.
    window = Window.partitionBy("stage_name").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    previous_avg = F.col("previous_avg_run_time")
    return weekly_stats.withColumn(
        "previous_avg_run_time",
        F.when(is_consecutive_week, F.lag("avg_run_time").over(window)),
    ).withColumn(
        "run_time_ratio", F.when(previous_avg > 0, F.col("avg_run_time") / previous_avg)
    )


def stage_scaling_fit(stages: DataFrame) -> DataFrame:
    """Fit a power law of run time against bytes read for each stage name.

    An ``exponent`` above 1 indicates code that scales worse than linearly.
    """
    run_time = F.col("executor_run_time")
    bytes_read = widen_integer(null_to_zero("input_bytes")) + null_to_zero(
        "shuffle_read_bytes"
    )
    regression_args = F.log(run_time), F.log(bytes_read)
    has_variance = F.min(run_time) < F.max(run_time)
    return (
        stages.filter(
            F.col("stage_name").isNotNull() & (bytes_read > 0) & (run_time > 0)
        )
        .groupBy("stage_name")
        .agg(
            F.count_distinct(bytes_read).alias("volumes"),
            F.count("*").alias("observations"),
            F.when(has_variance, F.regr_slope(*regression_args))
            .otherwise(0.0)
            .alias("exponent"),
            F.regr_intercept(*regression_args).alias("intercept"),
            F.when(has_variance, F.regr_r2(*regression_args)).alias("r_squared"),
        )
        .filter(F.col("volumes") >= 3)
        .drop("volumes")
    )


def workload_families(
    applications: DataFrame, stages: DataFrame, overlap: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Group application names that run mostly the same code, based on stage name similarity."""
    app_stages = stages.select("spark_app_id", "stage_name").dropna().distinct()
    item_tokens = with_app_name(app_stages, applications).select(
        F.col("app_name").alias("item"), F.col("stage_name").alias("token")
    )
    components = group_by_similarity(item_tokens.dropna(), overlap)
    families = components.groupBy("component").agg(
        F.min("item").alias("family"), F.count("*").alias("family_size")
    )
    return lookup(components, families, ["component"]).select(
        F.col("item").alias("app_name"),
        F.col("size").alias("stage_names"),
        "family",
        "family_size",
    )


def _run_history(applications: DataFrame) -> Timeline:
    return Timeline.of(applications, ["app_name"], ["end_time", "spark_app_id"])
