"""Detect change points: days on which a recurring application's cost made a sustained shift.

Runs are pre-aggregated by application name and day, so each group has at most one row per day
regardless of run frequency. The optimal segmentation is then found exactly by dynamic programming.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import utc_date
from runlens.model import APPLICATION
from runlens.operators.keys import deduplicate_by_key

_SCHEMA = """
    app_name string, first_date date, last_date date, applications bigint,
    typical_run_time double, change_ratio double"""
_TIE_TOLERANCE = 1e-9


def run_time_change_points(applications: DataFrame, least_runs: int = 3) -> DataFrame:
    """Split each application name's successful runs into segments of stable executor time.

    Minimizes the squared deviations of log run time from each segment's mean, plus a per-segment
    penalty of ``2 * var(log run time) * log(number of runs)``. A segment has at least
    ``least_runs`` runs unless it is the only one. Ties prefer fewer segments, then earlier change
    points. ``typical_run_time`` is the geometric mean, and ``change_ratio`` is its ratio to that
    of the previous segment.
    """

    def find_segments(daily_stats: pa.Table) -> pa.Table:
        daily_stats = daily_stats.sort_by("day")
        runs, means, variances = (
            daily_stats[name].to_numpy() for name in ("runs", "mean", "variance")
        )
        overall_mean = np.average(means, weights=runs)
        overall_variance = np.average(
            variances + (means - overall_mean) ** 2, weights=runs
        )
        penalty = 2 * overall_variance * np.log(runs.sum())
        cum_counts, cum_sums = (
            np.append(0, np.cumsum(values))
            for values in (runs, runs * (means - overall_mean))
        )

        # For each suffix of days, track the minimum cost, segment count and first segment's end.
        num_days = len(runs)
        cost = np.append(np.full(num_days, np.inf), 0)
        num_segments = np.zeros(num_days + 1, int)
        next_boundary = np.full(num_days, num_days)
        for start in reversed(range(num_days)):
            ends = np.flatnonzero(
                (cum_counts - cum_counts[start] >= least_runs) & np.isfinite(cost)
            )
            if len(ends):
                gains = (cum_sums[ends] - cum_sums[start]) ** 2 / (
                    cum_counts[ends] - cum_counts[start]
                )
                candidate_costs = cost[ends] + penalty - gains
                tied = np.flatnonzero(
                    candidate_costs <= candidate_costs.min() + _TIE_TOLERANCE
                )
                best = tied[num_segments[ends[tied]].argmin()]
                cost[start], next_boundary[start] = candidate_costs[best], ends[best]
                num_segments[start] = num_segments[ends[best]] + 1

        boundaries = [0]
        while boundaries[-1] < num_days:
            boundaries.append(int(next_boundary[boundaries[-1]]))
        geometric_means = np.exp(
            overall_mean
            + np.diff(cum_sums[boundaries]) / np.diff(cum_counts[boundaries])
        )
        return pa.table(
            {
                "app_name": daily_stats["app_name"].take(boundaries[:-1]),
                "first_date": daily_stats["day"].take(boundaries[:-1]),
                "last_date": daily_stats["day"].take(np.subtract(boundaries[1:], 1)),
                "applications": np.diff(cum_counts[boundaries]),
                "typical_run_time": geometric_means,
                "change_ratio": pa.array(
                    [None, *geometric_means[1:] / geometric_means[:-1]], pa.float64()
                ),
            }
        )

    run_time_column = "total_executor_run_time"
    return (
        deduplicate_by_key(
            applications,
            APPLICATION,
            "app_name",
            "end_time",
            run_time_column,
            "success_flag",
        )
        .filter(F.col("success_flag") & (F.col(run_time_column) > 0))
        .dropna(subset=["app_name", "end_time"])
        .groupBy("app_name", utc_date("end_time").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.avg(F.log(run_time_column)).alias("mean"),
            F.var_pop(F.log(run_time_column)).alias("variance"),
        )
        .groupBy("app_name")
        .applyInArrow(find_segments, _SCHEMA)
    )
