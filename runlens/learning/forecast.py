"""Forecast daily executor hours per application name.

A single application's history is too noisy, so the trend and day-of-week seasonality are learned
from the whole fleet. They are fitted to daily run counts, which a single huge run cannot skew.
Each application's forecast is its own daily mean multiplied by the fleet-wide factor.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import (
    non_negative,
    null_to_zero,
    sum_or_zero,
    sum_without_overflow,
)
from runlens.functions.times import MS_PER_HOUR, timestamp_literal, utc_date
from runlens.model import APPLICATION
from runlens.operators.keys import deduplicate_by_key
from runlens.scratch import materialize

_DAYS_PER_WEEK = 7


def forecast_daily_usage(
    applications: DataFrame, train_until: datetime, days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Return forecast and actual hours for ``days`` days from the UTC date of ``train_until``.

    Every application name seen before that date gets a forecast. The model is trained on all
    days before that date and on no later data.
    """
    start_date = utc_date(timestamp_literal(train_until))
    day = F.col("day")
    daily_usage = materialize(
        deduplicate_by_key(
            applications, APPLICATION, "app_name", "end_time", "total_executor_run_time"
        )
        .dropna(subset=["app_name", "end_time"])
        .withColumn("day", F.datediff(utc_date("end_time"), start_date))
        .filter(day < days)
        .groupBy("app_name", "day")
        .agg(
            F.count("*").alias("runs"),
            (
                sum_without_overflow(non_negative("total_executor_run_time"))
                / MS_PER_HOUR
            ).alias("hours"),
        )
    )
    fleet_history = _collect_fleet_history(daily_usage.filter(day < 0))
    training_hours = sum_or_zero(F.when(day < 0, F.col("hours")))
    actuals = F.collect_list(F.when(day >= 0, F.struct("day", "hours")))
    return (
        daily_usage.groupBy("app_name")
        .agg(
            F.min("day").alias("first_seen"),
            (training_hours / len(fleet_history)).alias("usual_hours"),
            F.map_from_entries(actuals).alias("actual"),
        )
        .filter(F.col("first_seen") < 0)
        .select(
            "*",
            F.posexplode(F.lit(forecast_daily_factors(fleet_history, days))).alias(
                "day", "factor"
            ),
        )
        .select(
            "app_name",
            F.date_add(start_date, day).alias("forecast_date"),
            null_to_zero(F.try_element_at("actual", day)).alias("actual_hours"),
            (F.col("usual_hours") * F.col("factor")).alias("forecast_hours"),
        )
    )


def forecast_daily_factors(history: np.ndarray, days: int) -> list[float]:
    """Forecast each of the next ``days`` days as a multiple of the mean of ``history``.

    The trend is held at its last value, not extrapolated. Each effect is shrunk by the fraction
    attributable to noise, so a history with no pattern yields factors of 1. Factors are also 1
    when the history has no more days than the model has parameters, as noise cannot be estimated.
    """
    if len(history) <= _DAYS_PER_WEEK + 1 or not history.any():
        return [1.0] * days
    day_offsets = np.arange(-len(history), 0)
    weekday = day_offsets % _DAYS_PER_WEEK
    normalized = history / history.mean() - 1

    def average_by_weekday(values: np.ndarray) -> np.ndarray:
        return np.bincount(weekday, values) / np.bincount(weekday)

    centered_days = day_offsets - day_offsets.mean()
    weekday_centered_days = centered_days - average_by_weekday(centered_days)[weekday]
    slope = (
        weekday_centered_days
        @ normalized
        / (weekday_centered_days @ weekday_centered_days)
    )
    seasonality = average_by_weekday(normalized - slope * centered_days)
    residuals = normalized - slope * centered_days - seasonality[weekday]
    noise_variance = residuals @ residuals / (len(history) - _DAYS_PER_WEEK - 1)

    def compute_shrinkage(effect: np.ndarray, num_params: int) -> float:
        return (
            max(0.0, 1 - num_params * noise_variance / (effect @ effect))
            if effect.any()
            else 0.0
        )

    level = (
        1
        + compute_shrinkage(slope * weekday_centered_days, 1)
        * slope
        * centered_days[-1]
    )
    factors = (
        level
        + compute_shrinkage(seasonality[weekday], _DAYS_PER_WEEK - 1)
        * seasonality[np.arange(days) % _DAYS_PER_WEEK]
    )
    return factors.clip(min=0).tolist()


def _collect_fleet_history(train_df: DataFrame) -> np.ndarray:
    """Collect daily fleet run counts, oldest first. The size is bounded by the training days."""
    runs_by_day = dict(train_df.groupBy("day").agg(F.sum("runs")).collect())
    return np.array(
        [runs_by_day.get(day, 0) for day in range(min(runs_by_day, default=-1), 0)]
    )
