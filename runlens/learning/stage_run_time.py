"""Predict a stage attempt's executor time from its name and size.

A log-log linear regression learns how run time scales with size across the fleet. A separate
intercept and slope are then fitted to the residuals of each stage name, both shrunk towards 0
when the name has few attempts. Unseen stage names fall back to the fleet-wide prediction.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import log_scale, non_negative, null_to_zero
from runlens.functions.times import timestamp_literal
from runlens.learning.linear import assemble_features, weighted_sum
from runlens.model import STAGE
from runlens.operators.frames import lookup
from runlens.operators.keys import deduplicate_by_key
from runlens.scratch import materialize

_SIZE_COLUMNS = (
    "num_tasks",
    "input_bytes",
    "input_records",
    "shuffle_read_bytes",
    "shuffle_read_records",
)

# Ridge penalties for each stage name's intercept (in attempts) and slope (in squared log bytes).
_INTERCEPT_PENALTY = 0.5
_SLOPE_PENALTY = 10.0

_MAX_LOG_RUN_TIME = math.log(2**63)


def predict_stage_run_time(stages: DataFrame, train_until: datetime) -> DataFrame:
    """Train on the attempts recorded before ``train_until``, and predict run time for the rest."""
    required_columns = ("stage_name", "executor_run_time", "created_at", *_SIZE_COLUMNS)
    is_valid = F.col("created_at").isNotNull() & (F.col("executor_run_time") >= 0)
    examples = materialize(
        deduplicate_by_key(stages, STAGE, *required_columns).filter(is_valid)
    )
    is_training = F.col("created_at") < timestamp_literal(train_until)
    fleet_prediction = _fit_fleet_model(examples.filter(is_training))
    examples = examples.withColumns(
        {"fleet": fleet_prediction, "volume": _log_read_volume("bytes")}
    )

    residual = F.log1p("executor_run_time") - F.col("fleet")
    num_attempts = F.count("*")
    slope = F.covar_pop(residual, "volume") / (
        F.var_pop("volume") + _SLOPE_PENALTY / num_attempts
    )
    stage_coefficients = (
        examples.filter(is_training)
        .groupBy("stage_name")
        .agg(
            (F.sum(residual) / (num_attempts + _INTERCEPT_PENALTY)).alias("level"),
            slope.alias("slope"),
            F.avg("volume").alias("usual_volume"),
        )
    )
    stage_adjustment = F.col("level") + F.col("slope") * (
        F.col("volume") - F.col("usual_volume")
    )
    log_prediction = F.least(
        non_negative(F.col("fleet") + null_to_zero(stage_adjustment)),
        F.lit(_MAX_LOG_RUN_TIME),
    )
    return lookup(
        examples.filter(~is_training), stage_coefficients, ["stage_name"]
    ).select(
        *STAGE.key,
        "executor_run_time",
        F.expm1(log_prediction).alias("predicted_run_time"),
    )


def _log_read_volume(unit: str) -> Column:
    input_volume = non_negative(f"input_{unit}").cast("double")
    return F.log1p(input_volume + non_negative(f"shuffle_read_{unit}"))


def _build_features() -> list[Column]:
    log_bytes = _log_read_volume("bytes")
    log_records = _log_read_volume("records")
    log_tasks = log_scale("num_tasks")
    # Fixed overhead dominates small stages, and stages that read nothing don't fit the linear trend.
    has_zero_bytes = (log_bytes == 0).cast("double")
    return [
        log_bytes,
        log_bytes * log_bytes,
        log_records,
        log_tasks,
        log_scale("input_bytes"),
        log_scale("shuffle_read_bytes"),
        has_zero_bytes,
        has_zero_bytes * log_records,
        has_zero_bytes * log_tasks,
    ]


def _fit_fleet_model(train_df: DataFrame) -> Column:
    """Fit the fleet-wide model in one pass, and return its prediction of ``log(1 + run time)``."""
    if train_df.isEmpty():
        return F.lit(0.0)
    features = _build_features()
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        train_df.select(
            assemble_features(features), F.log1p("executor_run_time").alias("label")
        )
    )
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)
