"""Predict a job's failure risk from features available at its start time.

A logistic regression learns the fleet-wide effects of job size, position in the application and
time of day. Each application name then gets an offset from its own history, shrunk towards 0 when
that history is short. The offsets are computed with an aggregation, so they scale to any number
of application names.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import log_scale, null_to_zero
from runlens.functions.times import MS_PER_DAY, timestamp_literal, is_known_timestamp
from runlens.learning.linear import assemble_features, weighted_sum
from runlens.model import FAILED, JOB, SUCCEEDED
from runlens.operators.app_names import with_app_name
from runlens.operators.frames import lookup
from runlens.operators.keys import deduplicate_by_key
from runlens.scratch import materialize

# Smoothing pseudo-count added to each application name's observed and expected failures.
_PRIOR_FAILURES = 2.0


def predict_job_failure(
    applications: DataFrame, jobs: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on the jobs that started before ``train_until``, and score the remaining jobs."""
    completed_jobs = deduplicate_by_key(
        jobs, JOB, "start_time", "num_stages", "status"
    ).filter(F.col("status").isin(SUCCEEDED, FAILED) & is_known_timestamp("start_time"))
    examples = materialize(
        with_app_name(completed_jobs, applications).withColumn(
            "failed", F.col("status") == FAILED
        )
    )
    is_training = F.col("start_time") < timestamp_literal(train_until)
    train_df = examples.filter(is_training)
    log_odds = _fit_fleet_model(train_df)

    observed = F.count_if("failed") + _PRIOR_FAILURES
    expected = F.sum(_sigmoid(log_odds)) + _PRIOR_FAILURES
    offsets = train_df.groupBy("app_name").agg(
        F.log(observed / expected).alias("offset")
    )
    return lookup(examples.filter(~is_training), offsets, ["app_name"]).select(
        *JOB.key,
        "failed",
        _sigmoid(log_odds + null_to_zero("offset")).alias("failure_risk"),
    )


def _build_features() -> list[Column]:
    time_of_day = F.unix_millis("start_time") % MS_PER_DAY * (2 * math.pi / MS_PER_DAY)
    return [
        log_scale("num_stages"),
        F.isnull("num_stages").cast("double"),
        (F.col("spark_job_id") == 0).cast("double"),
        F.sin(time_of_day),
        F.cos(time_of_day),
    ]


def _fit_fleet_model(train_df: DataFrame) -> Column:
    """Fit the model and return the log odds of failure, or a constant if either class is absent."""
    num_failed, num_succeeded = train_df.agg(
        F.count_if("failed"), F.count_if(~F.col("failed"))
    ).first()
    if not (num_failed and num_succeeded):
        return F.lit(math.log((num_failed + 1) / (num_succeeded + 1)))
    features = _build_features()
    estimator = LogisticRegression(regParam=1 / (num_failed + num_succeeded), tol=1e-4)
    model = estimator.fit(
        train_df.select(
            assemble_features(features), F.col("failed").cast("double").alias("label")
        )
    )
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
