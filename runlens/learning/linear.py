"""Helpers for linear models that are fitted with Spark ML and scored with column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_features(features: Iterable[Column | str]) -> Column:
    """Assemble the ``features`` vector column expected by Spark ML estimators."""
    return array_to_vector(F.array(*features)).alias("features")


def weighted_sum(
    features: Sequence[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the features plus the intercept."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
