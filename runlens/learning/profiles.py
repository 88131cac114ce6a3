"""Cluster applications and detect anomalies based on their total resource usage."""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import log_scale
from runlens.learning.linear import assemble_features, weighted_sum
from runlens.model import APPLICATION
from runlens.operators.keys import deduplicate_by_key
from runlens.scratch import materialize

FEATURES = (
    "total_executor_run_time",
    "total_executor_cpu_time",
    "total_input_bytes",
    "total_output_bytes",
    "total_shuffle_write_bytes",
    "total_memory_spilled",
)

_KMEANS_SEED = 1

# Principal components with less variance than this are treated as floating-point noise.
_MIN_VARIANCE = 1e-12


class _FeatureSpace(NamedTuple):
    """Application features standardized to mean 0 and variance 1. Constant features are 0."""

    points: DataFrame
    correlation: np.ndarray


def cluster_application_profiles(
    applications: DataFrame, profiles: int = 5
) -> DataFrame:
    """Group applications into resource profiles with k-means, to guide Spark cluster sizing.

    Profiles are numbered from 0 in ascending order of executor time. ``squared_distance`` is
    measured to the mean of the profile's members.
    """
    points = _standardize_features(applications).points
    num_clusters = points.select(*FEATURES).distinct().limit(profiles).count()
    centers = means = [[0.0] * len(FEATURES)]
    if num_clusters > 1:
        centers, means = _fit_profiles(points, num_clusters)
    assigned = _assign_clusters(points, centers)
    squared_distance = _squared_distances(means)[F.col("profile")]
    return assigned.select(
        "spark_app_id", "profile", squared_distance.alias("squared_distance")
    )


def application_anomaly_scores(applications: DataFrame) -> DataFrame:
    """Score each application's resource usage for anomalies by squared Mahalanobis distance.

    Constant or linearly dependent features do not contribute to the score.
    """
    feature_space = _standardize_features(applications)
    variances, components = np.linalg.eigh(feature_space.correlation)
    features = [F.col(name) for name in FEATURES]
    squared_terms = (
        F.pow(weighted_sum(features, component), 2) / float(variance)
        for variance, component in zip(variances, components.T)
        if variance > _MIN_VARIANCE
    )
    score = sum(squared_terms, F.lit(0.0))
    return feature_space.points.select(
        "spark_app_id", "app_name", score.alias("anomaly_score")
    )


def _standardize_features(applications: DataFrame) -> _FeatureSpace:
    log_features = materialize(
        deduplicate_by_key(
            applications, APPLICATION, "app_name", *FEATURES
        ).withColumns({name: log_scale(name) for name in FEATURES})
    )
    pairs = combinations_with_replacement(FEATURES, 2)
    means, nonconstant_flags, upper_triangle = log_features.agg(
        F.array(*(F.avg(name) for name in FEATURES)),
        F.array(*(F.min(name) < F.max(name) for name in FEATURES)),
        F.array(*(F.coalesce(F.covar_pop(*pair), F.lit(0.0)) for pair in pairs)),
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[np.triu_indices_from(covariance)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    scales = [
        float(variance**-0.5) if is_nonconstant else 0.0
        for variance, is_nonconstant in zip(covariance.diagonal(), nonconstant_flags)
    ]
    scaled_columns = {
        name: (F.col(name) - mean) * scale if scale else F.lit(0.0)
        for name, mean, scale in zip(FEATURES, means, scales)
    }
    return _FeatureSpace(
        log_features.withColumns(scaled_columns), covariance * np.outer(scales, scales)
    )


def _fit_profiles(
    points: DataFrame, profiles: int
) -> tuple[list[list[float]], list[list[float]]]:
    """Fit ``profiles`` non-empty clusters, and return their sorted centers and member means."""
    # One init step per cluster finds enough distinct centers even when most points are identical.
    estimator = KMeans(k=profiles, initSteps=profiles, seed=_KMEANS_SEED, tol=0.01)
    model = estimator.fit(points.select(assemble_features(FEATURES)))
    centers, means = _drop_empty_clusters(
        points, [center.tolist() for center in model.clusterCenters()]
    )
    # K-means can leave a cluster empty. Reseed it at the farthest point, which stays assigned to it.
    for _ in range(profiles):
        if len(centers) == profiles:
            break
        distance_and_point = F.struct(
            F.array_min("distances"), F.array(*FEATURES).alias("point")
        )
        farthest_point = (
            _assign_clusters(points, centers)
            .agg(F.max(distance_and_point)["point"])
            .first()[0]
        )
        centers, means = _drop_empty_clusters(points, [*centers, farthest_point])
    return centers, means


def _drop_empty_clusters(
    points: DataFrame, centers: list[list[float]]
) -> tuple[list[list[float]], list[list[float]]]:
    centers = sorted(centers)
    feature_means = F.array(*(F.avg(name) for name in FEATURES))
    clusters = sorted(
        _assign_clusters(points, centers)
        .groupBy("profile")
        .agg(feature_means)
        .collect()
    )
    return [centers[profile] for profile, _ in clusters], [mean for _, mean in clusters]


def _assign_clusters(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    distances = F.col("distances")
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    with_distances = points.withColumn("distances", _squared_distances(centers))
    return with_distances.withColumn("profile", nearest_cluster)


def _squared_distances(centers: list[list[float]]) -> Column:
    def squared_distance_to(center: Column) -> Column:
        return sum(
            F.pow(F.col(name) - center[index], 2) for index, name in enumerate(FEATURES)
        )

    return F.transform(F.lit(centers), squared_distance_to)
