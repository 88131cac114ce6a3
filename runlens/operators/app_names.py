"""Enrich job and stage records with their application name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.frames import lookup


def with_app_name(df: DataFrame, applications: DataFrame) -> DataFrame:
    """Add the minimum ``app_name`` stored for each row's ``spark_app_id``, or null.

    Unmatched rows are kept because an application record is only written when the application
    ends. Duplicate application records never cause join fan-out.
    """
    named_apps = applications.dropna(subset=["spark_app_id", "app_name"])
    app_names = named_apps.groupBy("spark_app_id").agg(
        F.min("app_name").alias("app_name")
    )
    return lookup(df, app_names, ["spark_app_id"])
