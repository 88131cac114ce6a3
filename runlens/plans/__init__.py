"""Predefined queries over a telemetry archive, each a function of ``(spark, data_dir)``.

The archive is never modified: a query that runs a batch or streaming job uses a scratch copy
and returns the job's output. Each ``*_sql`` module defines the equivalent DuckDB SQL for the
corresponding plan module, and the tests compare its results with Spark's.
"""
