"""Capture, load and analyse the execution telemetry of a fleet of Spark applications."""

__version__ = "0.1.0"
