"""Analyses that fit a model to the telemetry: predictions, profiles and log templates."""
