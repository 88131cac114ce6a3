"""Batch jobs that read files and write tables."""
