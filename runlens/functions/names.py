"""Normalize and parse application ids, application names and stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Spark names a stage "<call> at <file>:<line>" unless the application overrides it.
_CALL_SITE_PATTERN = r"\A([A-Za-z0-9_]+) at ([^: \t\r\n]+):[0-9]"


def to_single_line(text: Column | str) -> Column:
    """Replace line feeds with spaces and remove carriage returns. Nulls are preserved."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"))


def clean_name(text: Column | str) -> Column:
    """Normalize an id or name to a single line, replacing null with ``unknown``."""
    return F.coalesce(to_single_line(text), F.lit(UNKNOWN))


def extract_call_name(stage_name: Column | str) -> Column:
    """Extract the call name from a stage name, or return null if it has no call site."""
    return F.nullif(F.regexp_extract(stage_name, _CALL_SITE_PATTERN, 1), F.lit(""))


def extract_source_file(stage_name: Column | str) -> Column:
    """Extract the source file from a stage name, or return null if it has no call site."""
    return F.nullif(F.regexp_extract(stage_name, _CALL_SITE_PATTERN, 2), F.lit(""))
