"""Arithmetic on metrics, which can be null, negative or very large."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1_048_576


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def log_scale(value: Column | str) -> Column:
    """Return ``log(1 + value)``, treating null and negative values as 0."""
    return F.log1p(non_negative(value))


def widen_integer(value: Column | str) -> Column:
    """Cast an integer to ``decimal(28, 0)`` to avoid overflow in sums and differences."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28, 0)")


def narrow_to_long(value: Column) -> Column:
    """Cast a widened integer back to ``bigint``, returning null on overflow."""
    return value.try_cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def sum_without_overflow(value: Column | str) -> Column:
    """Sum as an exact decimal to avoid 64-bit overflow, then cast the result to double."""
    return sum_or_zero(widen_integer(value)).cast("double")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_log2(value: Column) -> Column:
    """Compute ``floor(log2(value))`` exactly for a positive integer."""
    return F.length(F.bin(value)) - 1


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)
