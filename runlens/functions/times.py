"""Times and UTC dates. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.numbers import floor_to_multiple

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A timestamp is a 64-bit count of microseconds.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def to_utc(moment: datetime | None) -> datetime:
    """Return ``moment`` in UTC. A naive value is taken to be UTC, and ``None`` means now."""
    if moment is None:
        return datetime.now(timezone.utc)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def duration_to_ms(span: timedelta) -> int:
    """Return the whole milliseconds of a time span."""
    return span // timedelta(milliseconds=1)


def to_epoch_ms(moment: datetime) -> int:
    """Return the whole milliseconds from the epoch to ``moment``."""
    return duration_to_ms(to_utc(moment) - EPOCH)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return F.lit(to_utc(moment))


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; a value that none can hold gives null."""
    return F.timestamp_millis(
        F.when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), millis)
    )


def is_known_timestamp(time: str) -> Column:
    """Tell whether a timestamp is after the epoch, which stands in for an unknown start."""
    return F.col(time) > timestamp_literal(EPOCH)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = floor_to_multiple(F.unix_millis(time), MS_PER_DAY)
    return F.date_from_unix_date((midnight / MS_PER_DAY).cast("int"))


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))
