"""Course weeks, and timestamps that don't depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def course_week_number(day_offset: Column | str) -> Column:
    """Convert a day offset to a course week. Days 0 to 6 are week 1, and all days before the start are week 0."""
    day_offset = F.col(day_offset) if isinstance(day_offset, str) else day_offset
    return F.when(day_offset < 0, 0).otherwise(F.floor(day_offset / DAYS_PER_WEEK) + 1)


def course_week_label(week_column: str) -> Column:
    """'Before course' for week 0, else 'Week' and its number."""
    return F.when(F.col(week_column) == 0, "Before course").otherwise(
        F.concat(F.lit("Week "), F.col(week_column).cast("string"))
    )


def as_utc(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, dropping any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value as the first attempt."""
    return timestamp_ntz_literal(datetime.now(timezone.utc))
