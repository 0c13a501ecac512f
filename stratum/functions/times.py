"""Strict parsing of date-time literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 6 digits, an optional trailing Z.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"


def parse_datetime(text: Column) -> Column:
    """A zone-less timestamp, or null unless the text names a real date and time.

    The shape is checked by pattern first; the cast then rejects impossible
    dates and times such as 2024-02-30 or hour 24. A trailing Z is ignored.
    """
    stripped = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(DATETIME_PATTERN), stripped.try_cast("timestamp_ntz"))


def clock_hours(start: Column, end: Column) -> Column:
    """Hours between two times of day from their hour and minute fields only."""
    return (F.hour(end) - F.hour(start)) + (F.minute(end) - F.minute(start)) / F.lit(60.0)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed hours between two timestamps, dates and fractions of a second included."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
