"""Extract UTC calendar fields from epoch seconds.

Fields are computed from epoch days rather than timestamps, so they are independent of the session time zone.
All are null for an invalid time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The limit of a 64-bit nanosecond timestamp, in seconds. Epoch milliseconds fall outside this range.
MAX_EPOCH_SECONDS = 9_223_372_036
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def is_valid_time(seconds: Column) -> Column:
    """Check that the epoch seconds are non-null and within the supported range. Never returns null."""
    return seconds.isNotNull() & seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_date(seconds: Column) -> Column:
    return F.when(
        is_valid_time(seconds),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def utc_hour(seconds: Column) -> Column:
    return F.when(
        is_valid_time(seconds),
        (F.pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int"),
    )


def day_label(seconds: Column) -> Column:
    """Return the UTC date as yyyy-MM-dd."""
    return utc_date(seconds).cast("string")


def week_label(seconds: Column) -> Column:
    """Return the start of the UTC week (Monday) as yyyy-MM-dd."""
    return F.trunc(utc_date(seconds), "week").cast("string")


def month_label(seconds: Column) -> Column:
    """Return the UTC month as yyyy-MM."""
    return F.substring(day_label(seconds), 1, 7)


def time_features(seconds: Column) -> dict[str, Column]:
    """Return hour, weekday (Monday is 0) and month features, all 0 for an invalid time."""
    date = utc_date(seconds)
    parts = {
        "created_hour": utc_hour(seconds),
        "created_weekday": F.weekday(date),
        "created_month": F.month(date),
    }
    return {name: F.coalesce(part, F.lit(0)) for name, part in parts.items()}
