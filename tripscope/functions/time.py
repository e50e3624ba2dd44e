"""UTC time parts and trip durations as native column expressions.

Dates and hours are computed from epoch seconds rather than through the
session time zone, so a report is the same whatever zone the caller's
session uses, and a trip across a clock change counts elapsed seconds.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in whole seconds; negative when dropoff comes first."""
    return F.unix_seconds(dropoff) - F.unix_seconds(pickup)


def whole_hours(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in milliseconds, in whole hours truncated toward zero."""
    millis = F.unix_millis(dropoff) - F.unix_millis(pickup)
    return _div(millis, 3_600_000)


def _div(numerator: Column, denominator: int) -> Column:
    # Integral division truncating toward zero, as SQL's ``div`` does: the
    # remainder takes the dividend's sign, so the difference is an exact multiple.
    return ((numerator - numerator % denominator) / denominator).cast("long")


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC wall-clock value given as text or datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(value) -> date:
    """A ``date`` from text (yyyy-MM-dd) or a date."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(value)
