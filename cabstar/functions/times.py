"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``timestampdiff``, ``unix_timestamp`` and ``date_trunc`` first convert naive timestamps to
the session time zone, which distorts results around DST transitions. These helpers avoid that.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstar.functions.numbers import integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(seconds: float) -> Column:
    return F.expr(f"INTERVAL '{seconds:.6f}' SECOND")


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the signed interval from start to end."""
    start, end = (
        F.col(time) if isinstance(time, str) else time for time in (start, end)
    )
    return end - start


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed seconds from start to end, truncated toward zero."""
    return elapsed(start, end).cast("bigint")


def fractional_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed seconds from start to end, with microsecond precision."""
    return elapsed(start, end).cast("decimal(19,6)").cast("double")


def format_duration(seconds: Column) -> Column:
    """Format a duration as ``HH:MM:SS``, dropping the sign and any whole days."""
    day_secs = F.abs(seconds) % DAY
    parts = (
        integer_divide(day_secs, HOUR),
        integer_divide(day_secs, MINUTE) % 60,
        day_secs % MINUTE,
    )
    hours, minutes, secs = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), secs)


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets `seconds` long with a midnight origin."""
    return integer_divide(whole_seconds(timestamp_literal(datetime.min), time), seconds)


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def is_weekend(time: Column | str) -> Column:
    return iso_weekday(time) > 5


def has_reached_age(time: str, days: int, as_of: datetime) -> Column:
    """Check whether the timestamp is at least `days` 24-hour days before `as_of`."""
    return F.col(time) <= timestamp_literal(as_of - timedelta(days=days))


def instant_as_utc(instant: Column) -> Column:
    """Convert a timezone-aware Spark ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_as_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``; the inverse of `instant_as_utc`."""
    seconds = elapsed(timestamp_literal(datetime(1970, 1, 1)), time).cast(
        "decimal(19,6)"
    )
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))
