"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_hour(ts) * SECONDS_PER_HOUR)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds for comparison with :func:`micros_between`."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
