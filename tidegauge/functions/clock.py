"""Date and time arithmetic.

Event times are ``timestamp_ntz`` values in UTC. No expression here depends on the session
time zone, so results are the same wherever a job runs.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = timedelta(minutes=15)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

# Exceeds the number of days between year 1 and 1970. It is divisible by every integer up to 16,
# so time windows keep their alignment.
_STREAM_TIME_OFFSET = timedelta(days=720_720)


def to_naive_utc(as_of: datetime) -> datetime:
    """Convert ``as_of`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of


def yesterday(as_of: datetime) -> date:
    """Return the last complete UTC day before ``as_of``."""
    return to_naive_utc(as_of).date() - DAY


def current_bucket_start(
    as_of: datetime, bucket_size: timedelta = QUARTER_HOUR
) -> datetime:
    """Return the start of the bucket that is still open at ``as_of``."""
    now = to_naive_utc(as_of)
    return now - (now - _EPOCH) % bucket_size


def timestamp_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    iso_string = (
        to_naive_utc(value) if isinstance(value, datetime) else value
    ).isoformat()
    return F.lit(iso_string).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark time windows and watermarks."""
    return f"{duration // _MICROSECOND} microseconds"


def floor_time(
    timestamp: Column | str, bucket_size: timedelta = QUARTER_HOUR
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``.

    Uses ``F.window``, which is limited to one per ``select`` and drops rows with null timestamps.
    """
    return F.window(timestamp, format_duration(bucket_size)).start


def start_of_day(day: Column | str) -> Column:
    """Truncate a date or timestamp to midnight as ``timestamp_ntz``."""
    return F.to_date(day).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def time_of_day(timestamp: Column) -> Column:
    """Return the interval since midnight."""
    return timestamp - start_of_day(timestamp)


def format_clock_time(timestamp: Column | str) -> Column:
    """Format a timestamp as 24-hour ``HH:MM``."""
    return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))


def buckets_of_day(day: Column | str, bucket_size: timedelta = QUARTER_HOUR) -> Column:
    """Return an array of all bucket start times for a day."""
    start = start_of_day(day)
    return F.sequence(start, start + (DAY - bucket_size), F.lit(bucket_size))


def microseconds(interval: Column) -> Column:
    """Convert a day-time interval to integer microseconds."""
    return F.call_function("div", interval, F.lit(_MICROSECOND))


def seconds(interval: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return microseconds(interval) / 1_000_000


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware ``timestamp``."""
    return F.timestamp_micros(microseconds(timestamp - timestamp_lit(_EPOCH)))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. Inverse of ``to_instant``."""
    return timestamp_lit(_EPOCH) + F.lit(_MICROSECOND) * F.unix_micros(instant)


def to_stream_time(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a shifted timestamp that is safe for watermarking.

    Watermarks require timezone-aware timestamps and start at the Unix epoch, dropping rows at or
    before it. Event times are therefore shifted forward by about 2,000 years. The offset is
    visible in streaming progress reports.
    """
    return to_instant(timestamp + _STREAM_TIME_OFFSET)


def from_stream_time(stream_time: Column) -> Column:
    """Restore the original UTC ``timestamp_ntz``. Inverse of ``to_stream_time``."""
    return from_instant(stream_time) - _STREAM_TIME_OFFSET
