"""Conversions between epoch milliseconds and UTC ``TIMESTAMP_NTZ`` values.

``timestampdiff``, ``unix_millis`` and ``date_trunc`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. Interval arithmetic does not.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and the last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Options that preserve microsecond precision in ``to_json`` and ``from_json``.
MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def instant(time: datetime | str) -> Column:
    """Build a UTC timestamp literal from a string or a naive datetime."""
    return lit(str(time)).cast("timestamp_ntz")


def is_valid_epoch_ms(millis: Column) -> Column:
    """Return whether epoch milliseconds are non-null and within the years 1 to 9999."""
    return millis.isNotNull() & millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null for invalid values."""
    return when(
        is_valid_epoch_ms(millis), timestamp_add("MILLISECOND", millis, _epoch())
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def to_epoch_seconds(time: Column) -> Column:
    return seconds_between(_epoch(), time)


def to_epoch_micros(time: Column) -> Column:
    return (to_epoch_seconds(time) * 1_000_000).cast("long")


def to_epoch_ms(time: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor(to_epoch_seconds(time) * 1000).cast("long")


def floor_to_interval(millis: Column, interval_ms: int) -> Column:
    """Round ``millis`` down to a multiple of ``interval_ms``."""
    return millis - pmod(millis, lit(interval_ms))


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_date(time), "week")
