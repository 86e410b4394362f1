"""Arithmetic on ``timestamp_ntz`` values in UTC.

``date_trunc``, ``unix_seconds`` and ``timestampdiff`` convert through the session time zone and give incorrect
results around DST transitions. Interval arithmetic is unaffected, so this module uses it throughout.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds at the start of year 1 and the end of year 9999.
_CALENDAR_START_EPOCH_SECONDS = -62_135_596_800
_CALENDAR_END_EPOCH_SECONDS = 253_402_300_800

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_LOCAL = rf"{DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
_ISO_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def at(timestamp: datetime) -> Column:
    """Return a timestamp literal. A naive ``timestamp`` is treated as UTC, regardless of the system time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def date_literal(day: date) -> Column:
    """Return a date literal. ``lit`` converts through ``java.sql.Date``, which fails on early years."""
    return F.expr(f"DATE '{day.isoformat()}'")


def now() -> Column:
    return at(datetime.now(timezone.utc))


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count}' SECOND")


def _tick_interval(ticks_per_second: int) -> Column:
    return F.expr(f"INTERVAL '{1 / ticks_per_second:.6f}' SECOND")


def _from_epoch(ticks: Column, ticks_per_second: int) -> Column:
    in_range = ticks.between(
        _CALENDAR_START_EPOCH_SECONDS * ticks_per_second,
        _CALENDAR_END_EPOCH_SECONDS * ticks_per_second - 1,
    )
    return F.when(
        in_range, at(datetime(1970, 1, 1)) + ticks * _tick_interval(ticks_per_second)
    )


def from_epoch_seconds(unix_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return _from_epoch(unix_seconds, 1)


def from_epoch_millis(unix_millis: Column) -> Column:
    return _from_epoch(unix_millis, 1_000)


def from_epoch_micros(unix_micros: Column) -> Column:
    return _from_epoch(unix_micros, 1_000_000)


def from_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`` to a UTC timestamp, or null for any other format."""
    local_timestamp = F.regexp_extract(
        text, rf"\A({_ISO_LOCAL})(?:Z|{_ISO_OFFSET})?\z", 1
    ).try_cast("timestamp_ntz")
    suffix = F.substring(text, -6, 6)
    utc_offset = (
        F.when(suffix.rlike(_ISO_OFFSET), suffix)
        .otherwise("0:00")
        .cast("interval hour to minute")
    )
    utc_timestamp = local_timestamp - utc_offset
    return F.when(
        utc_timestamp.between(at(datetime.min), at(datetime.max)), utc_timestamp
    )


def _ticks_between(start: Column, end: Column, ticks_per_second: int) -> Column:
    """Return the number of elapsed ticks, truncated towards zero."""
    return F.call_function("div", end - start, _tick_interval(ticks_per_second))


def _to_epoch(timestamp: Column, ticks_per_second: int) -> Column:
    """Return ticks since the Unix epoch. Counting from year 1 makes truncation round down, even before 1970."""
    return (
        _ticks_between(at(datetime.min), timestamp, ticks_per_second)
        + _CALENDAR_START_EPOCH_SECONDS * ticks_per_second
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return _to_epoch(timestamp, 1)


def epoch_millis(timestamp: Column) -> Column:
    return _to_epoch(timestamp, 1_000)


def epoch_micros(timestamp: Column) -> Column:
    return _to_epoch(timestamp, 1_000_000)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return _ticks_between(start, end, 1_000_000) / 1e6


def millis_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole milliseconds."""
    return _ticks_between(start, end, 1_000)


def floor_to(timestamp: Column, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_seconds``, aligned to the Unix epoch (UTC midnight)."""
    return from_epoch_seconds(
        F.floor(epoch_seconds(timestamp) / interval_seconds) * interval_seconds
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
