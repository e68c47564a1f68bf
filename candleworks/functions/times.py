"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# JSON writer options that serialize timestamps at full precision as ISO 8601 strings ending in Z.
UTC_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DATETIME_MINUTE_PATTERN = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, so timestamps before 1970 fall in the correct bucket."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + micros)


def floor_time(time: Column | str, micros: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned period of ``micros`` microseconds."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(time), DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with no zone suffix and with microseconds only if nonzero."""
    text = to_csv(
        struct(time),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return replace(text, lit(".000000"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date-time string, assuming UTC if it has no zone. Return null for any other input.

    A plain cast would also accept bare years, dates and padded strings, and would use the session time zone.
    """
    normalized = (
        when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            regexp_replace(text, r"T\d\d:\d\d", "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")
