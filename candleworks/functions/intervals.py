"""The 15 interval codes and their half-open UTC time buckets.

Buckets are aligned to the Unix epoch, except that weeks start on Monday and ``1M`` is the calendar month.
Codes are case-sensitive; an unknown code yields a null duration and null buckets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    expr,
    isnotnull,
    lit,
    month,
    substring_index,
    timestamp_micros,
    try_element_at,
    unix_date,
    unix_micros,
    when,
    year,
)

from candleworks.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    floor_div,
    add_micros,
    utc_day,
)

WEEK = "1w"
MONTH = "1M"

# Interval codes supported by the exchange, with durations in microseconds; a month is at most 31 days.
INTERVAL_MICROS = {
    "1m": MINUTE,
    "3m": 3 * MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "2h": 2 * HOUR,
    "4h": 4 * HOUR,
    "6h": 6 * HOUR,
    "8h": 8 * HOUR,
    "12h": 12 * HOUR,
    "1d": DAY,
    "3d": 3 * DAY,
    "1w": 7 * DAY,
    "1M": 31 * DAY,
}
INTERVAL_CODES = tuple(INTERVAL_MICROS)

_INTERVAL_MICROS_SQL = "map({})".format(
    ", ".join(f"'{code}', {micros}L" for code, micros in INTERVAL_MICROS.items())
)
_FIRST_MONDAY = 4 * DAY

CANDLES_PER_PARTITION = 4096


def nominal_duration(code: Column) -> Column:
    """Return the bucket duration in microseconds, treating a month as 31 days."""
    return try_element_at(expr(_INTERVAL_MICROS_SQL), code)


def is_valid_interval(code: Column) -> Column:
    return isnotnull(nominal_duration(code))


def bucket_index(time: Column | str, code: Column) -> Column:
    """Return the index of the bucket containing ``time``. Consecutive buckets have consecutive indexes."""
    day = utc_day(time)
    return when(code == MONTH, (year(day) - 1970) * 12 + month(day) - 1).otherwise(
        floor_div(unix_micros(time) - _origin(code), nominal_duration(code))
    )


def bucket_start(index: Column, code: Column) -> Column:
    """Return the start timestamp of the bucket at ``index``."""
    month_start = unix_date(add_months(expr("date '1970-01-01'"), index)) * DAY
    fixed_start = index * nominal_duration(code) + _origin(code)
    return timestamp_micros(when(code == MONTH, month_start).otherwise(fixed_start))


def bucket_close(index: Column, code: Column) -> Column:
    """Return the candle close time for a bucket: one millisecond before the bucket ends."""
    return add_micros(bucket_start(index + 1, code), -MILLISECOND)


def closing_deadline(
    open_time: Column | str, code: Column, grace_buckets: int = 2
) -> Column:
    """Return the deadline for a candle's closing revision: ``grace_buckets`` buckets after its own bucket ends."""
    return bucket_start(bucket_index(open_time, code) + (grace_buckets + 1), code)


def time_block_index(
    time: Column | str, name: Column | str, block_candles: int
) -> Column:
    """Return the index of the block containing ``time``, where each block spans ``block_candles`` candles.

    ``name`` is an interval code or ends in ``-<code>``; otherwise the interval defaults to one minute.
    """
    return floor_div(unix_micros(time), _duration_or_default(name) * block_candles)


def storage_partition(time: Column | str, name: Column | str) -> Column:
    """Return a partition id for each interval and block of ``CANDLES_PER_PARTITION`` candles.

    For a given interval, ids increase with time.
    """
    return floor_div(_duration_or_default(name), MINUTE) * 10**9 + time_block_index(
        time, name, CANDLES_PER_PARTITION
    )


def validate_interval(code: str) -> None:
    if code not in INTERVAL_MICROS:
        raise ValueError(
            f"unknown interval code {code!r}; choose from {', '.join(INTERVAL_CODES)}"
        )


def is_nested_interval(source: str, target: str) -> bool:
    """Return whether every ``source`` bucket lies within a single ``target`` bucket."""
    validate_interval(source)
    validate_interval(target)
    if source == target:
        return True
    if source in (WEEK, MONTH):
        return False
    return (
        DAY if target in (WEEK, MONTH) else INTERVAL_MICROS[target]
    ) % INTERVAL_MICROS[source] == 0


def _duration_or_default(name: Column | str) -> Column:
    return coalesce(nominal_duration(substring_index(name, "-", -1)), lit(MINUTE))


def _origin(code: Column) -> Column:
    return when(code == WEEK, _FIRST_MONDAY).otherwise(0)
