"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def add_micros(time: Column | str, micros: int) -> Column:
    """Add `micros` microseconds to `time`."""
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds, truncating toward zero."""
    return call_function("div", micros, lit(SECOND))


def utc_hour(time: Column | str) -> Column:
    """Truncate `time` to the start of its UTC hour."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(HOUR)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    return trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month containing `time`."""
    return trunc(utc_day(time), "month")


def utc_text(time: Column | str) -> Column:
    """Format `time` like '2024-01-01 00:00:00+00:00', with six fractional digits if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(time), epoch)
    micros = pmod(unix_micros(time), lit(SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        utc_ntz.cast("string"), when(micros > 0, fraction).otherwise(""), lit("+00:00")
    )
