"""Time arithmetic on epoch microseconds, so that minute and day boundaries are UTC in any session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime; a collected timestamp would be in local time."""
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def start_of_minute(moment: datetime) -> datetime:
    """Truncate ``moment`` to the minute, in UTC."""
    return utc(moment).replace(second=0, microsecond=0)


def timestamp_literal(moment: datetime | None) -> Column:
    """Build a timestamp literal. It is constant-folded, so comparisons with it support predicate pushdown."""
    return timestamp_micros(
        lit(None if moment is None else micros(utc(moment) - EPOCH)).cast("long")
    )


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bucket_number(timestamp: Column | str, width: timedelta = MINUTE) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``timestamp``."""
    return floor_divide(unix_micros(timestamp), micros(width))


def bucket_start(timestamp: Column | str, width: timedelta = MINUTE) -> Column:
    """Return the start of the epoch-aligned bucket that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(width))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def shift_timestamp(
    timestamp: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift ``timestamp`` by ``periods`` times ``interval``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(micros(interval)).cast("long") * periods
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def as_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / micros(SECOND)


def in_time_range(
    timestamp_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check that ``timestamp_col`` is non-null and within the inclusive range. ``None`` leaves that side unbounded."""
    condition = col(timestamp_col).isNotNull()
    if start is not None:
        condition &= col(timestamp_col) >= timestamp_literal(start)
    if end is not None:
        condition &= col(timestamp_col) <= timestamp_literal(end)
    return condition
