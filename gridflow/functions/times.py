"""Timestamp parsing, formatting and bucketing."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from gridflow.functions.evaluation import ColumnOrName, as_column
from gridflow.market import DAY, MARKET_TIME

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_WITH_ZONE = _DATE_AND_TIME + r"(?:[+-]\d\d:\d\d|Z)\z"
_WITHOUT_ZONE = _DATE_AND_TIME + r"\z"
_MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)
_MAX_UTC_OFFSET = timedelta(hours=18)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a full ISO 8601 timestamp, returning null if invalid. Strings without an offset are treated as UTC.

    A plain cast would also accept partial dates such as ``2026`` and special values such as ``now``.
    """
    text = as_column(text)
    with_offset = when(text.rlike(_WITH_ZONE), text).when(
        text.rlike(_WITHOUT_ZONE), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def iso_text(instant: ColumnOrName, zone: timezone = MARKET_TIME) -> Column:
    """Format a timestamp as ISO 8601 at a fixed offset, with six fractional digits unless they are all zero.

    If the local year would fall outside 0001-9999, use the maximum offset in the direction that brings it back
    into range. This ensures that every value parsed by ``parse_instant`` round-trips.
    """
    local_micros = unix_micros(instant) + to_micros(zone.utcoffset(None))
    return (
        when(
            local_micros > to_micros(datetime.max - _EPOCH),
            _format_at_offset(instant, timezone(-_MAX_UTC_OFFSET)),
        )
        .when(
            local_micros < to_micros(datetime.min - _EPOCH),
            _format_at_offset(instant, timezone(_MAX_UTC_OFFSET)),
        )
        .otherwise(_format_at_offset(instant, zone))
    )


def _format_at_offset(instant: ColumnOrName, zone: timezone) -> Column:
    local_micros = unix_micros(instant) + to_micros(zone.utcoffset(None))
    fraction = pmod(local_micros, lit(_MICROS_PER_SECOND))
    local_time = timestamp_add(
        "MICROSECOND", local_micros - fraction, lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(
        replace(local_time.cast("string"), lit(" "), lit("T")),
        when(
            fraction > 0, concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
        ).otherwise(""),
        lit(_EPOCH.replace(tzinfo=zone).isoformat().removeprefix(_EPOCH.isoformat())),
    )


def period_number(
    instant: ColumnOrName, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the number of whole periods between the epoch and ``instant + offset``, rounded down."""
    epoch_micros = unix_micros(instant) + to_micros(offset)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index * to_micros(duration))


def floor_time(instant: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its period."""
    return period_start(period_number(instant, duration), duration)


def calendar_day(instant: ColumnOrName, zone: timezone = timezone.utc) -> Column:
    """Return the date of a timestamp at a fixed UTC offset."""
    return date_from_unix_date(
        period_number(instant, DAY, zone.utcoffset(None)).cast("int")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND
