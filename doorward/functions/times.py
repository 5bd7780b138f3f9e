"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `unix_seconds` and `lit(datetime)` all convert through the session time zone and shift
values around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hour,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime."""
    if dt.tzinfo is not None:
        raise ValueError(
            f"the tables hold zoneless times, but {dt.isoformat()} has a zone"
        )
    return lit(dt.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return make_dt_interval(
        lit(duration.days), secs=lit(duration.seconds + duration.microseconds / 1e6)
    )


def midnight_before(dt: datetime, days: int) -> datetime:
    """Return the start of the day `days` days before `dt`."""
    return datetime.combine(dt.date() - timedelta(days=days), time.min)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (end - start).cast("bigint")


def time_slot(column: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size `duration` that contains the timestamp."""
    micros = _epoch_micros(col(column))
    window_micros = lit(duration // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, window_micros), window_micros)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return col(column).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(column)
    )


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the Monday of a timestamp's week."""
    return trunc(day_of(column), "week")


def to_instant(ts: Column) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to the `timestamp` type that watermarks require."""
    return timestamp_micros(_epoch_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC. This is the inverse of `to_instant`."""
    return timestamp(_EPOCH) + unix_micros(instant) * interval(
        timedelta(microseconds=1)
    )


def _epoch_micros(ts: Column) -> Column:
    return ((ts - timestamp(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast("bigint")
