"""Date and time helpers for UTC timestamps.

Every timestamp in the warehouse is a ``timestamp_ntz`` holding UTC. Spark's ``date_trunc``,
``unix_millis`` and ``timestampdiff`` convert such values through the session time zone, which
shifts them or breaks at DST transitions. These expressions are independent of that time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    dayofweek,
    lit,
    to_date,
    trunc,
    weekday,
    when,
)

HOURS_PER_DAY = 24
EPOCH = datetime(1970, 1, 1)

_HOUR = timedelta(hours=1)
_MILLISECOND = timedelta(milliseconds=1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def wall_time(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def month_start(moment: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(moment), "month")


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    timestamp_col = col(timestamp) if isinstance(timestamp, str) else timestamp
    # Integer division truncates towards zero, so count from year 1 to avoid negative values.
    hours_since_min = call_function(
        "div", timestamp_col - wall_time(datetime.min), lit(_HOUR)
    )
    return hours_since_min - (EPOCH - datetime.min) // _HOUR


def hour_number_to_timestamp(hours: Column | str) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return wall_time(EPOCH) + lit(_HOUR) * (
        col(hours) if isinstance(hours, str) else hours
    )


def epoch_millis(timestamp: Column) -> Column:
    """Return the number of milliseconds since the Unix epoch."""
    return call_function("div", timestamp - wall_time(EPOCH), lit(_MILLISECOND))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    return when(
        millis.between(*_MILLIS_RANGE), wall_time(EPOCH) + lit(_MILLISECOND) * millis
    )


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return day_of_week(day).isin(0, 6)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the ISO week containing ``day``."""
    return date_sub(day, weekday(day))
