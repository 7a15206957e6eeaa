"""Date and time arithmetic on wall-clock timestamps.

Functions such as ``date_trunc`` and ``unix_micros`` interpret a ``timestamp_ntz`` in the session time zone,
which shifts values near daylight saving transitions. These helpers are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    year,
)

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``. ``width`` must be a whole number of seconds."""
    seconds = (timestamp - expr(_EPOCH)).cast("bigint")
    return call_function("div", seconds, lit(width // timedelta(seconds=1)))


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def calendar_months_between(start_column: str, end_column: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_column) - year(start_column)) * 12
        + month(end_column)
        - month(start_column)
    )
