"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions use wall-clock time in any session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

from tallyhouse.functions.values import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def time_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def microseconds_since(timestamp: Column | str, origin: datetime = EPOCH) -> Column:
    """Return the microseconds elapsed from ``origin`` to ``timestamp``."""
    return call_function(
        "div",
        as_column(timestamp) - time_literal(origin),
        interval_literal(MICROSECOND),
    )


def periods_since(
    origin: datetime, timestamp: Column | str, duration: timedelta
) -> Column:
    """Count whole periods from ``origin`` to ``timestamp``, rounding down even when negative."""
    elapsed_micros = microseconds_since(timestamp, origin)
    period_micros = lit(duration // MICROSECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of the timestamp."""
    return as_column(timestamp).cast("date")


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor the timestamp to the start of its midnight-aligned period of length ``duration``."""
    return as_column(timestamp) - interval_literal(MICROSECOND) * pmod(
        microseconds_since(timestamp), lit(duration // MICROSECOND)
    )
