"""Date and time arithmetic in UTC.

All functions use epoch microseconds, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window``, ``withWatermark`` and triggers."""
    return f"{to_micros(duration)} microseconds"


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counting periods of ``duration`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_offset(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's offset from the start of its period, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(duration)))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - period_offset(timestamp, duration)
    )


def slot_of_day(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the slot containing a timestamp, counting slots of ``duration`` from midnight."""
    return F.floor(period_offset(timestamp, DAY) / to_micros(duration)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def explode_grain_periods(timestamp: Column | str) -> Column:
    """Explode a timestamp into an hourly and a daily row, each with ``grain`` and ``period_start``."""
    grains = {"hour": HOUR, "day": DAY}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(timestamp, duration).alias("period_start"),
        )
        for grain, duration in grains.items()
    ]
    return F.inline(F.array(*periods))
