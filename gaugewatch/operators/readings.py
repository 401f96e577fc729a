"""Series keys, sort orders and common filters shared by the operators on decoded readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import is_finite
from gaugewatch.operators.folds import Nearest
from gaugewatch.operators.series import Series

SERIES_KEYS = ("producer_id", "channel")
ARRIVAL_ORDER = ("arrival_no",)
RECEIPT_ORDER = ("arrived_at", "arrival_no")
EVENT_TIME_ORDER = ("measured_at", "arrival_no")

POWER_USE = "use"
POWER_GENERATION = "gen"


def filter_with_device(readings: DataFrame) -> DataFrame:
    """Keep readings that have a device ID, and therefore belong to a series."""
    return readings.where(F.isnotnull("producer_id"))


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID and a finite value."""
    return filter_with_device(readings).where(is_finite("reading_value"))


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID, a finite value and an event time."""
    return filter_usable(readings).where(F.isnotnull("measured_at"))


def filter_power_use(readings: DataFrame) -> DataFrame:
    """Keep usable, timestamped readings on the power use channel."""
    return filter_timestamped(readings).where(F.col("channel") == POWER_USE)


def deduplicate_by_event_time(readings: DataFrame) -> Series:
    """Return usable, timestamped readings in event-time order, keeping the last arrival per series and event time."""
    df = filter_timestamped(readings).withColumn(
        "_newest_first", F.bitwise_not("arrival_no")
    )
    series = Series.of(df, SERIES_KEYS, ["measured_at", "_newest_first"]).before(
        _earlier=Nearest("measured_at")
    )
    return series.where(~F.col("_earlier").eqNullSafe(F.col("measured_at"))).drop(
        "_earlier"
    )


def fault_labels(reviews: DataFrame) -> DataFrame:
    """Return one ``is_fault`` label per reading, true if any review marks a fault. Undecided reviews are ignored."""
    return (
        reviews.where(F.isnotnull("is_fault"))
        .groupBy("arrival_no")
        .agg(F.bool_or("is_fault").alias("is_fault"))
    )


def breach_side() -> Column:
    """Return ``low`` or ``high`` for a finite reading outside the limits joined to its row, otherwise null."""
    value = F.col("reading_value")
    side = F.when(value < F.col("low_limit"), "low").when(
        value > F.col("high_limit"), "high"
    )
    return F.when(is_finite(value), side)
