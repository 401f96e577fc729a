"""Streaming aggregations over event time.

Run them in update mode into ``KeyedTable.upsert``: the table is then current after every batch, including open
windows, while the watermark evicts the state of windows that can no longer change.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.functions.numbers import is_finite
from gaugewatch.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    interval,
    to_micros,
)
from gaugewatch.operators.messages import decode
from gaugewatch.operators.readings import SERIES_KEYS

CLOCK_TOLERANCE = 10 * MINUTE


def live_throughput(
    messages: DataFrame, watermark_delay: timedelta = MINUTE
) -> DataFrame:
    """Count messages and payload bytes per one-second window of ``logged_at``."""
    sizes = messages.select(
        "logged_at", F.zeroifnull(F.length("payload")).alias("size")
    )
    windows = sizes.withWatermark("logged_at", interval(watermark_delay)).groupBy(
        F.window("logged_at", interval(SECOND))
    )
    counts = windows.agg(
        F.count("*").alias("messages"), F.sum("size").alias("payload_bytes")
    )
    return counts.select(
        F.col("window.start").alias("second_start"), "messages", "payload_bytes"
    )


def is_on_time(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return whether a reading's event time is within ``tolerance`` of its arrival time."""
    return F.abs(elapsed_micros("measured_at", "arrived_at")) <= to_micros(tolerance)


def sliding_statistics(
    readings: DataFrame,
    window_size: timedelta = HOUR,
    slide: timedelta = 30 * MINUTE,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> DataFrame:
    """Compute statistics per series and sliding window of ``measured_at`` from timestamped readings that are on time.

    Only on-time readings advance the watermark, so a fast device clock cannot close other devices' windows. In a
    stream ordered by arrival, their event times are out of order by at most twice the tolerance.
    """
    on_time = readings.where(is_on_time(tolerance)).withWatermark(
        "measured_at", interval(2 * tolerance)
    )
    windows = on_time.groupBy(
        *SERIES_KEYS, F.window("measured_at", interval(window_size), interval(slide))
    )
    stats = windows.agg(
        moments.aggregate_moments("reading_value").alias("values"),
        F.max("reading_value").alias("max_value"),
    )
    return stats.select(
        *SERIES_KEYS,
        F.col("window.start").alias("window_start"),
        F.col("values.n").alias("readings"),
        F.col("values.mean").alias("mean_value"),
        moments.stddev(F.col("values")).alias("stddev_value"),
        "max_value",
    )


def net_use(
    consumed: DataFrame,
    generated: DataFrame,
    window_size: timedelta = 15 * MINUTE,
    watermark_delay: timedelta = MINUTE,
) -> DataFrame:
    """Compute mean power consumption, generation and their difference per device and window from two message streams.

    Each stream has its own watermark and Spark uses the minimum, so either stream may run ahead.
    """

    def prepare_stream(messages: DataFrame, value_column: str) -> DataFrame:
        readings = decode(messages).where(is_finite("reading_value"))
        values = readings.select(
            "device_key", "logged_at", F.col("reading_value").alias(value_column)
        )
        return values.withWatermark("logged_at", interval(watermark_delay))

    combined = prepare_stream(consumed, "use").unionByName(
        prepare_stream(generated, "gen"), allowMissingColumns=True
    )
    windows = combined.groupBy(
        "device_key", F.window("logged_at", interval(window_size))
    )
    return windows.agg(
        F.avg("use").alias("mean_use"), F.avg("gen").alias("mean_gen")
    ).select(
        "device_key",
        F.col("window.start").alias("window_start"),
        "mean_use",
        "mean_gen",
        (F.col("mean_use") - F.col("mean_gen")).alias("net_use"),
    )
