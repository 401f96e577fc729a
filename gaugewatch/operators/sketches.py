"""Approximate aggregations using bounded-size sketches, which are built map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import is_finite
from gaugewatch.functions.times import (
    HOUR,
    explode_grain_periods,
    period_start,
    utc_date,
)

# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_LOG_REGISTERS = 14
_DISTINCT_COUNT_COLUMNS = {
    "approx_devices": "producer_id",
    "approx_distinct_readings": "reading_id",
}


def channel_quantiles(
    readings: DataFrame, permilles: Sequence[int] = (1, 10, 250, 500, 750, 990, 999)
) -> DataFrame:
    """Return approximate quantiles and the exact count of finite values per channel and arrival date."""
    probabilities = [permille / 1000 for permille in permilles]
    by_day = readings.where(is_finite("reading_value")).groupBy(
        "channel", utc_date("arrived_at").alias("report_date")
    )
    estimates = by_day.agg(
        F.count("*").alias("readings"),
        F.percentile_approx("reading_value", probabilities, _QUANTILE_ACCURACY).alias(
            "quantile_value"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(permilles)).alias("permille"), "quantile_value")
    quantiles = estimates.select("channel", "report_date", "readings", F.inline(pairs))
    return quantiles.select(
        "channel", "report_date", "permille", "readings", "quantile_value"
    )


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Return the reading count and HLL sketches of device IDs and reading IDs per channel and arrival hour."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(id_col), F.xxhash64(id_col)), _LOG_REGISTERS
        ).alias(f"{id_col}_sketch")
        for id_col in _DISTINCT_COUNT_COLUMNS.values()
    ]
    by_hour = readings.groupBy(
        "channel", period_start("arrived_at", HOUR).alias("hour_start")
    )
    return by_hour.agg(F.count("*").alias("readings"), *sketches)


def active_devices(summaries: DataFrame) -> DataFrame:
    """Estimate hourly and daily distinct devices and readings per channel by merging ``hourly_summaries`` sketches."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{id_col}_sketch")).alias(name)
        for name, id_col in _DISTINCT_COUNT_COLUMNS.items()
    ]
    by_period = summaries.select("*", explode_grain_periods("hour_start")).groupBy(
        "grain", "channel", "period_start"
    )
    return by_period.agg(F.sum("readings").alias("readings"), *estimates)
