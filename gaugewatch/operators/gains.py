"""Estimate each device's gain from its readings alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions.times import HOUR, period_index
from gaugewatch.operators.joins import broadcast_if_small
from gaugewatch.operators.ranks import medians
from gaugewatch.operators.readings import filter_power_use
from gaugewatch.session import shuffle_tasks
from gaugewatch.sources.folders import materialize


def fit_gains(readings_df: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Fit "hourly median power use = device gain x shared hourly signal" by alternating least squares.

    Gains are initialised to 1. The medians are partitioned by device once, so each iteration shuffles only hourly sums.
    """
    hourly_df = filter_power_use(readings_df).withColumn(
        "hour", period_index("measured_at", HOUR)
    )
    medians_df = medians(
        hourly_df, ["producer_id", "hour"], "reading_value", "arrival_no"
    )
    medians_df = medians_df.repartition(
        shuffle_tasks(medians_df.sparkSession), "producer_id"
    ).sortWithinPartitions("producer_id")
    median = F.col("median")
    gain = F.col("gain")
    signal = F.col("signal")
    # Window partitions stay small: each device has one row per hour, regardless of its reading volume.
    device_window = Window.partitionBy("producer_id")
    signal_estimate = _divide_or_zero(F.sum(median * gain), F.sum(gain * gain))
    gain_estimate = _divide_or_zero(
        F.sum(median * signal).over(device_window),
        F.sum(signal * signal).over(device_window),
    )

    medians_df.persist()
    try:
        fitted_df = medians_df.withColumn("gain", F.lit(1.0))
        for _ in range(n_iterations):
            signals_df = broadcast_if_small(
                fitted_df.groupBy("hour").agg(signal_estimate.alias("signal"))
            )
            fitted_df = medians_df.join(signals_df, "hour").withColumn(
                "gain", gain_estimate
            )
        gains_df = fitted_df.groupBy("producer_id").agg(
            F.count("*").alias("n_hours"), F.first(gain).alias("fitted_gain")
        )
        return materialize(gains_df)
    finally:
        medians_df.unpersist()


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.zeroifnull(F.try_divide(dividend, divisor))
