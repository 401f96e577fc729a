"""Forecast each device's hourly power use for one day from its history."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import finite_or_null
from gaugewatch.functions.times import DAY, HOUR, to_micros, period_index
from gaugewatch.operators.readings import filter_power_use
from gaugewatch.session import shuffle_tasks

HOURS_PER_DAY = DAY // HOUR

_HARMONICS = np.array([1, 2, 3])
# Penalise higher harmonics more, so a device with few readings gets a smooth curve.
# The intercept is effectively unregularised.
_RIDGE_PENALTY = np.diag([1e-9, *np.tile(0.3 * _HARMONICS**3, 2)])
_HALF_LIFE_HOURS = 36
_MIN_AGE_WEIGHT = 1e-3
_IRLS_ITERATIONS = 4
# Residual at which the Cauchy weight halves, in multiples of the median absolute residual.
_CAUCHY_SCALE = 3.5


def forecast_day(readings: DataFrame, day: datetime.date) -> DataFrame:
    """Forecast hourly power use on a UTC date for each device that has earlier readings.

    Fits daily Fourier terms to the device's historical hourly means with a robust regression that favours recent hours
    and downweights spikes. For evaluation, ``naive_value`` is the mean of all earlier values and ``actual_value`` is
    the mean measured in that hour, if any. Readings are pre-aggregated by hour, so a busy device costs no more to fit.
    """
    first_hour = (day - datetime.date(1970, 1, 1)) // HOUR
    hour = F.col("hour")
    hourly = (
        filter_power_use(readings)
        .withColumn("hour", period_index("measured_at", HOUR) - first_hour)
        .where(hour < HOURS_PER_DAY)
        .groupBy("producer_id", "hour")
        .agg(F.avg("reading_value").alias("mean"), F.count("*").alias("n"))
    )
    hourly_entry = F.struct("hour", "mean")
    history_count = F.when(hour < 0, F.col("n"))
    devices = (
        hourly.repartition(shuffle_tasks(readings.sparkSession), "producer_id")
        .groupBy("producer_id")
        .agg(
            F.sort_array(F.collect_list(F.when(hour < 0, hourly_entry))).alias(
                "earlier"
            ),
            F.map_from_entries(F.collect_list(F.when(hour >= 0, hourly_entry))).alias(
                "actual"
            ),
            (F.sum(F.col("mean") * history_count) / F.sum(history_count)).alias(
                "naive_value"
            ),
        )
        .where(F.size("earlier") > 0)
    )

    @F.pandas_udf("array<double>")
    def fit_curves(hours: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(map(_fit_daily_curve, hours, means))

    fitted = devices.withColumn("curve", fit_curves("earlier.hour", "earlier.mean"))
    return fitted.select("*", F.posexplode("curve").alias("hour", "fitted")).select(
        "producer_id",
        F.timestamp_micros((hour.cast("bigint") + first_hour) * to_micros(HOUR)).alias(
            "hour_start"
        ),
        F.zeroifnull(finite_or_null(F.col("fitted"))).alias("forecast_value"),
        "naive_value",
        F.try_element_at("actual", hour.cast("bigint")).alias("actual_value"),
    )


def _fit_daily_curve(hours: np.ndarray, means: np.ndarray) -> np.ndarray:
    terms = _fourier_terms(hours)
    age_weights = np.maximum(
        0.5 ** ((hours.max() - hours) / _HALF_LIFE_HOURS), _MIN_AGE_WEIGHT
    )
    baseline = np.median(means)
    residuals = means - baseline
    for _ in range(_IRLS_ITERATIONS):
        scale = _CAUCHY_SCALE * np.median(np.abs(residuals)) + 1e-9
        weighted = terms.T * (
            age_weights / age_weights.mean() / (1 + np.square(residuals / scale))
        )
        coefficients = np.linalg.solve(
            weighted @ terms + _RIDGE_PENALTY, weighted @ (means - baseline)
        )
        residuals = means - baseline - terms @ coefficients
    return baseline + _fourier_terms(np.arange(HOURS_PER_DAY)) @ coefficients


def _fourier_terms(hours: np.ndarray) -> np.ndarray:
    angles = np.outer(hours % HOURS_PER_DAY, _HARMONICS) * (2 * np.pi / HOURS_PER_DAY)
    return np.column_stack([np.ones(len(hours)), np.sin(angles), np.cos(angles)])
