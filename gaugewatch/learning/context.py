"""Features derived from a reading's neighbours in its series, independent of device scale and channel unit."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import clamp, is_finite
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_with_device
from gaugewatch.operators.series import Series

NEIGHBOURS = 8

# Avoids division by zero when all neighbours have the same value.
_MIN_SPREAD = 1e-6
# Larger than any feature computed from finite values, so it serves as the sentinel for "unknown".
_FEATURE_LIMIT = 1e3


def with_neighbours(
    readings: DataFrame, later: bool = True, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add arrays of the ``earlier`` and, optionally, ``later`` neighbouring values by arrival order, nearest first."""
    series = Series.of(filter_with_device(readings), SERIES_KEYS, ARRIVAL_ORDER)
    return series.neighbours(
        F.col("reading_value"), num_neighbours, "earlier", "later" if later else None
    ).rows


def sorted_finite(values: Column | str) -> Column:
    """Return an array's finite values in ascending order."""
    for non_finite in (math.nan, math.inf, -math.inf):
        values = F.array_remove(values, non_finite)
    return F.sort_array(values)


def quantile(sorted_values: Column, q: float) -> Column:
    """Return the ``q`` quantile of a sorted array without interpolation, or null if the array is empty."""
    return F.get(sorted_values, (F.size(sorted_values) * q).cast("int"))


def log_robust_score(sorted_values: Column) -> Column:
    """Return ``log1p`` of the reading's absolute deviation from the array's median, in interquartile ranges."""
    iqr = quantile(sorted_values, 0.75) - quantile(sorted_values, 0.24)
    return F.log1p(
        F.abs(F.col("reading_value") - quantile(sorted_values, 0.5))
        / (iqr + _MIN_SPREAD)
    )


def count_repeats(values: Column) -> Column:
    """Count the array elements equal to the reading's value. Zeros are excluded, since idle channels send them."""
    value = F.col("reading_value")
    return F.when(
        value != 0, F.size(values) - F.size(F.array_remove(values, value))
    ).otherwise(0)


def with_features(df: DataFrame) -> DataFrame:
    """Replace the ``earlier`` and ``later`` columns, whichever exist, with a ``features`` array of finite values."""
    value = F.col("reading_value")
    neighbour_cols = [name for name in ("earlier", "later") if name in df.columns]
    features = [is_finite(value), value == 0, F.asinh(value)]
    for name in neighbour_cols:
        sorted_values = F.col(f"_{name}")
        nearest = F.get(name, 0)
        range_excess = F.greatest(
            value - F.array_max(sorted_values), F.array_min(sorted_values) - value
        )
        value_range = F.array_max(sorted_values) - F.array_min(sorted_values)
        features += [
            F.size(sorted_values),
            log_robust_score(sorted_values),
            count_repeats(sorted_values),
            F.asinh(range_excess / (value_range + _MIN_SPREAD)),
            F.log1p(F.abs(value - nearest)),
        ]
    clamped = [
        clamp(feature.cast("double"), -_FEATURE_LIMIT, _FEATURE_LIMIT)
        for feature in features
    ]
    sorted_cols = {f"_{name}": sorted_finite(name) for name in neighbour_cols}
    return (
        df.withColumns(sorted_cols)
        .withColumn("features", F.array(*clamped))
        .drop(*sorted_cols, *neighbour_cols)
    )
