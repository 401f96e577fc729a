"""Score readings against rolling, median, seasonal and peer baselines instead of a series' full history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.functions.moments import DEFAULT_THRESHOLD
from gaugewatch.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_offset,
    period_start,
    slot_of_day,
)
from gaugewatch.operators.folds import Moments, Nearest, Sum, merge_earlier_moments
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.ranks import with_median
from gaugewatch.operators.readings import (
    SERIES_KEYS,
    filter_power_use,
    filter_timestamped,
    filter_usable,
)
from gaugewatch.operators.reshape import usable_gain
from gaugewatch.operators.series import Series
from gaugewatch.sources.folders import materialize

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_STDDEV = 1.4826


def rolling_scores(
    readings: DataFrame,
    lookback: timedelta = DAY,
    min_values: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each reading against its series' values in the preceding ``lookback`` window.

    Time is bucketed into periods of length ``lookback``. Each baseline merges running moments over a prefix of the
    current period and a suffix of the previous one. This costs O(1) per row, whereas a sliding window frame costs
    O(frame size). Nothing is subtracted, so values that leave the window cause no residual rounding error.
    """
    exploded = filter_timestamped(readings).select(
        *SERIES_KEYS,
        "arrival_no",
        "reading_value",
        period_index("measured_at", lookback).alias("period"),
        period_offset("measured_at", lookback).alias("offset"),
        F.explode(F.lit([0, 1])).alias("age"),
    )
    exploded = exploded.withColumn("period", F.col("period") + F.col("age"))
    value = F.col("reading_value")
    is_current_period = F.col("age") == 0
    is_new_timestamp = ~F.col("offset").eqNullSafe(F.col("previous_offset"))
    periods = (
        Series.of(exploded, [*SERIES_KEYS, "period"], ["offset", "age", "arrival_no"])
        .after(rest_of_last=Moments(F.when(~is_current_period, value)))
        .where(is_current_period)
        .before(earlier_rows=Moments(value), previous_offset=Nearest("offset"))
        .through(start_of_own=Nearest(F.when(is_new_timestamp, F.col("earlier_rows"))))
        .with_columns(
            baseline=moments.merge(F.col("rest_of_last"), F.col("start_of_own"))
        )
    )
    scores = _score_columns(value, min_values, threshold)
    return periods.rows.select(
        "arrival_no", *SERIES_KEYS, F.col("baseline.n").alias("n_baseline"), *scores
    )


def seasonal_scores(
    readings: DataFrame, min_values: int = 5, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each reading against its series' values in the same UTC hour of all earlier days."""
    season_keys = (*SERIES_KEYS, "hour")
    bucketed = filter_timestamped(readings).withColumns(
        {
            "hour": slot_of_day("measured_at", HOUR),
            "day": period_index("measured_at", DAY),
        }
    )
    hourly_moments = bucketed.groupBy(*season_keys, "day").agg(
        moments.aggregate_moments("reading_value").alias("baseline")
    )
    prior_days_window = (
        Window.partitionBy(*season_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return lookup_join(
        bucketed,
        merge_earlier_moments(hourly_moments, "baseline", prior_days_window),
        [*season_keys, "day"],
        "inner",
    ).select(
        "arrival_no",
        *SERIES_KEYS,
        F.col("baseline.n").alias("n_baseline"),
        F.col("baseline.mean").alias("expected_value"),
        *_score_columns(F.col("reading_value"), min_values, threshold),
    )


def peer_scores(
    readings: DataFrame,
    devices: DataFrame,
    min_peers: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each device's hourly power use, divided by its gain, against all other devices of its kind.

    The leave-one-out baseline merges the moments of the devices sorted before and after each device. Subtracting the
    device from the group total would cause catastrophic cancellation for the outliers being detected.
    """
    grouped_by_hour = filter_power_use(readings).groupBy(
        "producer_id", period_start("measured_at", HOUR).alias("hour_start")
    )
    hourly_means = grouped_by_hour.agg(
        moments.aggregate_moments("reading_value")["mean"].alias("mean")
    )
    device_lookup = devices.select(
        "producer_id", "device_kind", usable_gain().alias("gain")
    ).dropna()
    use_level = (F.col("mean") / F.col("gain")).alias("use_level")
    hourly_usage = materialize(
        hourly_means.join(device_lookup, "producer_id").select(
            "producer_id", "hour_start", "device_kind", use_level
        )
    )
    peer_groups = (
        Series.of(hourly_usage, ["device_kind", "hour_start"], ["producer_id"])
        .before(lower=Moments("use_level"))
        .after(upper=Moments("use_level"))
        .with_columns(baseline=moments.merge(F.col("lower"), F.col("upper")))
    )
    scores = _score_columns(F.col("use_level"), min_peers, threshold)
    return peer_groups.rows.select(
        *hourly_usage.columns, F.col("baseline.n").alias("n_peers"), *scores
    )


def median_outliers(
    readings: DataFrame, min_values: int = 10, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return outliers by robust z-score, using each series' exact median and median absolute deviation (``mad``)."""
    usable_readings = filter_usable(readings).select(
        "arrival_no", *SERIES_KEYS, "reading_value"
    )
    centred = with_median(
        Series.of(usable_readings, SERIES_KEYS, ["reading_value", "arrival_no"]),
        "median_value",
    )
    abs_deviation = F.abs(F.col("reading_value") - F.col("median_value"))
    centred = (
        centred.where(F.col("size") >= min_values)
        .with_columns(distance=abs_deviation)
        .drop("rank", "size")
    )
    with_mad = with_median(centred.reordered(["distance", "arrival_no"]), "mad").rows
    scored = with_mad.withColumn(
        "score", F.try_divide("distance", MAD_TO_STDDEV * F.col("mad"))
    )
    outliers = scored.where(moments.meets_threshold(F.col("score"), threshold))
    return outliers.select(*usable_readings.columns, "median_value", "mad", "score")


def distribution_drift(
    old_readings: DataFrame, new_readings: DataFrame, min_values: int = 20
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance per series with at least ``min_values`` finite values in each input."""
    value = F.col("reading_value")
    old_readings = filter_usable(old_readings).select(
        *SERIES_KEYS, value, F.lit(False).alias("is_new")
    )
    new_readings = filter_usable(new_readings).select(
        *SERIES_KEYS, value, F.lit(True).alias("is_new")
    )
    counts = old_readings.union(new_readings).groupBy(*SERIES_KEYS, value)
    counts = materialize(
        counts.agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    cumulative_counts = (
        Series.of(counts, SERIES_KEYS, ["reading_value"])
        .through(old_so_far=Sum("old"), new_so_far=Sum("new"))
        .totals(n_old=F.col("old"), n_new=F.col("new"))
        .rows.where(F.least("n_old", "n_new") >= max(min_values, 1))
    )
    cdf_diff = F.abs(
        F.col("old_so_far") / F.col("n_old") - F.col("new_so_far") / F.col("n_new")
    )
    return cumulative_counts.groupBy(*SERIES_KEYS, "n_old", "n_new").agg(
        (F.sum(value * F.col("old")) / F.col("n_old")).alias("mean_old"),
        (F.sum(value * F.col("new")) / F.col("n_new")).alias("mean_new"),
        F.max(cdf_diff).alias("ks_distance"),
    )


def _score_columns(value: Column, min_values: int, threshold: float) -> list[Column]:
    score = moments.baseline_score(value, F.col("baseline"), min_values)
    return [
        score.alias("score"),
        moments.meets_threshold(score, threshold).alias("is_outlier"),
    ]
