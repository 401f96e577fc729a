"""Data quality checks for missing, invalid, late and out-of-range readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import floor_div, is_finite
from gaugewatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    to_micros,
    period_offset,
    utc_date,
)
from gaugewatch.operators.folds import Max, Nearest
from gaugewatch.operators.joins import fan_out, lookup_join
from gaugewatch.operators.ranks import percentile_from_ranks, with_rank
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    SERIES_KEYS,
    filter_with_device,
    breach_side,
    deduplicate_by_event_time,
    filter_power_use,
    filter_timestamped,
)
from gaugewatch.operators.series import Series

MAX_GAP_PERIODS = 3
SILENCE_LIMIT = 8 * HOUR


def expected_periods(devices: DataFrame) -> DataFrame:
    """Return the devices that are expected to report regularly, with their ``period`` in microseconds."""
    period = F.col("period_s").cast("bigint") * to_micros(SECOND)
    return devices.where(F.col("period_s") > 0).select(
        "producer_id", period.alias("period")
    )


def find_gaps(
    readings: DataFrame, devices: DataFrame, max_periods: int = MAX_GAP_PERIODS
) -> DataFrame:
    """Find gaps between consecutive event times in a series that exceed ``max_periods`` reporting periods."""
    event_times = (
        filter_with_device(readings)
        .where(F.isnotnull("measured_at"))
        .select(*SERIES_KEYS, *EVENT_TIME_ORDER)
    )
    with_previous = (
        Series.of(event_times, SERIES_KEYS, EVENT_TIME_ORDER)
        .before(gap_start=Nearest("measured_at"))
        .rows
    )
    duration = elapsed_micros("gap_start", "measured_at")
    period = F.col("period")
    long_gaps = lookup_join(
        with_previous, expected_periods(devices), ["producer_id"], "inner"
    ).where(duration > period * max_periods)
    return long_gaps.select(
        *SERIES_KEYS,
        "gap_start",
        F.col("measured_at").alias("gap_end"),
        (floor_div(duration, period) - 1).alias("missed_readings"),
    )


def device_status(
    readings: DataFrame, devices: DataFrame, timeout: timedelta = SILENCE_LIMIT
) -> DataFrame:
    """Classify each registered or observed device as ``unregistered``, ``never_heard``, ``silent`` or ``active``.

    Inactivity is measured up to the latest arrival in the table, so the result does not depend on when the report runs.
    """
    by_device = filter_with_device(readings).groupBy("producer_id")
    activity = by_device.agg(
        F.count("*").alias("readings"), F.max("arrived_at").alias("last_heard_at")
    )
    registry = devices.select("producer_id", "site_id", F.lit(True).alias("listed"))
    latest_arrival = readings.select(F.max("arrived_at")).scalar()
    status = (
        F.when(F.isnull("listed"), "unregistered")
        .when(F.isnull("last_heard_at"), "never_heard")
        .when(
            elapsed_micros("last_heard_at", latest_arrival) > to_micros(timeout),
            "silent",
        )
        .otherwise("active")
    )
    return activity.join(registry, "producer_id", "full").select(
        "producer_id",
        "site_id",
        F.zeroifnull("readings").alias("readings"),
        "last_heard_at",
        status.alias("status"),
    )


def daily_completeness(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the fraction of reporting periods with a usable power use reading, per device and day.

    Only days on which any reading arrived, from any device, are included.
    """
    periods = expected_periods(devices)
    period = F.col("period")
    slot = floor_div(period_offset("measured_at", DAY), period)
    filled = (
        lookup_join(filter_power_use(readings), periods, ["producer_id"], "inner")
        .groupBy("producer_id", utc_date("measured_at").alias("report_date"))
        .agg(F.count_distinct(slot).alias("filled_slots"))
    )
    dates = readings.select(utc_date("arrived_at").alias("report_date")).distinct()
    expected = fan_out(periods, dates).withColumn(
        "expected_slots", floor_div(period + to_micros(DAY) - 1, period)
    )
    report = (
        expected.drop("period")
        .join(filled, ["producer_id", "report_date"], "left")
        .fillna(0, "filled_slots")
    )
    return report.withColumn(
        "completeness", F.col("filled_slots") / F.col("expected_slots")
    )


def incorrect_readings(
    readings: DataFrame,
    devices: DataFrame,
    max_clock_skew: timedelta = MINUTE,
    max_age: timedelta = 30 * DAY,
) -> DataFrame:
    """Return the readings that fail at least one check, with all failed checks listed in ``reasons``."""
    delay = elapsed_micros("measured_at", "arrived_at")
    failure_conditions = {
        "no_device": F.isnull("producer_id"),
        "unknown_device": F.isnotnull("producer_id") & F.isnull("listed"),
        "no_id": F.isnull("reading_id"),
        "no_time": F.isnull("measured_at"),
        "future_time": delay < -to_micros(max_clock_skew),
        "stale_time": delay > to_micros(max_age),
        "not_finite": ~is_finite("reading_value"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    enriched = lookup_join(
        readings,
        devices.select("producer_id", F.lit(True).alias("listed")),
        ["producer_id"],
    )
    return enriched.select("arrival_no", *SERIES_KEYS, reasons.alias("reasons")).where(
        F.col("reasons") != ""
    )


def stuck_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of consecutive readings with the same value. Zeros are excluded, since idle channels send them."""
    value = F.col("reading_value")
    with_run_id = deduplicate_by_event_time(readings).number_runs("run", value).rows
    runs = with_run_id.where(value != 0).groupBy(*SERIES_KEYS, "run")
    summary = runs.agg(
        F.min("measured_at").alias("started_at"),
        F.max("measured_at").alias("ended_at"),
        F.count("*").alias("readings"),
        F.min(value).alias("stuck_value"),
    )
    return summary.where(F.col("readings") >= min_readings).drop("run")


def breach_episodes(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Find runs of consecutive readings that are all below, or all above, their channel's limits."""
    df = filter_timestamped(readings).join(limits, "channel", "left_semi")
    with_side = (
        Series.of(df, SERIES_KEYS, EVENT_TIME_ORDER)
        .joined(limits)
        .with_columns(side=breach_side())
    )
    breaches = with_side.number_runs("episode", F.col("side")).rows.where(
        F.isnotnull("side")
    )
    worst_value = F.when(F.col("side") == "low", F.min("reading_value")).otherwise(
        F.max("reading_value")
    )
    episodes = breaches.groupBy(*SERIES_KEYS, "side", "episode").agg(
        F.min_by("arrival_no", F.struct(*EVENT_TIME_ORDER)).alias("first_arrival_no"),
        F.min("measured_at").alias("started_at"),
        F.max("measured_at").alias("ended_at"),
        F.count("*").alias("readings"),
        worst_value.alias("worst_value"),
    )
    return episodes.select(
        "first_arrival_no",
        *SERIES_KEYS,
        "side",
        "started_at",
        "ended_at",
        "readings",
        "worst_value",
    )


def sudden_jumps(
    readings: DataFrame, limits: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find readings that differ from the previous one by more than the channel's ``max_step`` within ``max_gap``."""
    step_limits = limits.where(F.isnotnull("max_step")).select("channel", "max_step")
    df = filter_timestamped(readings).join(step_limits, "channel", "left_semi")
    with_previous = Series.of(df, SERIES_KEYS, EVENT_TIME_ORDER).before(
        previous_at=Nearest("measured_at"), previous_value=Nearest("reading_value")
    )
    changes = with_previous.joined(step_limits).rows.withColumn(
        "step", F.col("reading_value") - F.col("previous_value")
    )
    is_jump = (elapsed_micros("previous_at", "measured_at") <= to_micros(max_gap)) & (
        F.abs("step") > F.col("max_step")
    )
    return changes.where(is_jump).select(
        "arrival_no", *SERIES_KEYS, "measured_at", "previous_value", "step"
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute the number of out-of-order readings and exact arrival delay quantiles per device."""
    df = filter_with_device(readings).where(F.isnotnull("measured_at"))
    with_max_event_time = (
        Series.of(df, SERIES_KEYS, ARRIVAL_ORDER).before(newest=Max("measured_at")).rows
    )
    late_count = F.count_if(F.col("measured_at") < F.col("newest"))
    counts = with_max_event_time.groupBy("producer_id").agg(
        F.count("*").alias("readings"), late_count.alias("out_of_order")
    )

    delays = df.select(
        "producer_id",
        "arrival_no",
        floor_div(elapsed_micros("measured_at", "arrived_at"), 1000).alias("ms"),
    )
    quantiles = (
        with_rank(Series.of(delays, ["producer_id"], ["ms", "arrival_no"]))
        .rows.groupBy("producer_id")
        .agg(
            percentile_from_ranks("ms", 50).alias("median_delay_ms"),
            percentile_from_ranks("ms", 99).alias("p99_delay_ms"),
            F.max("ms").alias("max_delay_ms"),
        )
    )
    return counts.join(quantiles, "producer_id")
