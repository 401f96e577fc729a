"""Streaming notifications for missing data, incorrect readings, limit breaches and outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import floor_div, is_finite
from gaugewatch.functions.times import HOUR, interval, to_micros
from gaugewatch.operators.messages import message
from gaugewatch.operators.quality import MAX_GAP_PERIODS, expected_periods
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    RECEIPT_ORDER,
    SERIES_KEYS,
    breach_side,
    filter_usable,
)
from gaugewatch.operators.scoring import DEFAULT_RULE, Rule
from gaugewatch.streaming.memory import with_keyed_state
from gaugewatch.streaming.recurrences import NEVER, Cooldown, LastTimestamp
from gaugewatch.streaming.scoring import score_stream

NOTIFICATION_TOPIC = "notifications"
NOTIFICATION_SCHEMA = (
    "arrival_no bigint, kind string, producer_id string, channel string"
)

# Watermarks have millisecond precision. Scaling timestamps by this factor gives them microsecond precision.
_CLOCK_SPEED = 1000


def notifications(
    readings: DataFrame,
    devices: DataFrame,
    limits: DataFrame,
    rule: Rule = DEFAULT_RULE,
    groups: int | None = None,
) -> DataFrame:
    """Return one row per reading and applicable ``kind``: ``outlier``, ``incorrect``, ``limit`` or ``missing``.

    A reading is marked ``missing`` if it follows a gap of more than three of its device's reporting periods. For
    ``groups``, see ``with_keyed_state``.
    """
    is_incorrect = (
        ~is_finite("reading_value") | F.isnull("measured_at") | F.isnull("reading_id")
    )
    rows = readings.select(
        *SERIES_KEYS,
        *RECEIPT_ORDER,
        "reading_value",
        is_incorrect.alias("is_incorrect")
    )
    last_seen = LastTimestamp("arrived_at", "heard_at")
    scored = score_stream(
        rows,
        SERIES_KEYS,
        ARRIVAL_ORDER,
        "reading_value",
        rule,
        also_remember=[last_seen],
        groups=groups,
    )

    gap_micros = F.unix_micros("arrived_at") - F.nullif(
        F.col("memory.heard_at"), F.lit(NEVER)
    )
    conditions = {
        "outlier": F.col("is_outlier"),
        "incorrect": F.col("is_incorrect"),
        "limit": breach_side().isNotNull(),
        "missing": gap_micros > F.col("period") * MAX_GAP_PERIODS,
    }
    kinds = F.explode(
        F.array(*(F.when(condition, kind) for kind, condition in conditions.items()))
    )
    joined = scored.join(expected_periods(devices), "producer_id", "left").join(
        limits, "channel", "left"
    )
    return joined.select("arrival_no", kinds.alias("kind"), *SERIES_KEYS).where(
        F.isnotnull("kind")
    )


def notification_messages(df: DataFrame, topic: str = NOTIFICATION_TOPIC) -> DataFrame:
    """Serialize notifications as JSON messages keyed by device."""
    payload = F.to_json(F.struct("arrival_no", "kind", *SERIES_KEYS))
    return df.select(*message(F.lit(topic), F.col("producer_id"), payload, {}))


def decode_notifications(messages: DataFrame) -> DataFrame:
    """Parse notifications from JSON message payloads."""
    return messages.select(
        F.inline(
            F.array(F.from_json(F.col("payload").cast("string"), NOTIFICATION_SCHEMA))
        )
    )


def silence_alerts(
    readings: DataFrame, timeout: timedelta, watermark_delay: timedelta = timedelta(0)
) -> DataFrame:
    """Emit one row per period of device inactivity, once the maximum ``arrived_at`` seen has passed its ``due_at``.

    Inactivity is detected as the end of a session window, which Spark emits when the watermark passes it.
    """
    scaled_time = F.timestamp_micros(F.unix_micros("arrived_at") * _CLOCK_SPEED)
    events = readings.select("producer_id", scaled_time.alias("clock"))
    events = events.withWatermark(
        "clock", interval((watermark_delay + timedelta.resolution) * _CLOCK_SPEED)
    )
    sessions = events.groupBy(
        "producer_id", F.session_window("clock", interval(timeout * _CLOCK_SPEED))
    )
    # Rows without a device must still advance the watermark. A filter on the key would be pushed down below it.
    closed_sessions = sessions.agg(F.count("producer_id").alias("signs_of_life")).where(
        "signs_of_life > 0"
    )
    due_micros = floor_div(F.unix_micros("session_window.end"), _CLOCK_SPEED)
    times = {"last_heard_at": due_micros - to_micros(timeout), "due_at": due_micros}
    return closed_sessions.select(
        "producer_id",
        *(F.timestamp_micros(time).alias(name) for name, time in times.items())
    )


def breaches_with_cooldown(
    readings: DataFrame, limits: DataFrame, cooldown: timedelta = HOUR
) -> DataFrame:
    """Emit at most one limit breach per series per ``cooldown``. ``held_back`` counts those suppressed before it."""
    breaches = (
        filter_usable(readings).join(limits, "channel").where(breach_side().isNotNull())
    )
    rows = breaches.select("arrival_no", *SERIES_KEYS, "arrived_at", "reading_value")
    rows = with_keyed_state(
        rows, SERIES_KEYS, RECEIPT_ORDER, [Cooldown("arrived_at", to_micros(cooldown))]
    )
    alerts = rows.where(
        F.unix_micros("arrived_at") - F.col("memory.sent_at") >= to_micros(cooldown)
    )
    return alerts.withColumn("held_back", F.col("memory.held")).drop("memory")
