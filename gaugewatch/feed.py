"""Publish wide-format measurements as keyed JSON readings, one per cell and device."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import parse_cell
from gaugewatch.operators.channels import channel_list, keep_numeric
from gaugewatch.operators.fleet import simulate_device_readings
from gaugewatch.operators.messages import decode_unvalidated, reading_messages
from gaugewatch.sources.folders import materialize, materialize_to_parquet
from gaugewatch.sources.logs import (
    ORDER_SCOPE,
    MessageLog,
    open_log,
    read_client_settings,
)
from gaugewatch.sources.replay import sort_across_partitions, writer_tasks
from gaugewatch.sources.wide_csv import FILE_ORDER, TIME_COLUMN, WideCsv, cell

logger = logging.getLogger(__name__)

# Devices are batched because a reconciled write needs one counter per (topic, device) pair.
_DEVICES_PER_WRITE = 32


def feed_csv(
    spark: SparkSession,
    input_path: str,
    channels: str,
    sink: str,
    partitions: int,
    profiles: DataFrame,
    seed: str | None = None,
    headers: Mapping[str, Column] | None = None,
    multi_line: bool = False,
    client: Mapping[str, str] | None = None,
) -> int:
    """Publish the numeric cells of CSV files, one topic per listed channel, and return the number of messages.

    ``channels`` is a comma-separated list of header names, and ``sink`` is a log location. ``headers`` may reference
    ``file``, ``time_text`` and ``base_value`` to record each message's lineage. For the other parameters, see
    ``build_measurement_messages``, ``open_log`` and ``WideCsv.read``.
    """
    channel_names = channel_list(channels or "")
    required = {
        "input_path": input_path,
        "channels": channel_names,
        "sink": sink,
        "partitions": partitions,
    }
    if missing := [name for name, value in required.items() if not value]:
        raise ValueError(f"the feed cannot start without: {', '.join(missing)}")
    log = open_log(spark, sink, partitions, client)

    csv = WideCsv.read(spark, input_path, multi_line)
    cells = csv.cells(
        *FILE_ORDER, cell(TIME_COLUMN).alias("time_text"), channels=channel_names
    )
    measurements = keep_numeric(cells, "base_value").withColumn(
        ORDER_SCOPE, F.xxhash64("file")
    )
    return publish_measurements(measurements, FILE_ORDER, profiles, log, seed, headers)


def feed_and_reconcile(
    spark: SparkSession,
    input_path: str,
    channels: str,
    sink: str | MessageLog,
    profiles: DataFrame,
    client_settings_file: str | None = None,
) -> DataFrame:
    """Publish CSV files to empty topics like ``feed_csv``, and reconcile message counts per topic and device.

    ``offered`` counts the input cells and ``dropped`` the non-numeric ones. ``sent`` is counted during the write;
    ``stored`` and ``stored_ids`` are read back from the log. A row is ``balanced`` if those three counts all equal
    ``offered - dropped``.
    """
    channel_names = channel_list(channels)
    log = open_log(
        spark,
        sink,
        client=client_settings_file and read_client_settings(client_settings_file),
    )
    cells = WideCsv.read(spark, input_path).cells(*FILE_ORDER, channels=channel_names)
    cells = materialize_to_parquet(
        cells.withColumns(
            {"base_value": parse_cell(F.col("cell")), ORDER_SCOPE: F.xxhash64("file")}
        )
    )

    sent_counts = []
    devices = profiles.toLocalIterator()
    while device_batch := list(islice(devices, _DEVICES_PER_WRITE)):
        pairs = [
            (topic, device.producer_id)
            for topic in channel_names
            for device in device_batch
        ]
        count_filters = [
            (F.col("topic") == topic) & (F.col("msg_key") == device.encode())
            for topic, device in pairs
        ]
        batch_profiles = spark.createDataFrame(device_batch, profiles.schema)
        counts = log.publish(
            build_measurement_messages(
                cells.where(F.isnotnull("base_value")), FILE_ORDER, batch_profiles
            ),
            count_filters,
        )
        sent_counts += [
            (*pair, count) for pair, count in zip(pairs, counts, strict=True)
        ]

    source_counts = cells.groupBy(F.col("channel").alias("topic"))
    source_counts = source_counts.agg(
        F.count("*").alias("offered"),
        F.count_if(F.isnull("base_value")).alias("dropped"),
    )
    sink_counts = decode_unvalidated(log.read(channel_names)).groupBy(
        "topic", F.col("message_key").alias("producer_id")
    )
    sink_counts = sink_counts.agg(
        F.count("*").alias("stored"), F.count_distinct("reading_id").alias("stored_ids")
    )
    report = spark.createDataFrame(
        sent_counts, "topic string, producer_id string, sent bigint"
    )
    report = (
        report.join(source_counts, "topic", "left")
        .join(sink_counts, ["topic", "producer_id"], "left")
        .fillna(0)
    )
    count_cols = ("sent", "stored", "stored_ids")
    expected_count = F.col("offered") - F.col("dropped")
    is_balanced = (F.least(*count_cols) == expected_count) & (
        F.greatest(*count_cols) == expected_count
    )
    return materialize_to_parquet(
        report.select(
            "topic",
            "producer_id",
            "offered",
            "dropped",
            *count_cols,
            is_balanced.alias("balanced"),
        )
    )


def publish_measurements(
    measurements: DataFrame,
    order: Sequence[str],
    profiles: DataFrame,
    log: MessageLog,
    seed: str | None = None,
    headers: Mapping[str, Column] | None = None,
) -> int:
    """Publish the output of ``build_measurement_messages`` and return the message count observed during the write."""
    messages = build_measurement_messages(
        materialize(measurements), order, profiles, seed, headers
    )
    (count,) = log.publish(messages, tally=[F.lit(True)])
    logger.info("published %d messages", count)
    return count


def build_measurement_messages(
    measurements: DataFrame,
    order: Sequence[str],
    profiles: DataFrame,
    seed: str | None = None,
    headers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build one message per ``base_value`` and device profile, routed to the topic for its ``channel``.

    ``order`` must uniquely identify measurements within a channel; each device's messages follow that order, per
    ``ORDER_SCOPE`` if present. Readings are stamped with the send time. Without a seed, every run generates new noise
    and new ids.
    """
    # Sort and compute headers before the per-device fan-out, while there is still one row per measurement.
    header_cols = {
        f"_header_{name}": value.cast("string")
        for name, value in (headers or {}).items()
    }
    num_tasks = writer_tasks(
        measurements.sparkSession, measurements.count() * profiles.count()
    )
    ordered = sort_across_partitions(measurements, order, num_tasks).withColumns(
        header_cols
    )
    headers = {name.removeprefix("_header_"): F.col(name) for name in header_cols}
    readings = simulate_device_readings(
        ordered, profiles, (*order, "channel"), seed or uuid.uuid4().hex
    )
    scope_cols = [ORDER_SCOPE] if ORDER_SCOPE in measurements.columns else []
    return reading_messages(
        readings.withColumn("measured_at", F.current_timestamp()), headers, scope_cols
    )
