"""Jobs that decode, audit, populate and replay the message log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.batch_detector import replay_log
from gaugewatch.operators import messages, traffic
from gaugewatch.operators.alert_audit import AlertAudit
from gaugewatch.operators.archive import CurrentReadings
from gaugewatch.operators.readings import ARRIVAL_ORDER, POWER_USE
from gaugewatch.sources.catalog import load, load_topic
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.logs import POSITION_COLUMNS, FolderLog
from gaugewatch.sources.replay import sort_across_partitions, writer_tasks

logger = logging.getLogger(__name__)


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the well-formed messages into typed readings, keyed by the device in the message key."""
    readings = messages.decode(load(spark, data_dir, "sensor_messages"))
    return readings.select(
        *POSITION_COLUMNS,
        "device_key",
        "measured_at",
        "reading_value",
        "reading_id",
        "producer_id",
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and raw bytes; if ``strict``, fail on malformed ones."""
    quarantine = messages.quarantine_table(
        spark, Folder.for_results(spark, "quarantine").path
    )
    quarantine.upsert(
        messages.rejected_messages(
            messages.validate_messages(load(spark, data_dir, "sensor_messages"), strict)
        )
    )
    return quarantine.read().select(
        *POSITION_COLUMNS,
        "reason",
        F.length("payload").cast("bigint").alias("payload_bytes"),
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive in arrival order to one topic per channel, keyed by device, and read the messages back."""
    log = FolderLog(spark, Folder.for_results(spark, "publish").path, partitions=2)
    archive = load(spark, data_dir, "sensor_readings")
    readings = sort_across_partitions(
        archive, ARRIVAL_ORDER, writer_tasks(spark, archive.count())
    )
    log.publish(
        messages.reading_messages(readings, headers={"arrival_no": F.col("arrival_no")})
    )
    return messages.decode_unvalidated(log.read()).select(
        messages.header("arrival_no", "bigint"),
        "topic",
        "message_key",
        "partition_no",
        "msg_offset",
        F.col("payload").cast("string"),
        F.unix_millis("measured_at").alias("wire_timestamp"),
        F.when(F.isnotnull("payload"), F.col("reading_value")).alias("wire_value"),
        F.col("reading_id").alias("wire_id"),
    )


def replay_all_topics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the outlier topic from the full log in one batch run and return its messages."""
    folder = folder or Folder.for_results(spark, "outlier-topic").path
    output_log = FolderLog(spark, folder)
    output_log.rebuild(replay_log(load(spark, data_dir, "sensor_messages")))
    outliers = messages.decode_outliers(output_log.read([messages.OUTLIER_TOPIC]))
    return outliers.select(*POSITION_COLUMNS, "message_key", "score", "payload")


def audit_outlier_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outlier topic with a replay of its source to find missing, duplicate and unexpected alerts."""
    audit = AlertAudit(spark, Folder.for_results(spark, "alert-audit").path)
    source_df = load(spark, data_dir, "retained_messages").where(
        F.col("topic") == POWER_USE
    )
    totals = audit.run(
        source_df,
        load_topic(spark, data_dir, "outlier_messages", messages.OUTLIER_TOPIC),
    )
    logger.info("alerts: %s", totals)
    return audit.findings.read()


def throughput_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages logged per second across all topics, filling empty seconds with 0."""
    counts = traffic.throughput(load(spark, data_dir, "sensor_messages"))
    return counts.withColumnRenamed("period_start", "second_start")


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained offsets, invalid messages, key/payload mismatches and key skew per partition."""
    return traffic.partition_health(load(spark, data_dir, "sensor_messages"))


def merge_log_into_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the log into the current readings table, so resent readings replace earlier versions."""
    folder = folder or Folder.for_results(spark, "current-readings").path
    current_readings = CurrentReadings(
        spark, f"{folder}/readings", f"{folder}/set_aside"
    )
    if current_readings.table.last_commit() is None:
        current_readings.start_from(load(spark, data_dir, "sensor_readings"))
    current_readings.merge(load(spark, data_dir, "sensor_messages"))
    return current_readings.table.read()
