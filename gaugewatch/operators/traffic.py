"""Throughput and partition health metrics for the message log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.times import SECOND, to_micros, period_index
from gaugewatch.operators.messages import validate_messages


def throughput(messages: DataFrame, interval: timedelta = SECOND) -> DataFrame:
    """Count messages per period from the first logged message to the last, filling empty periods with 0."""
    period = period_index("logged_at", interval)
    counts = messages.groupBy(period.alias("id")).agg(F.count("*").alias("messages"))
    first, last = messages.agg(F.min(period), F.max(period)).first()
    periods = (
        messages.sparkSession.range(0)
        if first is None
        else messages.sparkSession.range(first, last + 1)
    )
    return periods.join(counts, "id", "left").select(
        F.timestamp_micros(F.col("id") * to_micros(interval)).alias("period_start"),
        F.zeroifnull("messages").alias("messages"),
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Report the offset range, invalid messages, key/payload mismatches and hottest key per topic and partition."""
    key = F.when(F.isnull("reason"), F.col("device_key"))
    per_key = (
        validate_messages(messages)
        .withColumn("key", key)
        .groupBy("topic", "partition_no", "key")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("producer_id") != F.col("key")).alias("key_mismatches"),
        )
    )
    valid_count = F.when(F.isnotnull("key"), F.col("messages"))
    return per_key.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.col("messages") - F.zeroifnull(valid_count)).alias("unusable"),
        F.count("key").alias("devices"),
        F.sum("key_mismatches").alias("key_mismatches"),
        F.min_by("key", F.struct(-F.zeroifnull(valid_count), "key")).alias(
            "busiest_key"
        ),
        F.zeroifnull(F.max(valid_count)).alias("busiest_messages"),
    )
