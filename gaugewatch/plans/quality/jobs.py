"""Jobs that find missing, incorrect, late and out-of-limit readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import archive, quality
from gaugewatch.sources.catalog import load


def gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps where a device's channel missed several consecutive expected readings."""
    return quality.find_gaps(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "devices")
    )


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the device registry with readings to find active, silent, never-seen and unregistered devices."""
    return quality.device_status(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "devices")
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected power readings received with a usable value, per device and day."""
    return quality.daily_completeness(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "devices")
    )


def incorrect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reading with a missing, unknown or implausible field, along with all its validation errors."""
    return quality.incorrect_readings(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "devices")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors: five or more consecutive readings with exactly the same non-zero value."""
    return quality.stuck_runs(load(spark, data_dir, "sensor_readings"))


def limit_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings outside their channel's limits, merging consecutive breaches into one episode."""
    return quality.breach_episodes(
        load(spark, data_dir, "sensor_readings"),
        load(spark, data_dir, "channel_limits"),
    )


def sudden_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose change from the previous reading exceeds their channel's maximum step."""
    return quality.sudden_jumps(
        load(spark, data_dir, "sensor_readings"),
        load(spark, data_dir, "channel_limits"),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-arrival and out-of-order metrics for each device."""
    return quality.arrival_delays(load(spark, data_dir, "sensor_readings"))


def dedup_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one row per reading, counting copies and flagging conflicting duplicates."""
    return archive.deduplicate(load(spark, data_dir, "sensor_readings"))
