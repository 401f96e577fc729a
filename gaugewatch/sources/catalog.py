"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, logged_at timestamp, msg_key binary, payload binary"
METER_CHANNELS = (
    "use_kw",
    "gen_kw",
    "fridge_kw",
    "heater_kw",
    "temp_c",
    "humidity_pct",
)

SCHEMAS = {
    "sensor_readings": (
        "arrival_no bigint, arrived_at timestamp, channel string, producer_id string, reading_id string, "
        "measured_at timestamp, reading_value double"
    ),
    "sensor_messages": MESSAGE_SCHEMA,
    "retained_messages": MESSAGE_SCHEMA,
    "outlier_messages": MESSAGE_SCHEMA.removeprefix("topic string, "),
    "meter_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "meter_rows": (
        "row_id bigint, site_id bigint, sampled_at timestamp, "
        + "".join(f"{channel} string, " for channel in METER_CHANNELS)
        + "remark string"
    ),
    "devices": "producer_id string, site_id bigint, rated_gain double, period_s int, device_kind string",
    "reading_reviews": "arrival_no bigint, reviewed_at timestamp, is_fault boolean",
    "feed_profiles": "producer_id string, gain double",
    "channel_limits": "channel string, low_limit double, high_limit double, max_step double",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using the predefined schema for sensor tables and inferring the schema for all others."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_topic(spark: SparkSession, data_dir: str, name: str, topic: str) -> DataFrame:
    """Read a single-topic message table and add the ``topic`` column to match the full message schema."""
    return load(spark, data_dir, name).select(F.lit(topic).alias("topic"), "*")
