"""Jobs that compute approximate results using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import neighbours, sketches
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS
from gaugewatch.sources.catalog import load
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.replay import Replay
from gaugewatch.sources.tables import Table
from gaugewatch.streaming import heavy_hitters
from gaugewatch.streaming.backfill import Backfill


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's daily value quantiles, including the tails, as a basis for setting limits."""
    return sketches.channel_quantiles(load(spark, data_dir, "sensor_readings"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches per channel and use them to estimate distinct devices and readings by hour and day."""
    summaries = sketches.hourly_summaries(load(spark, data_dir, "sensor_readings"))
    table = Table(
        spark, Folder.for_results(spark, "hourly-sketches").path, summaries.schema
    )
    table.append(summaries)
    return sketches.active_devices(table.read())


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each channel's heavy-hitter devices in a stream without keeping a counter for every device."""
    readings = load(spark, data_dir, "sensor_readings").select(
        "arrival_no", *SERIES_KEYS
    )
    replay = Replay.of(readings, ARRIVAL_ORDER)
    updates = heavy_hitters.channel_summaries(replay.stream)
    return heavy_hitters.heavy_devices(
        Backfill(spark, "heavy-devices").upsert(replay, updates, keys=["channel"])
    )


def approx_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's daily profile by the distance to its approximate nearest neighbour from another device."""
    return neighbours.find_nearest_neighbours(
        neighbours.day_profiles(load(spark, data_dir, "sensor_readings"))
    )
