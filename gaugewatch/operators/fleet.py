"""Simulate a fleet of devices from base measurements, each device with its own gain and noise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions import draws
from gaugewatch.operators.joins import fan_out

MIN_GAIN, MAX_GAIN = 1.0, 11.0


def generate_profiles(spark: SparkSession, devices: int, seed: str) -> DataFrame:
    """Generate device profiles with a one-based ``device_no``, a ``producer_id`` and a uniformly sampled ``gain``."""
    gain = MIN_GAIN + (MAX_GAIN - MIN_GAIN) * draws.uniform(f"{seed}/gain", "id")
    return spark.range(1, devices + 1).select(
        F.col("id").cast("int").alias("device_no"),
        draws.uuid(f"{seed}/device", "id").alias("producer_id"),
        gain.alias("gain"),
    )


def simulate_device_readings(
    measurements_df: DataFrame,
    profiles_df: DataFrame,
    id_cols: Sequence[str],
    seed: str,
) -> DataFrame:
    """Generate one reading per measurement and profile: ``base_value`` times ``gain`` plus standard normal noise.

    ``id_cols`` must uniquely identify a measurement. Together with the seed, they make each ``reading_value`` and
    ``reading_id`` deterministic, regardless of input order or partitioning.
    """
    reading_keys = ("_measurement", "producer_id")
    value = F.col("base_value") * F.col("gain") + draws.standard_normal(
        f"{seed}/noise", *reading_keys
    )
    columns = {
        "reading_value": value,
        "reading_id": draws.uuid(f"{seed}/reading", *reading_keys),
    }
    keyed_df = measurements_df.withColumn("_measurement", draws.uuid(seed, *id_cols))
    return fan_out(keyed_df, profiles_df).withColumns(columns).drop("_measurement")
