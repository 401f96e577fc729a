"""Jobs that score readings against baselines other than the full history."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import baselines, clipping, gains, level_shifts, messages
from gaugewatch.operators.channels import finite_measurements
from gaugewatch.operators.multichannel import mahalanobis_scores
from gaugewatch.operators.readings import SERIES_KEYS, filter_usable
from gaugewatch.sources.catalog import METER_CHANNELS, load
from gaugewatch.sources.folders import materialize


def rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its series' preceding 24 hours."""
    return baselines.rolling_scores(load(spark, data_dir, "sensor_readings"))


def median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by their distance from the series median, which is robust to extreme values."""
    return baselines.median_outliers(load(spark, data_dir, "sensor_readings"))


def seasonal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its device's readings at the same hour on previous days."""
    return baselines.seasonal_scores(load(spark, data_dir, "sensor_readings"))


def peer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's gain-corrected hourly power use against other devices of the same kind."""
    return baselines.peer_scores(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "devices")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each series' live and archived value distributions."""
    live_readings = messages.to_archive_schema(
        messages.decode(load(spark, data_dir, "sensor_messages"))
    )
    return baselines.distribution_drift(
        load(spark, data_dir, "sensor_readings"), live_readings
    )


def multichannel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wide rows by Mahalanobis distance to detect multivariate outliers whose values look normal individually."""
    measurements = finite_measurements(
        load(spark, data_dir, "meter_rows"), ["row_id", "site_id"], METER_CHANNELS
    )
    scored = mahalanobis_scores(
        materialize(measurements.dropna(subset=METER_CHANNELS)), METER_CHANNELS
    )
    return scored.drop(*METER_CHANNELS)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline per series by iteratively removing outliers until none remain."""
    return clipping.clipped_baselines(
        filter_usable(load(spark, data_dir, "sensor_readings")),
        SERIES_KEYS,
        "reading_value",
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at persistent level shifts, which the detector quickly absorbs into its baseline."""
    return level_shifts.find_level_segments(load(spark, data_dir, "sensor_readings"))


def fit_device_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's relative gain using only its power readings."""
    return gains.fit_gains(load(spark, data_dir, "sensor_readings"))
