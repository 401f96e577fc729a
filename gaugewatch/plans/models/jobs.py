"""Model training and inference jobs."""

import datetime
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.learning import (
    anomalies,
    faults,
    forecast,
    imputation,
    load_profiles,
    patterns,
)
from gaugewatch.learning.context import with_neighbours
from gaugewatch.operators.channels import finite_measurements
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, fault_labels
from gaugewatch.sources.catalog import METER_CHANNELS, load
from gaugewatch.sources.folders import Folder, materialize, write_and_reload
from gaugewatch.sources.replay import Replay
from gaugewatch.streaming.backfill import Backfill

logger = logging.getLogger(__name__)

# Models are trained on data before this cutoff and applied to the rest.
TRAINING_END = datetime.datetime(2024, 3, 7, tzinfo=datetime.UTC)


def classify_faults(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Train a sensor fault classifier on technician reviews and classify readings from the training cutoff onwards."""
    output_folder = Folder.for_results(spark, "fault-model")
    reviews = load(spark, data_dir, "reading_reviews")
    is_training = F.col("arrived_at") < training_end
    context = with_neighbours(_load_arrivals(spark, data_dir)).join(
        fault_labels(reviews), "arrival_no", "left"
    )
    context = materialize(
        context.where(F.isnotnull("is_fault") | ~is_training).drop("is_fault")
    )
    model = faults.FaultModel.train(context.where(is_training), reviews)
    model.save(spark, output_folder / "model")
    predictions = model.classify(context.where(~is_training))
    predictions = materialize(
        predictions.select(
            "arrival_no", *SERIES_KEYS, "fault_probability", "predicted_fault"
        )
    )
    _report_quality(output_folder, faults.evaluate_predictions(predictions, reviews))
    return predictions


def stream_classify_faults(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Apply a saved fault model to streaming readings, using only features available at arrival time."""
    backfill = Backfill(spark, "live-faults")
    readings = _load_arrivals(spark, data_dir)
    is_training = F.col("arrived_at") < training_end
    train_df = materialize(with_neighbours(readings.where(is_training), later=False))
    faults.FaultModel.train(train_df, load(spark, data_dir, "reading_reviews")).save(
        spark, backfill.folder / "model"
    )
    recent_values = write_and_reload(
        faults.get_recent_values(train_df), backfill.folder / "recent_values"
    )

    replay = Replay.of(
        readings.where(~is_training).drop("arrived_at"), ARRIVAL_ORDER, SERIES_KEYS
    )
    context = faults.with_streamed_neighbours(replay.stream, recent_values)
    predictions = faults.FaultModel.load(spark, backfill.folder / "model").classify(
        context
    )
    return backfill.append(
        replay, predictions.select("arrival_no", *SERIES_KEYS, "fault_probability")
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all readings with an unsupervised fleet-wide anomaly model and join the technicians' fault labels."""
    features = materialize(
        anomalies.compute_binned_features(load(spark, data_dir, "sensor_readings"))
    )
    labels = fault_labels(load(spark, data_dir, "reading_reviews")).withColumnRenamed(
        "is_fault", "reviewed_fault"
    )
    return (
        anomalies.AnomalyModel.train(features)
        .score(features)
        .join(labels, "arrival_no", "left")
    )


def classify_device_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's building type from its daily load profile, holding out a quarter of the labels."""
    is_holdout = F.col("producer_id").rlike("^[0-3]")
    profiles = load_profiles.build_load_profiles(
        load(spark, data_dir, "sensor_readings")
    )
    predicted = load_profiles.predict_kinds(
        profiles, load(spark, data_dir, "devices"), is_holdout
    )
    _report_quality(
        Folder.for_results(spark, "device-kinds"),
        load_profiles.kind_accuracy(predicted.where(is_holdout)),
    )
    return predicted


def cluster_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by the shape of their daily load profile, independent of gain."""
    return load_profiles.cluster_profiles(
        load_profiles.build_load_profiles(load(spark, data_dir, "sensor_readings"))
    )


def forecast_use(
    spark: SparkSession, data_dir: str, training_end: datetime.datetime = TRAINING_END
) -> DataFrame:
    """Return each device's forecast and actual hourly power use for the day after the training period."""
    return forecast.forecast_day(
        load(spark, data_dir, "sensor_readings"), training_end.date()
    )


def estimate_missing_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid power values from the other columns, holding out every fifth row for evaluation."""
    target, *feature_columns = METER_CHANNELS
    is_holdout = F.col("row_id") % 5 == 0
    meter_rows = load(spark, data_dir, "meter_rows")
    measurements = materialize(
        finite_measurements(meter_rows, ["row_id", "sampled_at"], METER_CHANNELS)
    )
    imputed = imputation.impute_channel(
        measurements, target, feature_columns, "sampled_at", is_holdout
    )
    _report_quality(
        Folder.for_results(spark, "missing-use"),
        imputation.evaluate_imputation(imputed, target, is_holdout),
    )
    return imputed.select(
        "row_id",
        F.col(target).alias("observed_use"),
        F.col("estimate").alias("estimated_use"),
        F.coalesce(target, "estimate").alias("filled_use"),
    )


def discover_fault_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the windows around outliers into recurring patterns, with an example of each for technicians to label."""
    return patterns.cluster_fault_patterns(load(spark, data_dir, "sensor_readings"))


def _load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings").select(
        "arrival_no", "arrived_at", *SERIES_KEYS, "reading_value"
    )


def _report_quality(folder: Folder, metrics: Mapping[str, float | None]) -> None:
    """Log a model's holdout metrics and write them as JSON."""
    logger.info("held-out quality %s, stored in %s", dict(metrics), folder / "quality")
    columns = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    folder.spark.range(1, numPartitions=1).select(*columns).write.json(
        folder / "quality"
    )
