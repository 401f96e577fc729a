"""Tests for model accuracy on held-out rows and for leakage of those rows into training."""

import collections
import math
import statistics
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugewatch.learning import faults
from gaugewatch.learning.clusters import assign_clusters
from gaugewatch.learning.context import with_neighbours
from gaugewatch.plans.models import jobs
from gaugewatch.plans.models.jobs import TRAINING_END
from gaugewatch.sources.catalog import load
from tests import awkward_tables, brute_force
from tests.support import assert_same_rows, to_records


def load_labels(data_dir):
    labels = {}
    for review in brute_force.table(data_dir, "reading_reviews"):
        if review["is_fault"] is not None:
            labels[review["arrival_no"]] = (
                labels.get(review["arrival_no"], False) or review["is_fault"]
            )
    return labels


def area_under_roc(rows, score_col, data_dir):
    labels = load_labels(data_dir)
    rows = [row for row in rows if row["arrival_no"] in labels]
    return brute_force.area_under_roc(
        [row[score_col] for row in rows], [labels[row["arrival_no"]] for row in rows]
    )


def write_modified_tables(output_dir: Path, table_name, transform):
    """Write the edge-case tables, applying `transform` to each row of `table_name`."""
    tables = awkward_tables.generate_tables()
    return awkward_tables.write(
        output_dir,
        tables | {table_name: [transform(*row) for row in tables[table_name]]},
    )


@pytest.mark.parametrize(
    ("job", "least_area"),
    [(jobs.classify_faults, 0.9), (jobs.stream_classify_faults, 0.87)],
)
def test_fault_models_meet_min_auc_on_holdout_day(
    spark, large_sample_dir, job, least_area
):
    rows = to_records(job(spark, large_sample_dir))
    readings = brute_force.table(large_sample_dir, "sensor_readings")
    holdout_ids = [
        row["arrival_no"]
        for row in readings
        if row["producer_id"] and row["arrived_at"] >= TRAINING_END
    ]
    assert sorted(row["arrival_no"] for row in rows) == sorted(holdout_ids)
    assert all(0 <= row["fault_probability"] <= 1 for row in rows)
    assert area_under_roc(rows, "fault_probability", large_sample_dir) >= least_area


def test_holdout_labels_do_not_leak_into_fault_model(spark, awkward_dir, tmp_path):
    readings = brute_force.table(awkward_dir, "sensor_readings")
    holdout_ids = {
        row["arrival_no"] for row in readings if row["arrived_at"] >= TRAINING_END
    }
    flipped_dir = write_modified_tables(
        tmp_path,
        "reading_reviews",
        lambda n, ts, label: (n, ts, not label if n in holdout_ids else label),
    )
    assert_same_rows(
        jobs.classify_faults(spark, flipped_dir),
        jobs.classify_faults(spark, awkward_dir),
    )


def test_streaming_probabilities_match_batch_with_lag_only_features(spark, sample_dir):
    context_df = with_neighbours(
        load(spark, sample_dir, "sensor_readings"), later=False
    )
    is_training = F.col("arrived_at") < TRAINING_END
    model = faults.FaultModel.train(
        context_df.where(is_training), load(spark, sample_dir, "reading_reviews")
    )
    streamed_df = jobs.stream_classify_faults(spark, sample_dir)
    assert_same_rows(
        streamed_df,
        model.classify(context_df.where(~is_training)).select(*streamed_df.columns),
    )


@pytest.mark.parametrize("verdict", [None, False, True])
def test_single_class_or_null_labels_produce_constant_model(spark, tmp_path, verdict):
    data_dir = write_modified_tables(
        tmp_path, "reading_reviews", lambda arrival_no, ts, _: (arrival_no, ts, verdict)
    )
    predictions = (
        jobs.classify_faults(spark, data_dir)
        .select("fault_probability", "predicted_fault")
        .distinct()
    )
    assert_same_rows(predictions, [(float(bool(verdict)), bool(verdict))])


def test_unsupervised_anomaly_scores_meet_min_auc(spark, large_sample_dir):
    rows = to_records(jobs.learned_anomaly_scores(spark, large_sample_dir))
    assert area_under_roc(rows, "anomaly_score", large_sample_dir) >= 0.85


def test_every_finite_reading_gets_a_finite_anomaly_score(spark, awkward_dir):
    rows = to_records(jobs.learned_anomaly_scores(spark, awkward_dir))
    labels = load_labels(awkward_dir)
    readings = filter(
        brute_force.usable, brute_force.table(awkward_dir, "sensor_readings")
    )
    expected = [
        (row["arrival_no"], labels.get(row["arrival_no"]), True) for row in readings
    ]
    actual = [
        (row["arrival_no"], row["reviewed_fault"], math.isfinite(row["anomaly_score"]))
        for row in rows
    ]
    assert_same_rows(actual, expected)


def compute_day_part_medians(data_dir):
    buckets = collections.defaultdict(lambda: [[] for _ in range(6)])
    for row in brute_force.table(data_dir, "sensor_readings"):
        if brute_force.power_use(row):
            buckets[row["producer_id"]][row["measured_at"].hour // 4].append(
                row["reading_value"]
            )
    return {
        device: np.array(list(map(statistics.median, day)))
        for device, day in buckets.items()
        if all(day)
    }


def test_device_kind_classifier_meets_min_holdout_accuracy(spark, large_sample_dir):
    rows = to_records(jobs.classify_device_kinds(spark, large_sample_dir))
    assert sorted(row["producer_id"] for row in rows) == sorted(
        compute_day_part_medians(large_sample_dir)
    )
    holdout_rows = [
        row for row in rows if row["producer_id"][0] in "0123" and row["known_kind"]
    ]
    assert (
        statistics.mean(
            row["known_kind"] == row["predicted_kind"] for row in holdout_rows
        )
        >= 0.8
    )


@pytest.mark.parametrize("taught", [None, "depot"])
def test_holdout_device_kinds_do_not_leak_into_predictions(spark, tmp_path, taught):
    data_dir = write_modified_tables(
        tmp_path,
        "devices",
        lambda *row: (*row[:-1], "secret" if row[0][0] in "0123" else taught),
    )
    assert {
        row["predicted_kind"]
        for row in to_records(jobs.classify_device_kinds(spark, data_dir))
    } == {taught}


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_load_profiles_form_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = to_records(jobs.cluster_load_profiles(spark, data_dir))
    medians = {
        device: day
        for device, day in compute_day_part_medians(data_dir).items()
        if len(set(day)) > 1
    }
    expected = [
        (device, ((day - day.mean()) / day.std()).tolist())
        for device, day in medians.items()
    ]
    assert_same_rows([(row["producer_id"], row["profile"]) for row in rows], expected)

    points = np.array([row["profile"] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        np.choose(labels, distances), abs=1e-9
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        np.square(np.choose(labels, distances)).sum()
        <= 0.6 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("different", [1, 2])
def test_handles_fewer_distinct_points_than_clusters(spark, different):
    points = spark.range(6).select(
        F.array(F.col("id") % different * 1.0).alias("point")
    )
    clustered_df = assign_clusters(points, "point", size=1, clusters=4)
    assert clustered_df.agg(
        F.count_distinct("cluster_no"), F.max("distance")
    ).first() == (different, 0)


def test_forecasts_outperform_mean_baseline(spark, sample_dir):
    rows = [
        row
        for row in to_records(jobs.forecast_use(spark, sample_dir))
        if row["actual_value"] is not None
    ]
    model_error, baseline_error = (
        statistics.median(abs(row[column] - row["actual_value"]) for row in rows)
        for column in ("forecast_value", "naive_value")
    )
    assert model_error <= 0.5 * baseline_error


def test_forecasts_cover_every_hour_without_holdout_leakage(
    spark, awkward_dir, tmp_path
):
    expected = []
    for (device, _), rows in brute_force.load_series(
        awkward_dir, brute_force.power_use
    ):
        readings = [
            (
                (row["measured_at"] - TRAINING_END).total_seconds() // 3600,
                row["reading_value"],
            )
            for row in rows
        ]
        history = [value for hour, value in readings if hour < 0]
        for forecast_hour in range(24 if history else 0):
            actual = [value for hour, value in readings if hour == forecast_hour]
            means = statistics.mean(history), (
                statistics.mean(actual) if actual else None
            )
            expected.append((device, TRAINING_END.replace(hour=forecast_hour), *means))
    forecasts = jobs.forecast_use(spark, awkward_dir)
    assert_same_rows(forecasts.drop("forecast_value"), expected)

    def perturb_holdout(*row):
        return (
            (*row[:-1], row[-1] + 500) if row[-2] and row[-2] >= TRAINING_END else row
        )

    perturbed_df = jobs.forecast_use(
        spark, write_modified_tables(tmp_path, "sensor_readings", perturb_holdout)
    )
    assert_same_rows(perturbed_df.drop("actual_value"), forecasts.drop("actual_value"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_power_use_imputation_outperforms_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    meter_rows = brute_force.table(data_dir, "meter_rows")
    observed = {
        row["row_id"]: brute_force.parse_finite_cell(row["use_kw"])
        for row in meter_rows
    }
    rows = to_records(jobs.estimate_missing_use(spark, data_dir))
    assert_same_rows(
        [(row["row_id"], row["observed_use"]) for row in rows], observed.items()
    )
    for row in rows:
        assert math.isfinite(row["estimated_use"])
        assert row["filled_use"] == (
            row["estimated_use"] if row["observed_use"] is None else row["observed_use"]
        )
    observed_rows = [row for row in rows if row["observed_use"] is not None]
    training_mean = statistics.mean(
        row["observed_use"] for row in observed_rows if row["row_id"] % 5
    )
    holdout_rows = [row for row in observed_rows if row["row_id"] % 5 == 0]
    model_error = sum(
        abs(row["estimated_use"] - row["observed_use"]) for row in holdout_rows
    )
    assert model_error <= 0.6 * sum(
        abs(training_mean - row["observed_use"]) for row in holdout_rows
    )


def test_holdout_power_use_does_not_leak_into_imputation(spark, awkward_dir, tmp_path):
    modified_dir = write_modified_tables(
        tmp_path,
        "meter_rows",
        lambda *row: row if row[0] % 5 else (*row[:3], "1e6", *row[4:]),
    )
    results = (
        jobs.estimate_missing_use(spark, data_dir)
        for data_dir in (modified_dir, awkward_dir)
    )
    assert_same_rows(*(result.select("row_id", "estimated_use") for result in results))


def test_discovers_injected_fault_patterns(spark, tmp_path):
    shapes = {
        "spike_up": lambda index: 40 * (index == 60),
        "spike_down": lambda index: -40 * (index == 60),
        "dropout": lambda index: None if index == 60 else 0,
        "step_up": lambda index: 40 * (index >= 60),
    }
    rng, rows = np.random.default_rng(0), []
    for name, shape in shapes.items():
        for device in range(10):
            for index in range(80):
                value = (
                    0.0 if shape(index) is None else 20 + shape(index) + rng.uniform()
                )
                rows.append(
                    (
                        len(rows),
                        awkward_tables.START,
                        name,
                        str(device),
                        None,
                        None,
                        value,
                    )
                )
    patterns = to_records(
        jobs.discover_fault_patterns(
            spark, awkward_tables.write(tmp_path, {"sensor_readings": rows})
        )
    )
    assert {(name, name) for name in shapes} <= {
        (row["suggested_name"], row["example_channel"]) for row in patterns
    }
    assert len({row["suggested_name"] for row in patterns}) == len(patterns)
    assert all(
        len(row["example_values"]) == len(row["mean_shape"]) == 11 for row in patterns
    )
