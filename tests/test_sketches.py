"""Tests that the approximate jobs stay within their error bounds."""

import collections
import random

import numpy as np
import pytest

from gaugewatch.operators import neighbours
from gaugewatch.plans.sketches import jobs
from gaugewatch.sources.replay import Replay
from gaugewatch.streaming import heavy_hitters
from gaugewatch.streaming.backfill import Backfill
from tests import brute_force
from tests.awkward_tables import START
from tests.support import to_records


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_bound(spark, data_dir):
    rows = [
        row | {"day": row["arrived_at"].date()}
        for row in brute_force.table(data_dir, "sensor_readings")
    ]
    groups = brute_force.group_rows(
        (row for row in rows if np.isfinite(row["reading_value"])), "channel", "day"
    )
    estimates = to_records(jobs.approx_channel_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(groups)
    for row in estimates:
        values = np.array(
            brute_force.values_of(groups[row["channel"], row["report_date"]])
        )
        probability = row["permille"] / 1000
        estimate = row["quantile_value"]
        n = len(values)
        assert row["readings"] == n
        assert (values < estimate).sum() <= (probability + 0.0005) * n + 1
        assert (values <= estimate).sum() >= (probability - 0.0005) * n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = collections.defaultdict(list)
    for row in brute_force.table(data_dir, "sensor_readings"):
        hour = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        rows_by_period["hour", row["channel"], hour].append(row)
        rows_by_period["day", row["channel"], hour.replace(hour=0)].append(row)
    for estimate in to_records(jobs.approx_active_devices(spark, data_dir)):
        rows = rows_by_period.pop(
            (estimate["grain"], estimate["channel"], estimate["period_start"])
        )
        assert estimate["readings"] == len(rows)
        for estimate_col, id_col in (
            ("approx_devices", "producer_id"),
            ("approx_distinct_readings", "reading_id"),
        ):
            exact_count = len({row[id_col] for row in rows} - {None})
            assert abs(estimate[estimate_col] - exact_count) <= 0.05 * exact_count
    assert not rows_by_period


def assert_heavy_hitters(reported, pairs):
    counts = collections.Counter(pairs)
    totals = collections.Counter(channel for channel, _ in pairs)
    reported = {
        (row["channel"], row["producer_id"]): row for row in to_records(reported)
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["channel_readings"] == totals[key[0]]
        assert counts[key] >= 0.005 * totals[key[0]]
        assert 0 <= counts[key] - row["approx_readings"] <= 0.0025 * totals[key[0]]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    rows = brute_force.table(data_dir, "sensor_readings")
    pairs = [
        (row["channel"], row["producer_id"])
        for row in rows
        if row["producer_id"] is not None
    ]
    assert_heavy_hitters(jobs.approx_heavy_devices(spark, data_dir), pairs)


def test_bounded_sketch_retains_early_heavy_hitter_at_high_cardinality(spark):
    long_tail = [
        f"device {random.Random(seed).randrange(3000)}" for seed in range(19_800)
    ]
    pairs = [("use", device) for device in ["flood"] * 200 + long_tail]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "n int, channel string, producer_id string")
    replay = Replay.of(df, ["n"])
    summaries = Backfill(spark, "test").upsert(
        replay, heavy_hitters.channel_summaries(replay.stream), ["channel"]
    )
    assert len(summaries.first().devices) <= 400
    assert_heavy_hitters(heavy_hitters.heavy_devices(summaries), pairs)


def assert_near_neighbours(matches, profiles):
    keys = list(profiles)
    points = np.array(list(profiles.values()))
    devices = np.array([device for device, _ in keys])
    within_tolerance = []
    assert sorted(
        (row["producer_id"], row["profile_date"]) for row in matches
    ) == sorted(keys)
    for row in matches:
        query_profile = profiles[row["producer_id"], row["profile_date"]]
        neighbour_profile = profiles[row["neighbour_id"], row["neighbour_date"]]
        assert row["neighbour_id"] != row["producer_id"]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(np.subtract(query_profile, neighbour_profile)), abs=1e-9
        )
        min_distance = np.linalg.norm(
            points[devices != row["producer_id"]] - query_profile, axis=1
        ).min()
        within_tolerance.append(row["distance"] <= 1.25 * min_distance + 1e-9)
    assert np.mean(within_tolerance) >= 0.97


def test_unusual_days_finds_approximate_nearest_neighbours(spark, data_dir):
    buckets = collections.defaultdict(lambda: [[] for _ in range(6)])
    for row in brute_force.table(data_dir, "sensor_readings"):
        if brute_force.power_use(row):
            measured_at = row["measured_at"]
            buckets[row["producer_id"], measured_at.date()][
                measured_at.hour // 4
            ].append(row["reading_value"])
    profiles = {
        key: list(map(np.mean, day)) for key, day in buckets.items() if all(day)
    }
    assert_near_neighbours(
        to_records(jobs.approx_unusual_days(spark, data_dir)), profiles
    )


def test_neighbour_search_finds_other_device_despite_duplicate_profiles(spark):
    profiles = {
        ("busy", START.date().fromordinal(730_000 + day)): [0.0] * 6
        for day in range(3000)
    }
    profiles["lone", START.date()] = [1e9] * 6
    schema = "producer_id string, profile_date date, profile array<double>"
    df = spark.createDataFrame(
        [(*key, profile) for key, profile in profiles.items()], schema
    )
    assert_near_neighbours(to_records(neighbours.find_nearest_neighbours(df)), profiles)
    assert neighbours.find_nearest_neighbours(
        df.where("producer_id = 'busy'")
    ).isEmpty()
