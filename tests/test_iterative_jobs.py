"""Test the sequential and iterative jobs against brute-force reference implementations."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gaugewatch.operators.clipping import clipped_baselines
from gaugewatch.operators.co_outliers import find_co_outlier_groups
from gaugewatch.operators.components import connected_components
from gaugewatch.operators.level_shifts import find_level_segments
from gaugewatch.operators.multichannel import mahalanobis_scores
from tests import awkward_tables, brute_force
from tests.awkward_tables import START, STEP
from tests.support import assert_same_rows

PER_SERIES_JOBS = [
    "score_without_outliers",
    "clipped_baselines",
    "level_shift_segments",
]


@pytest.fixture(scope="module")
def stubborn_dir(tmp_path_factory):
    """Write slow-converging series: growing spikes, level shifts, an odd-length ramp with tied splits, a flat start."""
    rng = random.Random(1)
    series = {
        "ladder": [
            rng.gauss() if index % 25 else 5.0 ** (index // 25 + 1)
            for index in range(1, 130)
        ],
        "stairs": [rng.gauss(6 * (index // 45)) for index in range(135)],
        "ramp": [1e9 + index for index in range(101)],
        "late": [0.1] * 70 + [rng.gauss() for _ in range(30)],
        "flat": [0.1] * 90,
    }
    points = [
        (name, index, value)
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    rows = [
        (n, START, "use", name, None, START + index * STEP, value)
        for n, (name, index, value) in enumerate(points)
    ]
    return awkward_tables.write(
        tmp_path_factory.mktemp("stubborn"), {"sensor_readings": rows}
    )


@pytest.mark.parametrize("rows", [0, 40])
def test_large_values_at_exactly_four_sigma_are_clipped_with_or_without_blocks(
    spark, block_rows, rows
):
    block_rows(rows)
    values_df = spark.range(850).selectExpr(
        "id % 5 AS key", "(id % 5 + 1) * 1e9d + IF(id < 50, 1, 0) AS value"
    )
    baselines_df = clipped_baselines(values_df, ["key"], "value")
    assert_same_rows(
        baselines_df,
        [(key, 160, 10, 1, (key + 1) * 1e9, 0.0) for key in range(5)],
        tolerance=0,
    )


@pytest.mark.parametrize("rows", [0, 20])
def test_tied_split_points_resolve_to_earliest_with_or_without_blocks(
    spark, block_rows, rows
):
    block_rows(rows)
    series_exprs = (
        "id DIV 25 AS producer_id",
        "'use' AS channel",
        "timestamp_seconds(id) AS measured_at",
        "id AS arrival_no",
    )
    ramps_df = spark.range(150).selectExpr(
        *series_exprs, "1e9d + (id DIV 25 + 1) * 0.1d + id % 25 AS reading_value"
    )
    assert_same_rows(
        find_level_segments(ramps_df).select("segment_no", "readings"),
        [(1, 12), (2, 13)] * 6,
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_finds_links_at_similarity_threshold_across_set_sizes(spark, seed):
    rng, outlier_minutes = random.Random(seed), {}
    for pair in range(60):
        minutes = set(
            rng.sample(
                range(3, 30_000), rng.choice([2, 9, 10, 11, 16, 41, 80, 170, 400])
            )
        )
        shared = rng.sample(
            sorted(minutes), max(2, -(-len(minutes) // 5)) - rng.randrange(2)
        )
        outlier_minutes[f"a{pair}"] = minutes
        outlier_minutes[f"b{pair}"] = {
            *shared,
            *rng.sample(
                range(3, 30_000), rng.randrange(len(minutes) - len(shared) + 1)
            ),
        }
    for device in range(120):
        outlier_minutes[f"c{device}"] = {
            *rng.sample(range(3), 2),
            *rng.sample(range(3, 500), rng.randrange(7, 25)),
        }
    for device in range(60):
        outlier_minutes[f"d{device}"] = {
            0,
            1,
            2,
            *rng.sample(range(3, 30_000), rng.randrange(13, 18)),
        }
    outlier_minutes |= {
        "twin": outlier_minutes["a0"],
        "single": {1},
        "other single": {1},
    }
    rows = [
        (device, START + datetime.timedelta(minutes=m), 5.0, True)
        for device, minutes in outlier_minutes.items()
        for m in minutes
    ]
    scored_df = spark.createDataFrame(
        rows,
        "producer_id string, arrived_at timestamp, score double, is_outlier boolean",
    )
    assert_same_rows(
        find_co_outlier_groups(scored_df), brute_force.linked_groups(outlier_minutes)
    )


@pytest.mark.parametrize("max_task_edges", [10, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, max_task_edges
):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-7, -7)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df, max_task_edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_same_rows(
        components_df.drop("component"), [(0, 151), (1000, 100), (-2, 2), (-7, 1)]
    )


@pytest.mark.parametrize("dependent", ["0.1 * a - 3 * b + 7", "0.1d"])
def test_singular_covariance_gives_null_scores(spark, dependent):
    df = (
        spark.range(50)
        .selectExpr("sin(id) AS a", "cos(id * id) AS b")
        .selectExpr("*", f"{dependent} AS c")
    )
    scored_df = mahalanobis_scores(df, ["a", "b", "c"])
    assert_same_rows(scored_df.select("score", "is_outlier"), [(None, False)] * 50)


def test_mahalanobis_scores_are_scale_and_shift_invariant(spark):
    original_df = spark.range(50).selectExpr("id", "sin(id) AS a", "cos(id * id) AS b")
    rescaled_df = original_df.selectExpr("id", "a * 1e-9 AS a", "b * 1e9 + 1e12 AS b")
    assert_same_rows(
        *(
            mahalanobis_scores(df, ["a", "b"]).select("id", "score")
            for df in (original_df, rescaled_df)
        )
    )
