"""Tests that window operations return the same results whether or not series are split into blocks."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from gaugewatch.operators import blocks
from gaugewatch.operators.folds import Farthest, Max, Moments, Nearest, Sum, count
from gaugewatch.operators.ranks import medians
from gaugewatch.operators.series import Series
from tests.support import assert_same_rows

RNG = random.Random(0)
VALUES = {
    "long": [
        RNG.choice([None, None, 1.0, float(RNG.randrange(99))]) for _ in range(40)
    ],
    None: [1.0, 1.0, None, None, 2.0, 5.0, 5.0],
    "short": [3.0, 4.0],
}


@pytest.fixture(params=[0, 1, 3])
def series(request, spark, block_rows):
    """Build a Series in which the last row for each key has a null sort key."""
    block_rows(request.param)
    rows = [
        (key, None if index == len(values) - 1 else index, index, value)
        for key, values in VALUES.items()
        for index, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows[::-1], "key string, seq int, index int, value double"
    )
    result = Series.of(df, ["key"], ["seq"])
    assert result.is_split == bool(request.param)
    return result


def assert_per_row(series, columns, expected_fn):
    expected = [
        (key, i, *expected_fn(values, i))
        for key, values in VALUES.items()
        for i in range(len(values))
    ]
    assert_same_rows(series.rows.select("key", "index", *columns), expected)


@pytest.mark.parametrize(
    ("reach", "rows_in_reach"),
    [
        ("before", lambda values, index: values[:index]),
        ("through", lambda values, index: values[: index + 1]),
        ("after", lambda values, index: values[:index:-1]),
    ],
)
def test_aggregates_over_window_frames(series, reach, rows_in_reach):
    def compute_expected(values, index):
        frame_values = rows_in_reach(values, index)
        non_null = [value for value in frame_values if value is not None]
        if not non_null:
            return len(frame_values), 0.0, None, None, None, 0, None, None
        moments = (
            len(non_null),
            statistics.mean(non_null),
            statistics.pvariance(non_null) * len(non_null),
        )
        return (
            len(frame_values),
            sum(non_null),
            max(non_null),
            non_null[-1],
            non_null[0],
            *moments,
        )

    agg_classes = {
        "total": Sum,
        "greatest": Max,
        "nearest": Nearest,
        "farthest": Farthest,
        "moments": Moments,
    }
    aggregates = {"rows": count()} | {
        name: agg_class("value") for name, agg_class in agg_classes.items()
    }
    assert_per_row(getattr(series, reach)(**aggregates), aggregates, compute_expected)


def test_neighbours_returns_preceding_and_following_values(series):
    result = series.neighbours(F.col("value"), 4, "earlier", "later")
    assert_per_row(
        result,
        ["earlier", "later"],
        lambda values, i: (values[:i][::-1][:4], values[i + 1 : i + 5]),
    )


def test_totals_and_run_numbers(series):
    def compute_expected(values, index):
        return sum(filter(None, values)), 1 + sum(
            values[i] != values[i + 1] for i in range(index)
        )

    assert_per_row(
        series.totals(total=F.col("value")).number_runs("run", F.col("value")),
        ["total", "run"],
        compute_expected,
    )


def test_medians(series):
    expected = [
        (key, statistics.median(v for v in values if v is not None))
        for key, values in VALUES.items()
    ]
    assert_same_rows(
        medians(series.rows.dropna(subset="value"), ["key"], "value", "index"), expected
    )


def test_skewed_key_is_split_by_default(spark):
    df = spark.range(6_000_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key")
    )
    block_sizes = (
        Series.of(df, ["key"], ["id"])
        .number_blocks("block")
        .rows.groupBy("key", "block")
        .count()
    )
    max_size, num_split_keys = block_sizes.agg(
        F.max("count"), F.count_distinct(F.when(F.col("block") > 0, F.struct("key")))
    ).first()
    assert num_split_keys == 1
    assert max_size < max(
        blocks.MIN_LONG_SERIES, 6_000_000 / spark.sparkContext.defaultParallelism
    )


def test_series_scales_to_100k_blocks(spark, block_rows):
    """Simulate the block count of a key with hundreds of billions of rows."""
    block_rows(3)
    df = spark.range(300_000).withColumn("key", F.lit("hot"))
    counts_df = (
        Series.of(df, ["key"], ["id"])
        .before(earlier=count())
        .number_blocks("block")
        .rows
    )
    assert counts_df.agg(
        F.count_if(F.col("earlier") == F.col("id")), F.max("block")
    ).first() == (300_000, 99_999)
