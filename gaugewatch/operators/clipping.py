"""Compute baselines by sigma clipping: remove outliers, recompute the statistics, and repeat until none remain.

A series that fits in one task is clipped in memory. Longer series are clipped by iterative aggregation, which needs
very little state because the retained values always form a single interval.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.operators.joins import broadcast_if_small, lookup_join
from gaugewatch.operators.series import Series
from gaugewatch.sources.folders import materialize

_BASELINE_SCHEMA = (
    "kept bigint, removed bigint, rounds int, mean_value double, stddev_value double"
)
# Round scores so that a value exactly at the threshold is removed regardless of floating-point error.
_DECIMALS = 9


def clipped_baselines(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: float = moments.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Sigma-clip each series of finite values; return ``kept``, ``removed``, ``rounds`` and the final mean and stddev."""
    if threshold <= 1:
        raise ValueError("a threshold of 1 or less could remove every value")

    @F.pandas_udf(_BASELINE_SCHEMA)
    def sigma_clip_udf(value_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_sigma_clip(values, threshold) for values in value_arrays)

    series = Series.of(
        df.select(*keys, F.col(value_col).alias("value")), keys, ["value"]
    )
    baselines_df = (
        series.short()
        .packed("items")
        .select(*keys, sigma_clip_udf("items.value").alias("baseline"))
    )
    result_dfs = [baselines_df.select(*keys, "baseline.*")]
    if series.is_split:
        result_dfs += _clip_in_rounds(
            _centre_values(series.long().rows, keys), keys, threshold
        )
    return reduce(DataFrame.unionByName, result_dfs)


def _sigma_clip(values: np.ndarray, threshold: float) -> tuple:
    """Compute the sigma-clipped baseline of one series from its sorted values."""
    inliers = values
    for iteration in itertools.count():
        origin = inliers[len(inliers) // 2]
        centred = inliers - origin
        mean, stddev = centred.mean(), centred.std()
        outlier_mask = (
            np.round(np.abs(centred - mean) / (stddev or 1.0), _DECIMALS) >= threshold
        )
        if not outlier_mask.any():
            return (
                len(inliers),
                len(values) - len(inliers),
                iteration,
                origin + mean,
                stddev,
            )
        inliers = inliers[~outlier_mask]


def _centre_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Centre each series on its approximate median (``origin``) to preserve precision for large values."""
    origins_df = df.groupBy(*keys).agg(
        F.percentile_approx("value", 0.5, 100).alias("origin")
    )
    return materialize(
        lookup_join(df, origins_df, keys).withColumn(
            "value", F.col("value") - F.col("origin")
        )
    )


def _clip_in_rounds(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> Iterator[DataFrame]:
    """Iteratively clip long, centred series, yielding their baselines as they converge."""
    value, inlier_moments, min_value, max_value = map(
        F.col, ("value", "kept", "least", "greatest")
    )
    agg_exprs = (
        moments.aggregate_moments(value).alias("kept"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )

    def is_outlier(column: Column) -> Column:
        return moments.meets_threshold(
            F.round(
                moments.baseline_score(column, inlier_moments, min_values=1), _DECIMALS
            ),
            threshold,
        )

    state_df = df.groupBy(*keys, "origin").agg(F.count("*").alias("size"), *agg_exprs)
    for iteration in itertools.count():
        state_df = materialize(state_df)
        has_outliers = is_outlier(min_value) | is_outlier(max_value)
        yield state_df.where(~has_outliers).select(
            *keys,
            inlier_moments["n"].alias("kept"),
            (F.col("size") - inlier_moments["n"]).alias("removed"),
            F.lit(iteration).alias("rounds"),
            (F.col("origin") + inlier_moments["mean"]).alias("mean_value"),
            moments.stddev(inlier_moments).alias("stddev_value"),
        )
        if state_df.where(has_outliers).isEmpty():
            return
        candidates_df = lookup_join(
            df.drop("origin"),
            broadcast_if_small(state_df.where(has_outliers)),
            keys,
            "inner",
        )
        inliers_df = candidates_df.where(
            value.between(min_value, max_value) & ~is_outlier(value)
        )
        state_df = inliers_df.groupBy(*keys, "origin", "size").agg(*agg_exprs)
