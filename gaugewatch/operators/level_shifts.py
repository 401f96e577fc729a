"""Split series at persistent level shifts (change points) by binary segmentation (Scott and Knott, 1974).

Splitting after ``k`` of ``n`` values, whose deviations from the mean sum to ``s``, reduces the sum of squared
deviations by ``s * s * n / (k * (n - k))``, so one running sum scores every candidate split. Segments too long for one
task are split once per distributed iteration; once a segment fits in a task, it is fully segmented in memory.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.moments import aggregate_moments
from gaugewatch.operators.folds import Sum, count
from gaugewatch.operators.joins import broadcast_if_small, lookup_join
from gaugewatch.operators.readings import (
    EVENT_TIME_ORDER,
    SERIES_KEYS,
    filter_timestamped,
)
from gaugewatch.operators.series import Series
from gaugewatch.sources.folders import materialize

_SEGMENT_KEYS = (*SERIES_KEYS, "path")
# Gains within this tolerance are treated as ties, which are broken by choosing the earliest split.
_TIE_TOLERANCE = 1e-13


def find_level_segments(
    readings_df: DataFrame, min_length: int = 12, min_gain: float = 0.25
) -> DataFrame:
    """Return the segments of each series, numbered in event-time order.

    A split must leave at least ``min_length`` readings on each side and reduce the segment's sum of squared
    deviations by at least the fraction ``min_gain``.
    """
    df = filter_timestamped(readings_df).select(
        *SERIES_KEYS, *EVENT_TIME_ORDER, "reading_value", F.lit("").alias("path")
    )
    pending = Series.of(df, _SEGMENT_KEYS, EVENT_TIME_ORDER)
    result_dfs = [_segment_in_task(pending.short(), min_length, min_gain)]
    while pending.is_split:
        unsplit_df, split_rows_df = _split_once(pending.long(), min_length, min_gain)
        pending = Series.of(materialize(split_rows_df), _SEGMENT_KEYS, EVENT_TIME_ORDER)
        result_dfs += [
            unsplit_df,
            _segment_in_task(pending.short(), min_length, min_gain),
        ]

    segments_df = materialize(reduce(DataFrame.unionByName, result_dfs))
    numbered_df = (
        Series.of(segments_df, SERIES_KEYS, ["first"]).through(segment_no=count()).rows
    )
    return numbered_df.select(
        *SERIES_KEYS,
        F.col("segment_no").cast("int"),
        F.col("first.measured_at").alias("started_at"),
        "ended_at",
        "readings",
        "mean_value",
    )


def _segment_in_task(segments: Series, min_length: int, min_gain: float) -> DataFrame:
    @F.pandas_udf("array<struct<start: int, stop: int, mean_value: double>>")
    def segment_udf(value_arrays: pd.Series) -> pd.Series:
        return value_arrays.map(
            lambda values: list(_segment_values(values, min_length, min_gain))
        )

    items = F.col("items")

    def summarise_segment(segment: Column) -> Column:
        first_reading = items[segment["start"]]
        return F.struct(
            F.struct(
                *(first_reading[name].alias(name) for name in EVENT_TIME_ORDER)
            ).alias("first"),
            items[segment["stop"] - 1]["measured_at"].alias("ended_at"),
            (segment["stop"] - segment["start"]).cast("bigint").alias("readings"),
            segment["mean_value"].alias("mean_value"),
        )

    segmented_df = segments.packed("items").withColumn(
        "pieces", segment_udf("items.reading_value")
    )
    return segmented_df.select(
        *SERIES_KEYS, F.inline(F.transform("pieces", summarise_segment))
    )


def _segment_values(
    values: np.ndarray, min_length: int, min_gain: float
) -> Iterator[dict]:
    pending = [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        centred = values[start:stop] - values[start]
        mean = centred.mean()
        split_index = _find_best_split(centred - mean, min_length, min_gain)
        if split_index is None:
            yield {"start": start, "stop": stop, "mean_value": values[start] + mean}
        else:
            pending += [(start, start + split_index), (start + split_index, stop)]


def _find_best_split(
    deviations: np.ndarray, min_length: int, min_gain: float
) -> int | None:
    n = len(deviations)
    cost = np.square(deviations).sum()
    if n < 2 * min_length or cost == 0:
        return None
    k = np.arange(min_length, n - min_length + 1)
    gains = (
        np.square(np.cumsum(deviations)[k - 1]) * n / (k * (n - k)) / cost
        + _TIE_TOLERANCE
    )
    best_gain = gains.max()
    return (
        int(k[np.argmax(gains >= best_gain - _TIE_TOLERANCE)])
        if best_gain >= min_gain
        else None
    )


def _split_once(
    segments: Series, min_length: int, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Split long segments once; return summaries of unsplit segments and the other rows with their child ``path``."""
    sort_key = F.struct(*EVENT_TIME_ORDER)
    origins_df = segments.rows.groupBy(*_SEGMENT_KEYS).agg(
        F.min_by("reading_value", sort_key).alias("origin")
    )
    with_origin = segments.joined(broadcast_if_small(origins_df))
    centred_value = F.col("reading_value") - F.col("origin")
    stats_df = with_origin.rows.groupBy(*_SEGMENT_KEYS, "origin").agg(
        aggregate_moments(centred_value).alias("values"),
        F.min(sort_key).alias("first"),
        F.max("measured_at").alias("ended_at"),
    )
    stats_df = materialize(stats_df)
    n, mean, cost = (F.col("values")[field] for field in ("n", "mean", "m2"))
    k, s, gain = F.col("k"), F.col("s"), F.col("gain")
    running_sums = with_origin.joined(
        broadcast_if_small(stats_df.select(*_SEGMENT_KEYS, "values"))
    )
    running_sums = running_sums.through(
        k=count(), s=Sum(centred_value - mean)
    ).rows.where(k.between(min_length, n - min_length))
    candidates_df = running_sums.withColumn(
        "gain",
        F.try_divide(s * s * n, k.cast("double") * (n - k) * cost) + _TIE_TOLERANCE,
    )
    candidates_df = materialize(
        candidates_df.where((gain >= min_gain) & ~F.isnan(gain)).select(
            *_SEGMENT_KEYS, *EVENT_TIME_ORDER, gain
        )
    )
    best_gains_df = broadcast_if_small(
        candidates_df.groupBy(*_SEGMENT_KEYS).agg(F.max(gain).alias("best"))
    )
    tied_df = lookup_join(candidates_df, best_gains_df, _SEGMENT_KEYS).where(
        gain >= F.col("best") - _TIE_TOLERANCE
    )
    split_points_df = broadcast_if_small(
        tied_df.groupBy(*_SEGMENT_KEYS).agg(F.min(sort_key).alias("cut"))
    )

    unsplit_df = lookup_join(stats_df, split_points_df, _SEGMENT_KEYS, "left_anti")
    mean_value = (F.col("origin") + mean).alias("mean_value")
    unsplit_df = unsplit_df.select(
        *SERIES_KEYS, "first", "ended_at", n.alias("readings"), mean_value
    )
    child_path = F.concat("path", F.when(sort_key <= F.col("cut"), "L").otherwise("R"))
    return unsplit_df, lookup_join(
        segments.rows, split_points_df, _SEGMENT_KEYS, "inner"
    ).withColumn("path", child_path).drop("cut")
