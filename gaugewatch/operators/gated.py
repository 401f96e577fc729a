"""Score values against a running history that excludes flagged outliers.

Each outlier flag depends on all earlier flags, so this cannot be expressed as a window function. A series that fits in
one task is scored sequentially. Longer series use fixed-point iteration: blocks are scored in parallel from estimates
of their preceding history, and the estimates are updated from the flags until no flag changes. The sequential result
is the only fixed point. Each iteration finalises at least one more block, and because the statistics of a long history
change little, a few iterations are usually enough to converge.
"""

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.operators.folds import merge_earlier_moments
from gaugewatch.operators.joins import broadcast_if_small, lookup_join
from gaugewatch.operators.series import Series
from gaugewatch.sources.folders import materialize

_BLOCK_SCORES_SCHEMA = "n_prior array<bigint>, score array<double>, verdicts string, n bigint, mean double, m2 double"


def score_without_outliers(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    min_history: int = 10,
    threshold: float = moments.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score finite values; return the key, order and value columns with ``n_prior``, ``score`` and ``is_outlier``.

    While the history is constant or shorter than ``min_history``, the score is null and the value is added to it.
    """

    @F.pandas_udf(_BLOCK_SCORES_SCHEMA)
    def score_blocks_udf(
        value_arrays: pd.Series, history_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        initial_states = history_pdf.fillna(0).itertuples(index=False)
        return pd.DataFrame(
            _score_block(*block, min_history, threshold)
            for block in zip(value_arrays, initial_states, strict=True)
        )

    block_scores = score_blocks_udf(F.col("items")[value_col], "history")
    empty_history = moments.moments(F.lit(0).cast("bigint"), F.lit(0.0), F.lit(0.0))
    series = Series.of(df.select(*keys, *order_cols, value_col), keys, order_cols)
    blocks_df = series.short().packed("items").withColumn("history", empty_history)
    if series.is_split:
        long_blocks_df = materialize(
            series.long().packed("items").withColumn("history", empty_history)
        )
        blocks_df = blocks_df.unionByName(
            _converge_histories(long_blocks_df, keys, block_scores)
        )

    results = F.arrays_zip(
        "items",
        F.col("walk.n_prior").alias("n_prior"),
        F.col("walk.score").alias("score"),
    )
    scored_df = blocks_df.withColumn("walk", block_scores).select(
        *keys, F.inline(results)
    )
    scored_df = scored_df.select(
        *keys, "items.*", "n_prior", F.nanvl("score", F.lit(None)).alias("score")
    )
    return scored_df.withColumn(
        "is_outlier", moments.meets_threshold(F.col("score"), threshold)
    )


def _converge_histories(
    blocks_df: DataFrame, keys: Sequence[str], block_scores: Column
) -> DataFrame:
    """Recompute each block's ``history`` from the inliers of preceding blocks until no outlier flag changes."""
    block_keys = [*keys, "block_no"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inlier_moments = moments.moments(
        F.col("walk.n"), F.col("walk.mean"), F.col("walk.m2")
    )
    previous_flags_df = None
    while True:
        scored_df = materialize(
            blocks_df.withColumn("walk", block_scores).select(
                *block_keys, "walk.verdicts", inlier_moments.alias("history")
            )
        )
        flags_df = scored_df.select(*block_keys, "verdicts")
        if (
            previous_flags_df is not None
            and flags_df.exceptAll(previous_flags_df).isEmpty()
        ):
            return blocks_df
        histories_df = merge_earlier_moments(
            scored_df.drop("verdicts"), "history", preceding_window
        )
        blocks_df = lookup_join(
            blocks_df.drop("history"), broadcast_if_small(histories_df), block_keys
        )
        previous_flags_df = flags_df


def _score_block(
    values: np.ndarray, history: tuple, min_history: int, threshold: float
) -> dict:
    """Return one block's history sizes and scores, a hash of its outlier flags, and the moments of its inliers."""
    n, mean, m2 = history
    scores = []
    for value in values.tolist():
        delta = value - mean
        score = (
            abs(delta) / math.sqrt(m2 / n)
            if n >= min_history and m2 / n > 0
            else math.nan
        )
        scores.append(score)
        if not score >= threshold:
            n += 1
            mean += delta / n
            m2 += delta * (value - mean)

    scores = np.array(scores)
    inlier_mask = ~(scores >= threshold)
    inliers = values[inlier_mask] if inlier_mask.any() else np.zeros(1)
    return {
        "n_prior": history[0] + np.cumsum(inlier_mask) - inlier_mask,
        "score": scores,
        "verdicts": hashlib.blake2b(inlier_mask.tobytes(), digest_size=16).hexdigest(),
        "n": inlier_mask.sum(),
        "mean": inliers[0] + (inliers - inliers[0]).mean(),
        "m2": (inliers - inliers[0]).var() * len(inliers),
    }
