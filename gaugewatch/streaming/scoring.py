"""Streaming outlier scoring. Python only maintains the running statistics; scores reuse the batch expressions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.functions.times import HOUR, period_index
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    RECEIPT_ORDER,
    SERIES_KEYS,
    filter_usable,
)
from gaugewatch.operators.scoring import (
    DEFAULT_RULE,
    TRUE_START_RULE,
    Rule,
    is_scorable,
)
from gaugewatch.streaming.memory import (
    LAST_SEEN,
    StateExpiry,
    state_groups_for_key_count,
    with_keyed_state,
)
from gaugewatch.streaming.recurrences import (
    NEVER,
    FadingMoments,
    StateFields,
    Recurrence,
    RunningMoments,
)


def score_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    rule: Rule = DEFAULT_RULE,
    *,
    expiry: StateExpiry | None = None,
    initial: DataFrame | None = None,
    also_remember: Sequence[Recurrence] = (),
    only_outliers: bool = False,
    bypass: Column | None = None,
    groups: int | None = None,
) -> DataFrame:
    """Add ``n_prior``, ``score`` and ``is_outlier`` to each row of a stream, using running moments per series.

    The result matches ``operators.scoring.score`` if batches arrive in ``order_by`` order. Late rows are scored on
    arrival. ``only_outliers`` is faster than a downstream filter because clear inliers are dropped in Python.
    Rows matching ``bypass`` pass through unscored. See ``with_keyed_state`` for the other arguments and the added
    ``memory`` column.
    """

    def is_outlier_candidate(row: dict, state: StateFields) -> bool:
        delta = float(row[value_col]) - state["mean"]
        return (
            not delta * delta * state["n"]
            < 0.99 * max(rule.threshold, 0) ** 2 * state["m2"]
        )

    input_df = stream.where(
        is_scorable(keys, value_col)
        if bypass is None
        else is_scorable(keys, value_col) | bypass
    )
    recurrences = [RunningMoments(value_col, rule.zero_start), *also_remember]
    row_filter = is_outlier_candidate if only_outliers else None
    stateful_df = with_keyed_state(
        input_df,
        keys,
        order_by,
        recurrences,
        expiry,
        initial,
        row_filter,
        bypass,
        groups,
    )
    scored_df = with_scores(stateful_df, value_col, rule)
    return (
        scored_df.where(F.col("is_outlier") | F.isnull("memory"))
        if only_outliers
        else scored_df
    )


def with_scores(df: DataFrame, value_col: str, rule: Rule) -> DataFrame:
    """Score rows against the moments in their ``memory`` column."""
    state = F.col("memory")
    df = df.withColumns(
        {
            "n_prior": state["n"],
            "score": moments.detector_score(F.col(value_col), state),
        }
    )
    return df.withColumn("is_outlier", rule.flags(F.col("score"), F.col("n_prior")))


def fading_scores(
    readings: DataFrame,
    weight: float = 0.05,
    rule: Rule = TRUE_START_RULE,
    groups: int | None = None,
) -> DataFrame:
    """Score finite readings against an exponentially weighted mean and variance with smoothing factor ``weight``.

    Adds ``faded_mean``, the mean after the reading; ``score``, null while the variance is 0; and ``is_outlier``.
    For ``groups``, see ``with_keyed_state``.
    """
    df = with_keyed_state(
        filter_usable(readings),
        SERIES_KEYS,
        ARRIVAL_ORDER,
        [FadingMoments("reading_value", weight)],
        groups=groups,
    )
    value = F.col("reading_value")
    n_prior = F.col("memory.n")
    mean = F.col("memory.mean")
    score = F.try_divide(F.abs(value - mean), F.sqrt("memory.variance"))
    ewma = F.when(n_prior == 0, value).otherwise(mean + weight * (value - mean))
    columns = {
        "faded_mean": ewma,
        "score": score,
        "is_outlier": rule.flags(score, n_prior),
    }
    return df.withColumns(columns).drop("memory")


def drop_redeliveries(
    readings: DataFrame, within: timedelta = HOUR, groups: int | None = None
) -> DataFrame:
    """Deduplicate readings whose id was last seen in the same series at most ``within`` ago, even on a dropped row.

    ``dropDuplicatesWithinWatermark`` would keep an arbitrary duplicate and evict ids at batch boundaries. Here the id
    is part of the state key, which spreads a high-volume device across all tasks. Nearly every row then has a unique
    key, so set ``groups`` for any non-trivial stream; see ``dedup_state_groups`` and ``with_keyed_state``.
    """
    # Give readings without an id a unique key so they are never treated as duplicates.
    keyed_df = readings.withColumn(
        "_delivery", F.when(F.isnull("reading_id"), F.col("arrival_no"))
    )
    dedup_keys = (*SERIES_KEYS, "reading_id", "_delivery")
    df = with_keyed_state(
        keyed_df,
        dedup_keys,
        RECEIPT_ORDER,
        [],
        StateExpiry("arrived_at", within),
        groups=groups,
    )
    return df.where(F.col("memory")[LAST_SEEN] == NEVER).drop("memory", "_delivery")


def dedup_state_groups(readings: DataFrame, within: timedelta = HOUR) -> int:
    """Return a ``groups`` value for ``drop_redeliveries``, sized for the peak period in a table of readings."""
    counts_df = readings.groupBy(period_index("arrived_at", within)).count()
    return state_groups_for_key_count(
        readings.sparkSession, counts_df.agg(F.zeroifnull(F.max("count"))).first()[0]
    )
