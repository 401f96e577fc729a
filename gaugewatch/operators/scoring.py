"""Batch outlier detection: score each value against the earlier values of its series.

By default a series' first value always scores 0 and is recorded in the history as 0; consumers of the outlier topic
rely on this. As a result, a non-zero second value scores infinity. ``TRUE_START_RULE`` gives the standard z-score
without these cold-start effects.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions import moments
from gaugewatch.functions.numbers import finite_or_null, is_finite
from gaugewatch.operators.blocks import sort_key
from gaugewatch.operators.folds import Farthest, Moments
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    SERIES_KEYS,
    filter_with_device,
)
from gaugewatch.operators.series import Series

SCORE_COLUMNS = ("moments_before", "moments_after", "n_prior", "score", "is_outlier")


@dataclass(frozen=True)
class Rule:
    """Criteria for flagging a value as an outlier.

    Attributes:
        threshold: the minimum score that is flagged, in population standard deviations.
        min_history: how many earlier values a series needs before anything is flagged.
        zero_start: whether a series' first value is recorded in its history as 0.
    """

    threshold: float = moments.DEFAULT_THRESHOLD
    min_history: int = 1
    zero_start: bool = True

    def flags(self, score: Column, n_prior: Column) -> Column:
        """Return whether a score is flagged as an outlier; never null."""
        return moments.meets_threshold(score, self.threshold) & (
            n_prior >= self.min_history
        )


DEFAULT_RULE = Rule()
TRUE_START_RULE = Rule(zero_start=False, min_history=10)


def score(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rule: Rule = DEFAULT_RULE,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Score any DataFrame with keys, sort columns and a numeric value. Rows with a null key or value are dropped.

    Adds ``n_prior``, ``score`` and ``is_outlier``, and the series' ``moments_before`` and ``moments_after`` the row.
    ``initial`` resumes series from an earlier run's state (keys, ``n``, ``mean`` and ``m2``); its other columns are
    joined to the rows. Column names follow Spark's usual syntax, so names containing a dot need backticks.
    """
    if conflicting_columns := [
        name for name in df.columns if name.lower() in SCORE_COLUMNS
    ]:
        raise ValueError(
            f"rename these columns first, as scoring would replace them: {', '.join(conflicting_columns)}"
        )
    return score_series(
        Series.of(filter_scorable(df, keys, value), keys, order), value, rule, initial
    ).rows


def filter_scorable(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keep rows whose keys and value are not null. NaN is not treated as null."""
    return df.where(is_scorable(keys, value))


def is_scorable(keys: Sequence[str], value: str) -> Column:
    """Return the predicate used by ``filter_scorable``."""
    return reduce(operator.and_, map(F.isnotnull, (*keys, value)))


def score_series(
    series: Series,
    value: str,
    rule: Rule = DEFAULT_RULE,
    initial: DataFrame | None = None,
) -> Series:
    """Score an existing ``Series``; see ``score``."""
    numeric_value = F.col(value).cast("double")
    if initial is not None:
        initial_moments = moments.moments(F.col("n"), F.col("mean"), F.col("m2"))
        series = series.joined(
            initial.withColumn("_stored", initial_moments).drop("n", "mean", "m2")
        )

    if rule.zero_start:
        series = series.mark_first("_first")
        is_cold_start = (
            F.col("_first")
            if initial is None
            else F.col("_first") & F.isnull("_stored")
        )
        origin = F.lit(0.0)
        recorded_value = F.when(is_cold_start, 0.0).otherwise(numeric_value)
    else:
        # Shift by the first value to preserve precision for large values with low variance.
        series = series.through(_first=Farthest(finite_or_null(numeric_value)))
        origin = F.zeroifnull(F.col("_first"))
        recorded_value = numeric_value

    prior_moments = F.col("moments_before")
    series = series.before(moments_before=Moments(recorded_value - origin)).pin(
        "moments_before"
    )
    if initial is not None:
        series = series.with_columns(
            moments_before=moments.merge(
                moments.shift_mean(F.col("_stored"), -origin), prior_moments
            )
        )
    return (
        series.with_columns(
            n_prior=prior_moments["n"],
            score=moments.detector_score(numeric_value - origin, prior_moments),
            moments_before=moments.shift_mean(prior_moments, origin),
        )
        .with_columns(
            is_outlier=rule.flags(F.col("score"), F.col("n_prior")),
            moments_after=moments.merge(
                prior_moments, moments.from_value(recorded_value)
            ),
        )
        .drop("_first", "_stored")
    )


def score_archive(readings: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Score readings per device and channel in arrival order."""
    return score(readings, SERIES_KEYS, ARRIVAL_ORDER, "reading_value", rule)


def finite_outliers(scored: DataFrame) -> DataFrame:
    """Return the outliers with a finite score, which excludes those caused only by a cold start."""
    return scored.where(F.col("is_outlier") & is_finite("score"))


def outlier_records(
    scored: DataFrame, id_column: str, original: Sequence[str]
) -> DataFrame:
    """Return one record per outlier with its ID, the ``original`` columns nested in a struct, and its score."""
    return scored.where("is_outlier").select(
        id_column, F.struct(*original).alias("original"), "score"
    )


def final_state(
    scored: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return each series' ``n``, ``mean`` and ``m2`` after its last row, along with any ``extra_aggregates``."""
    # Aggregate each field separately so that Spark still uses a hash aggregate.
    fields = [
        F.max_by(F.col("moments_after")[field], "n_prior").alias(field)
        for field in ("n", "mean", "m2")
    ]
    return scored.groupBy(*keys).agg(*fields, *extra_aggregates)


def final_moments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the same result as ``final_state`` by aggregation alone, without sorting or scoring the rows."""
    df = filter_scorable(df, keys, value)
    recorded_value = F.col(value).cast("double")
    if rule.zero_start:
        df = lookup_join(
            df,
            df.groupBy(*keys).agg(F.min(sort_key(order)).alias("_first")),
            keys,
            "inner",
        )
        recorded_value = F.when(sort_key(order) == F.col("_first"), 0.0).otherwise(
            recorded_value
        )
    return (
        df.groupBy(*keys)
        .agg(moments.aggregate_moments(recorded_value).alias("state"))
        .select(*keys, "state.*")
    )


def find_changed_outlier_flags(
    readings: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find readings whose outlier flag differs between arrival order and event-time order.

    ``correction`` is ``retract`` for an alert that should not have been sent, or ``add`` for one that was missed.
    """
    df = (
        filter_with_device(readings)
        .where(F.isnotnull("measured_at"))
        .select(*SERIES_KEYS, *EVENT_TIME_ORDER, "reading_value")
    )
    arrival_scored = (
        score_series(Series.of(df, SERIES_KEYS, ARRIVAL_ORDER), "reading_value", rule)
        .with_columns(arrival_score=F.col("score"), alerted=F.col("is_outlier"))
        .drop(*SCORE_COLUMNS)
    )
    event_time_scored = score_series(
        arrival_scored.reordered(EVENT_TIME_ORDER), "reading_value", rule
    ).rows
    return event_time_scored.where(F.col("alerted") != F.col("is_outlier")).select(
        "arrival_no",
        *SERIES_KEYS,
        "arrival_score",
        F.col("score").alias("time_score"),
        F.when(F.col("alerted"), "retract").otherwise("add").alias("correction"),
    )
