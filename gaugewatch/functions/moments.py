"""Count, mean and spread of a set of values, and scores against them.

A *moments* value is ``struct<n: bigint, mean: double, m2: double>``, where ``m2`` is the sum of squared deviations
from the mean. Moments of disjoint sets merge without revisiting the values (Chan, Golub and LeVeque, 1983), which
is what lets long series be processed in parallel. An empty set has ``n = 0`` or is a null struct. Equal values have
exactly their value as mean and exactly 0 as ``m2``, so a constant sensor never looks noisy through rounding.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import is_finite

DEFAULT_THRESHOLD = 4.0


def moments(n: Column, mean: Column, m2: Column) -> Column:
    """Assemble a moments value."""
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def moment_aggregates(value: Column | str) -> list[Column]:
    """The aggregates that ``from_aggregates`` needs; they work in ``groupBy`` and over a window."""
    return [F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)]


def from_aggregates(
    n: Column, mean: Column, variance: Column, least: Column, greatest: Column
) -> Column:
    """Turn the results of ``moment_aggregates`` into a moments value."""
    constant = greatest - least == 0
    return moments(
        n,
        F.when(constant, least).otherwise(mean),
        F.when(constant, 0.0).otherwise(variance * n),
    )


def aggregate_moments(value: Column | str) -> Column:
    """Aggregate: the moments of a group's non-null values."""
    return from_aggregates(*moment_aggregates(value))


def from_value(value: Column) -> Column:
    """The moments of one value; ``m2`` is NaN if the value is not finite."""
    return moments(F.lit(1).cast("bigint"), value, value - value)


def shift_mean(of: Column, by: Column) -> Column:
    """The moments after adding a constant to every value."""
    return moments(of["n"], of["mean"] + by, of["m2"])


def merge(left: Column, right: Column) -> Column:
    """The moments of the union of two disjoint sets."""
    n_left, n_right = left["n"], right["n"]
    n = n_left + n_right
    shift = right["mean"] - left["mean"]
    pull = shift * n_right / n
    both = moments(
        n, left["mean"] + pull, left["m2"] + right["m2"] + shift * pull * n_left
    )
    return F.when(n_left > 0, F.when(n_right > 0, both).otherwise(left)).otherwise(
        F.coalesce(right, left)
    )


def stddev(of: Column) -> Column:
    """The population standard deviation; null for an empty set."""
    return F.sqrt(F.try_divide(of["m2"], of["n"]))


def is_valid(of: Column) -> Column:
    """True if the set has values and none of them was NaN or infinite."""
    return (of["n"] > 0) & is_finite(of["mean"])


def to_output_columns(of: Column) -> list[Column]:
    """Flat ``n``, ``mean`` and ``m2`` columns, the last two null once a non-finite value has spoilt them."""
    sound = is_valid(of)
    return [
        of["n"].alias("n"),
        F.when(sound, of["mean"]).alias("mean"),
        F.when(sound, of["m2"]).alias("m2"),
    ]


def detector_score(value: Column, history: Column) -> Column:
    """A value's distance from its history's mean, in standard deviations; never null.

    An empty history scores 0. Division follows IEEE 754, which Spark's does not: over zero deviation, any distance is
    infinite and no distance is NaN. A history that holds a non-finite value scores NaN.
    """
    distance = F.abs(value - history["mean"])
    ratio = F.coalesce(F.try_divide(distance, stddev(history)), distance * math.inf)
    return F.when(history["n"] == 0, 0.0).otherwise(ratio)


def baseline_score(value: Column, baseline: Column, min_values: int) -> Column:
    """A value's distance from a baseline's mean, in standard deviations; null if it is too small or constant."""
    return F.when(
        baseline["n"] >= min_values,
        F.try_divide(F.abs(value - baseline["mean"]), stddev(baseline)),
    )


def meets_threshold(score: Column, threshold: Column | float) -> Column:
    """True if a score is at least the threshold; false for null, and for NaN although Spark sorts it highest."""
    return F.coalesce(F.nanvl(score, F.lit(-math.inf)) >= threshold, F.lit(False))
