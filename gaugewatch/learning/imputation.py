"""Impute one channel of a wide table from the other channels and the time of day."""

import itertools
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import clamp, finite_or_null
from gaugewatch.functions.times import DAY, to_micros, period_offset

# Clip values to these quantiles of the training rows so that outliers do not distort the fit or the estimates.
_CLIP_QUANTILES = [0.001, 0.999]
_DAILY_HARMONICS = (1, 2, 3)


def impute_channel(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    time_col: str,
    held_out: Column,
) -> DataFrame:
    """Add a finite ``estimate`` of ``target`` to every row, training on rows that have a target and are not held out.

    Channel values must be finite or null. The model is a linear regression with missing-indicator interaction terms,
    so the remaining channels compensate for a missing one. If there are no training rows, every estimate is 0.
    """
    is_train = F.isnotnull(target) & ~held_out
    channels = [target, *predictors]
    clip_bounds = (
        df.where(is_train)
        .agg(*(F.percentile_approx(name, _CLIP_QUANTILES) for name in channels))
        .first()
    )
    if clip_bounds[0] is None:
        return df.withColumn("estimate", F.lit(0.0))

    def clip_and_fill(name: str, bounds: list[float] | None) -> Column:
        low, high = bounds or (0.0, 0.0)
        return F.when(F.isnull(name), 0.0).otherwise(clamp(F.col(name), low, high))

    label, *values = itertools.starmap(
        clip_and_fill, zip(channels, clip_bounds, strict=True)
    )
    is_missing = [F.isnull(name).cast("double") for name in predictors]
    interactions = [
        is_missing[i] * values[j]
        for i, j in itertools.permutations(range(len(predictors)), 2)
    ]
    angle = period_offset(time_col, DAY) * (math.tau / to_micros(DAY))
    fourier_terms = [
        F.zeroifnull(func(angle * harmonic))
        for harmonic in _DAILY_HARMONICS
        for func in (F.sin, F.cos)
    ]
    features = array_to_vector(
        F.array(*values, *is_missing, *interactions, *fourier_terms)
    )

    prepared = df.withColumns({"label": label, "features": features})
    model = LinearRegression(
        predictionCol="estimate", regParam=1e-3, solver="normal"
    ).fit(prepared.where(is_train))
    predictions = model.transform(prepared).drop("label", "features")
    return predictions.withColumn(
        "estimate", F.zeroifnull(finite_or_null(F.col("estimate")))
    )


def evaluate_imputation(
    predictions: DataFrame, target: str, held_out: Column
) -> dict[str, float | None]:
    """Return the held-out mean absolute error of the estimates and of a baseline that predicts the training mean."""
    training_mean = predictions.where(~held_out).agg(F.avg(target)).first()[0]
    metrics = predictions.where(held_out).agg(
        F.count(target).alias("rows"),
        F.avg(F.abs(F.col(target) - F.col("estimate"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col(target) - training_mean)).alias(
            "mean_absolute_error_of_mean"
        ),
    )
    return metrics.first().asDict()
