"""Multivariate outlier scoring across channels."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.moments import DEFAULT_THRESHOLD, meets_threshold

# A correlation matrix with an eigenvalue this small is singular to within rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def mahalanobis_scores(
    df: DataFrame, channels: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, a row's Mahalanobis distance from the mean of all rows, and ``is_outlier``.

    Channel values must be finite. If the covariance matrix is singular, every score is null. The covariance is
    computed in a single aggregation, and its inverse is embedded in the query plan as a constant.
    """
    pairs = list(itertools.combinations_with_replacement(range(len(channels)), 2))
    means, covariances, has_variance = df.agg(
        F.array(*map(F.avg, channels)),
        F.array(*(F.covar_pop(channels[i], channels[j]) for i, j in pairs)),
        F.array(*(F.min(name) < F.max(name) for name in channels)),
    ).first()

    whitening = None
    if all(has_variance):
        covariance = np.empty((len(channels), len(channels)))
        for (i, j), value in zip(pairs, covariances, strict=True):
            covariance[i, j] = covariance[j, i] = value
        whitening = _whitening_matrix(covariance)

    score = F.lit(None).cast("double")
    if whitening is not None:
        centred = [
            F.col(name) - mean for name, mean in zip(channels, means, strict=True)
        ]
        whitened = [
            sum(column * weight for column, weight in zip(centred, axis, strict=True))
            for axis in whitening.tolist()
        ]
        score = F.sqrt(sum(component * component for component in whitened))
    return df.withColumn("score", score).withColumn(
        "is_outlier", meets_threshold(F.col("score"), threshold)
    )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix, or None if the covariance is non-finite or singular (a scale-invariant check)."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
