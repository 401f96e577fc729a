"""Unsupervised anomaly scoring for readings.

The model is the fleet-wide distribution of a few scale-invariant features. A reading's score is the sum of the
negative log empirical tail probabilities of its features (Li et al., 2022). Training takes a single aggregation into
a fixed number of histogram bins.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import clamp
from gaugewatch.learning.context import count_repeats, log_robust_score, with_neighbours
from gaugewatch.operators.readings import SERIES_KEYS, filter_usable

_BINS = 512
_BINS_PER_UNIT = 32
_FEATURES = ("apart_from_all", "apart_from_both_sides", "frozen")


def compute_binned_features(readings: DataFrame) -> DataFrame:
    """Compute each feature's bin index for the finite readings; a higher bin is more extreme."""
    around = F.col("around")
    earlier = F.col("earlier")
    later = F.col("later")
    neighbours_df = with_neighbours(
        filter_usable(readings).select("arrival_no", *SERIES_KEYS, "reading_value")
    )
    windows = {"around": F.concat(earlier, later), "earlier": earlier, "later": later}
    neighbours_df = neighbours_df.withColumns(
        {name: F.sort_array(values) for name, values in windows.items()}
    )
    features = (
        log_robust_score(around),
        F.least(log_robust_score(earlier), log_robust_score(later)),
        F.log1p(count_repeats(around)),
    )
    bins = [
        clamp(F.zeroifnull(feature) * _BINS_PER_UNIT, 0, _BINS - 1)
        .cast("int")
        .alias(name)
        for name, feature in zip(_FEATURES, features, strict=True)
    ]
    return neighbours_df.select("arrival_no", *SERIES_KEYS, *bins)


@dataclass(frozen=True)
class AnomalyModel:
    """Stores the negative log tail probability per feature and bin. The tail covers that bin and all higher ones."""

    rarity: dict[str, list[float]]

    @classmethod
    def train(cls, binned: DataFrame) -> "AnomalyModel":
        """Fit the model on the output of ``compute_binned_features``."""
        counts = {name: np.zeros(_BINS) for name in _FEATURES}
        histogram = (
            binned.unpivot([], list(_FEATURES), "name", "bin")
            .groupBy("name", "bin")
            .count()
        )
        for name, bin_index, count in histogram.collect():
            counts[name][bin_index] = count
        tail_counts = {
            name: np.cumsum(count[::-1])[::-1] + 1 for name, count in counts.items()
        }
        return cls(
            {
                name: np.log(tail[0] / tail).tolist()
                for name, tail in tail_counts.items()
            }
        )

    def score(self, binned: DataFrame) -> DataFrame:
        """Replace the bin columns with ``anomaly_score``."""
        lookups = {
            name: F.from_json(F.lit(json.dumps(table)), "array<double>")
            for name, table in self.rarity.items()
        }
        score = sum(F.get(table, name) for name, table in lookups.items())
        return binned.withColumn("anomaly_score", score).drop(*lookups)
