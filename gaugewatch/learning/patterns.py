"""Find recurring fault patterns by clustering the windows of readings around outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import clamp, is_finite
from gaugewatch.learning.clusters import assign_clusters
from gaugewatch.learning.context import quantile, sorted_finite
from gaugewatch.operators.folds import Nearest
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_with_device
from gaugewatch.operators.scoring import finite_outliers, score_series
from gaugewatch.operators.series import Series

# Sentinel values that sensors send when they have no measurement.
NO_SIGNAL_VALUES = (0.0, -999.0)

# Clip normalised values so that a much larger fault nearby cannot dominate the shape.
_SHAPE_LIMIT = 1.25
# Places a dropout as far from a dip in feature space as a dip is from a peak.
_NO_SIGNAL_WEIGHT = 2.0


def extract_outlier_windows(readings: DataFrame, reach: int = 5) -> DataFrame:
    """Return each finite outlier with the ``values`` within ``reach`` readings of it and their normalised ``shape``.

    Only the first outlier of a consecutive run is kept. Values are centred on the median before the outlier and scaled
    by the outlier's distance from it, so shapes are comparable across devices and channels. Missing or non-finite
    neighbours are treated as that median.
    """
    value = F.col("reading_value")
    series = score_series(
        Series.of(filter_with_device(readings), SERIES_KEYS, ARRIVAL_ORDER),
        "reading_value",
    )
    series = series.before(continues=Nearest("is_outlier"))
    context = series.neighbours(value, reach, "earlier", "later").rows
    outliers = finite_outliers(context).where(~F.col("continues"))
    outliers = outliers.withColumn("level", quantile(sorted_finite("earlier"), 0.5))

    def normalise(neighbour: Column) -> Column:
        scaled = F.try_divide(neighbour - F.col("level"), F.abs(value - F.col("level")))
        return F.when(
            is_finite(scaled), clamp(scaled, -_SHAPE_LIMIT, _SHAPE_LIMIT)
        ).otherwise(0.0)

    before = [F.get("earlier", index) for index in reversed(range(reach))]
    after = [F.get("later", index) for index in range(reach)]
    return outliers.select(
        "arrival_no",
        *SERIES_KEYS,
        F.concat(F.reverse("earlier"), F.array(value), "later").alias("values"),
        F.transform(F.array(*before, value, *after), normalise).alias("shape"),
        value.isin(*NO_SIGNAL_VALUES).cast("double").alias("no_signal"),
    )


def cluster_fault_patterns(
    readings: DataFrame, max_patterns: int = 6, reach: int = 5
) -> DataFrame:
    """Return one row per fault pattern, most frequent first, with a suggested name and its most representative window.

    Windows are clustered on four features: the outlier's direction, the next reading's height, the median height
    afterwards, and whether the outlier is a no-signal value. Clustering full shapes would be sensitive to the position
    of unrelated spikes. Clusters with the same suggested name are merged, so there are at most ``max_patterns`` rows.
    """
    shape = F.col("shape")
    median_after = quantile(F.sort_array(F.slice(shape, reach + 2, reach)), 0.5)
    features = [
        shape[reach],
        shape[reach + 1],
        median_after,
        _NO_SIGNAL_WEIGHT * F.col("no_signal"),
    ]
    windows = extract_outlier_windows(readings, reach).withColumn(
        "traits", F.array(*features)
    )
    example = F.struct(
        *(
            F.col(name).alias(f"example_{name}")
            for name in ("arrival_no", *SERIES_KEYS, "values")
        )
    )
    summary = (
        assign_clusters(windows, "traits", len(features), max_patterns)
        .groupBy(_suggest_pattern_name(F.col("centre")).alias("suggested_name"))
        .agg(
            F.min("cluster_no").alias("pattern_no"),
            F.count("*").alias("stretches"),
            F.count_distinct("producer_id").alias("devices"),
            F.array(*(F.avg(shape[index]) for index in range(2 * reach + 1))).alias(
                "mean_shape"
            ),
            F.min_by(example, F.struct("distance", "arrival_no")).alias("example"),
        )
    )
    return summary.select("*", "example.*").drop("example").orderBy(F.desc("stretches"))


def _suggest_pattern_name(features: Column) -> Column:
    peak, next_height, median_after, no_signal = (features[index] for index in range(4))
    is_burst, is_step = (
        F.try_divide(height, peak) > 0.5 for height in (next_height, median_after)
    )
    kind = F.when(is_step, "step").when(is_burst, "burst").otherwise("spike")
    name = F.concat_ws("_", kind, F.when(peak > 0, "up").otherwise("down"))
    return F.when(no_signal > _NO_SIGNAL_WEIGHT / 2, "dropout").otherwise(name)
