"""Audits of the outlier rule's failure modes: cold-start alerts and NaN-poisoned series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.functions.numbers import is_finite
from gaugewatch.operators.joins import broadcast_if_small, lookup_join
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_with_device
from gaugewatch.operators.scoring import (
    SCORE_COLUMNS,
    TRUE_START_RULE,
    Rule,
    score_series,
)
from gaugewatch.operators.series import Series


def cold_start_impact(
    readings: DataFrame, min_history: int = TRUE_START_RULE.min_history
) -> DataFrame:
    """Count the alerts per channel that disabling ``zero_start`` would keep, drop and add.

    ``early_alerts`` separately counts the kept and added alerts that requiring ``min_history`` would suppress.
    """
    series = Series.of(filter_with_device(readings), SERIES_KEYS, ARRIVAL_ORDER)
    baseline = score_series(series, "reading_value").with_columns(
        alerted=F.col("is_outlier")
    )
    rescored = score_series(
        baseline.drop(*SCORE_COLUMNS), "reading_value", Rule(zero_start=False)
    ).rows
    was_outlier = F.col("alerted")
    is_outlier = F.col("is_outlier")
    return rescored.groupBy("channel").agg(
        F.count("*").alias("readings"),
        F.count_if(was_outlier & is_outlier).alias("kept_alerts"),
        F.count_if(was_outlier & ~is_outlier).alias("dropped_alerts"),
        F.count_if(~was_outlier & is_outlier).alias("added_alerts"),
        F.count_if(is_outlier & (F.col("n_prior") < min_history)).alias("early_alerts"),
    )


def find_nan_poisoned_series(readings: DataFrame) -> DataFrame:
    """Find series whose history contains a non-finite value, after which every score is NaN and nothing is flagged.

    A series' first value is ignored, because it is recorded in the history as 0.
    """
    df = filter_with_device(readings)
    arrival_no = F.col("arrival_no")
    first_arrivals = df.groupBy(*SERIES_KEYS).agg(F.min(arrival_no).alias("first"))
    non_finite = lookup_join(
        df.where(~is_finite("reading_value")), first_arrivals, SERIES_KEYS
    ).where(arrival_no > F.col("first"))
    first_non_finite = non_finite.groupBy(*SERIES_KEYS).agg(
        F.min(arrival_no).alias("spoilt_by"),
        F.min_by("arrived_at", arrival_no).alias("blind_since"),
    )
    affected = lookup_join(
        df, broadcast_if_small(first_non_finite), SERIES_KEYS, "inner"
    ).groupBy(*first_non_finite.columns)
    return affected.agg(
        F.count_if(arrival_no > F.col("spoilt_by")).alias("unjudged_readings")
    )
