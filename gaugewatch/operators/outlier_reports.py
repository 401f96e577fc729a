"""Reports on the scored readings produced by ``scoring.score_archive``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.functions.moments import meets_threshold
from gaugewatch.functions.numbers import floor_div, is_finite
from gaugewatch.functions.times import HOUR, MINUTE, elapsed_micros, to_micros, utc_date
from gaugewatch.operators.folds import Nearest, Sum
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.readings import (
    RECEIPT_ORDER,
    SERIES_KEYS,
    filter_usable,
    fault_labels,
)
from gaugewatch.operators.scoring import finite_outliers
from gaugewatch.operators.series import Series
from gaugewatch.sources.folders import materialize


def threshold_sweep(
    scored: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = (2, 3, 4, 5, 6, 8),
) -> DataFrame:
    """Compute the flagged count, precision and recall per channel and threshold, using reviews as ground truth."""
    score = F.round("score", 9)
    max_threshold_met = F.coalesce(
        *(
            F.when(meets_threshold(score, level), level)
            for level in sorted(thresholds, reverse=True)
        )
    )
    labelled = scored.join(fault_labels(reviews), "arrival_no", "left")
    counts = labelled.groupBy(
        "channel", "is_fault", max_threshold_met.alias("reached")
    ).count()

    def count_readings(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_flagged = F.coalesce(F.col("reached") >= F.col("threshold"), F.lit(False))
    is_fault = F.col("is_fault")
    true_positives = count_readings(is_flagged & is_fault)
    return (
        counts.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("channel", "threshold")
        .agg(
            count_readings(is_flagged).alias("flagged"),
            true_positives.alias("true_alerts"),
            count_readings(is_flagged & ~is_fault).alias("false_alerts"),
            count_readings(~is_flagged & is_fault).alias("missed_faults"),
            F.try_divide(
                true_positives, count_readings(is_flagged & is_fault.isNotNull())
            ).alias("alert_precision"),
            F.try_divide(true_positives, count_readings(is_fault)).alias(
                "fault_recall"
            ),
        )
    )


def outlier_rates(scored: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the outlier rate per site, channel and day.

    Includes counts of readings, outliers, outliers with an infinite score, and affected devices.
    """
    is_outlier = F.col("is_outlier")
    per_device = scored.groupBy(
        *SERIES_KEYS, utc_date("arrived_at").alias("report_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(is_outlier).alias("outliers"),
        F.count_if(is_outlier & ~is_finite("score")).alias("infinite_outliers"),
    )
    with_site = per_device.join(
        devices.select("producer_id", "site_id"), "producer_id", "left"
    )
    per_site = with_site.groupBy("site_id", "channel", "report_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("readings", "outliers", "infinite_outliers")
        ),
        F.count_if(F.col("outliers") > 0).alias("devices_affected"),
    )
    return per_site.withColumn("outlier_rate", F.col("outliers") / F.col("readings"))


def top_outliers(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices per channel and day by finite outlier score, each with its highest-scoring outlier.

    Scores are compared at six significant digits so that rounding error does not affect the ranking. Ties are broken
    by earliest arrival.
    """
    rounded_score = F.format_string("%.5e", "score").cast("double")
    entry = F.struct(
        (-rounded_score).alias("mildness"), "arrival_no", "reading_value", "score"
    )
    by_series_day = finite_outliers(scored).groupBy(
        *SERIES_KEYS, utc_date("arrived_at").alias("report_date")
    )
    top_per_device = by_series_day.agg(F.min(entry).alias("entry")).select(
        *SERIES_KEYS, "report_date", "entry.*"
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("channel", "report_date").orderBy("mildness", "arrival_no")
    )
    ranked = top_per_device.withColumn("place", rank).where(F.col("place") <= top_n)
    return ranked.select(
        "channel",
        "report_date",
        "place",
        "arrival_no",
        "producer_id",
        "reading_value",
        "score",
    )


def site_incidents(
    scored: DataFrame,
    devices: DataFrame,
    max_gap: timedelta = 5 * MINUTE,
    min_devices: int = 2,
) -> DataFrame:
    """Sessionize each site's finite outliers into incidents, keeping those with at least ``min_devices`` devices.

    A gap longer than ``max_gap`` between consecutive outliers starts a new incident.
    """
    sites = devices.where(F.isnotnull("site_id")).select("producer_id", "site_id")
    outliers = finite_outliers(scored).select("producer_id", *RECEIPT_ORDER, "score")
    with_site = materialize(lookup_join(outliers, sites, ["producer_id"], "inner"))
    is_new_incident = elapsed_micros("previous_at", "arrived_at") > to_micros(max_gap)
    sessionized = (
        Series.of(with_site, ["site_id"], RECEIPT_ORDER)
        .before(previous_at=Nearest("arrived_at"))
        .through(incident=Sum(is_new_incident.cast("int")))
    )
    incidents = sessionized.rows.groupBy("site_id", "incident").agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("ended_at"),
        F.count("*").alias("outliers"),
        F.count_distinct("producer_id").alias("devices"),
        F.max("score").alias("max_score"),
    )
    return incidents.where(F.col("devices") >= min_devices).drop("incident")


def outlier_context(
    scored: DataFrame, readings: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return each outlier with the count and mean of its series' finite values within ``window`` before and after it.

    Arrival time is bucketed into periods of length ``window``, so each side covers the end of one period and the start
    of the next. Four probe rows per outlier are sorted together with the values to read off those partial sums, which
    avoids a range join between outliers and values.
    """
    outliers = materialize(
        scored.where("is_outlier").select(
            *RECEIPT_ORDER, *SERIES_KEYS, "reading_value", "score"
        )
    )
    arrival_micros = F.unix_micros("arrived_at")
    window_micros = to_micros(window)

    def make_probe(
        side: str, time_micros: Column, tiebreaker: int, direction: str
    ) -> Column:
        """Build a probe that ``tiebreaker`` sorts before (-1) or after (1) values with the same timestamp."""
        return F.struct(
            F.lit(side).alias("side"),
            time_micros.alias("at"),
            F.lit(tiebreaker).alias("tie"),
            F.lit(direction).alias("looks"),
        )

    boundaries = F.array(
        make_probe("before", arrival_micros - window_micros, -1, "later"),
        make_probe("before", arrival_micros, -1, "earlier"),
        make_probe("after", arrival_micros, 1, "later"),
        make_probe("after", arrival_micros + window_micros, 1, "earlier"),
    )
    probes = outliers.select(*SERIES_KEYS, "arrival_no", F.inline(boundaries))
    values = filter_usable(readings).select(
        *SERIES_KEYS,
        "arrival_no",
        "reading_value",
        arrival_micros.alias("at"),
        F.lit(0).alias("tie"),
    )
    timeline = values.unionByName(probes, allowMissingColumns=True).withColumn(
        "period", floor_div(F.col("at"), window_micros)
    )

    value_count = Sum(F.isnotnull("reading_value").cast("int"))
    value_sum = Sum("reading_value")
    periods = Series.of(timeline, [*SERIES_KEYS, "period"], ["at", "tie", "arrival_no"])
    partial_sums = (
        periods.before(n_earlier=value_count, sum_earlier=value_sum)
        .after(n_later=value_count, sum_later=value_sum)
        .rows
    )

    def sum_probes(metric: str, side: str) -> Column:
        partial_sum = F.when(
            F.col("looks") == "later", F.col(f"{metric}_later")
        ).otherwise(F.col(f"{metric}_earlier"))
        return F.sum(F.when(F.col("side") == side, partial_sum))

    aggregates = [
        column
        for side in ("before", "after")
        for column in (
            sum_probes("n", side).alias(f"n_{side}"),
            F.try_divide(sum_probes("sum", side), sum_probes("n", side)).alias(
                f"mean_{side}"
            ),
        )
    ]
    context = (
        partial_sums.where(F.isnotnull("side")).groupBy("arrival_no").agg(*aggregates)
    )
    return outliers.drop("arrived_at").join(context, "arrival_no")
