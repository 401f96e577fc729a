"""Jobs that apply the detector to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.batch_detector import IncrementalDetector
from gaugewatch.functions import moments
from gaugewatch.functions.times import utc_date
from gaugewatch.operators import gated, rule_audit, scoring
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_usable
from gaugewatch.sources.catalog import load
from gaugewatch.sources.folders import Folder

_SCORE_COLUMNS = ("n_prior", "score", "is_outlier")


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived reading and flag outliers with the default rule, including its cold-start behaviour."""
    prior_moments = F.col("moments_before")
    return scoring.score_archive(load(spark, data_dir, "sensor_readings")).select(
        "arrival_no",
        *SERIES_KEYS,
        "reading_value",
        "n_prior",
        F.when(moments.is_valid(prior_moments), prior_moments["mean"]).alias(
            "mean_prior"
        ),
        F.when(moments.is_valid(prior_moments), moments.stddev(prior_moments)).alias(
            "stddev_prior"
        ),
        "score",
        "is_outlier",
    )


def running_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's running count, mean and sum of squared deviations after each reading."""
    scored = scoring.score_archive(load(spark, data_dir, "sensor_readings"))
    return scored.select(
        "arrival_no", *SERIES_KEYS, *moments.to_output_columns(F.col("moments_after"))
    )


def score_true_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score finite readings without a cold start: include initial values and require ten prior readings to flag."""
    scored = scoring.score_archive(
        filter_usable(load(spark, data_dir, "sensor_readings")), scoring.TRUE_START_RULE
    )
    return scored.select("arrival_no", *SERIES_KEYS, *_SCORE_COLUMNS)


def score_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score finite readings against a baseline that excludes outliers, so one spike cannot mask the next."""
    readings = filter_usable(load(spark, data_dir, "sensor_readings"))
    scored = gated.score_without_outliers(
        readings, SERIES_KEYS, ARRIVAL_ORDER, "reading_value"
    )
    return scored.select("arrival_no", *SERIES_KEYS, *_SCORE_COLUMNS)


def rescore_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier flags changed by late-arriving data, by scoring in both event-time and arrival order."""
    return scoring.find_changed_outlier_flags(load(spark, data_dir, "sensor_readings"))


def cold_start_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts caused and suppressed by the cold start per channel, to decide whether to change the rule."""
    return rule_audit.cold_start_impact(load(spark, data_dir, "sensor_readings"))


def blind_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List series whose statistics a non-finite value permanently corrupted, with the readings unscored since then."""
    return rule_audit.find_nan_poisoned_series(load(spark, data_dir, "sensor_readings"))


def event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the detector to each user's events and return outlier records with the original event nested in each."""
    # Duplicate events score the same in any order; a tiebreaker lets large runs of them be split across partitions.
    events = load(spark, data_dir, "events").withColumn(
        "copy", F.col("_metadata.row_index")
    )
    scored = scoring.score(
        events, ["user_id"], ["ts", "event_id", "value", "copy"], "value"
    )
    return scoring.outlier_records(
        scored, "event_id", original=["user_id", "ts", "value"]
    )


def score_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's price against that customer's earlier orders."""
    scored = scoring.score(
        load(spark, data_dir, "orders"),
        keys=["o_custkey"],
        order=["o_orderdate", "o_orderkey"],
        value="o_totalprice",
        rule=scoring.Rule(threshold=4.0),
    )
    return scored.select("o_orderkey", "o_custkey", "o_totalprice", *_SCORE_COLUMNS)


def daily_state_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the detector incrementally, one batch per arrival date, and return the final state table."""
    readings = load(spark, data_dir, "sensor_readings")
    detector = IncrementalDetector(
        spark, folder or Folder.for_results(spark, "daily").path
    )
    for (day,) in sorted(readings.select(utc_date("arrived_at")).distinct().collect()):
        detector.run_day(readings, day)
    statistics = moments.to_output_columns(F.struct("n", "mean", "m2"))
    return detector.state.read().select(
        *SERIES_KEYS, *statistics, "last_date", "outliers"
    )
