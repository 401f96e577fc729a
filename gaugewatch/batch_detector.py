"""Batch outlier detection, either over a full message log or incrementally from stored statistics."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions.times import DAY, utc_date
from gaugewatch.operators import messages
from gaugewatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS
from gaugewatch.operators.scoring import DEFAULT_RULE, Rule, final_state, score
from gaugewatch.sources.folders import materialize, materialize_to_parquet
from gaugewatch.sources.tables import KeyedTable, Table


def replay_log(log: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Return the outlier and quarantine messages that the streaming detector would write for this log."""
    validated = materialize_to_parquet(
        messages.drop_redundant_payloads(
            messages.validate_messages(log.drop("logged_at", "headers"))
        )
    )
    scored = score(
        messages.valid_readings(validated),
        messages.MESSAGE_SERIES_KEYS,
        messages.LOG_ORDER,
        "reading_value",
        rule,
    )
    return messages.outlier_messages(scored).unionByName(
        messages.dead_letters(validated)
    )


class IncrementalDetector:
    """Scores readings in numbered runs, each resuming from the statistics stored by earlier runs.

    ``run`` also works as a ``foreachBatch`` callback. Batches may be any size, since long series are split into chunks.

    Attributes:
        state: per-series ``n``, ``mean`` and ``m2``, the ``last_date`` with a reading, and the total ``outliers``.
        outliers: the flagged readings from all runs.
    """

    STATE_SCHEMA = "producer_id string, channel string, n bigint, mean double, m2 double, last_date date, outliers bigint"
    OUTLIER_SCHEMA = "arrival_no bigint, producer_id string, channel string, reading_id string, reading_value double, score double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: Sequence[str] = ARRIVAL_ORDER,
        rule: Rule = DEFAULT_RULE,
    ):
        self.state = KeyedTable(
            spark, f"{folder}/state", self.STATE_SCHEMA, SERIES_KEYS
        )
        self.outliers = Table(spark, f"{folder}/outliers", self.OUTLIER_SCHEMA)
        self.order = order
        self.rule = rule

    def run_day(self, archive: DataFrame, day: datetime.date) -> None:
        """Score the readings that arrived on one UTC date. The time filter is pushed down to the scan."""
        day_start = datetime.datetime.combine(day, datetime.time(), datetime.UTC)
        arrived_at = F.col("arrived_at")
        self.run(
            archive.where((arrived_at >= day_start) & (arrived_at < day_start + DAY)),
            day.toordinal(),
        )

    def run(self, readings: DataFrame, run_no: int) -> None:
        """Score the next batch of readings. Retrying a completed or partial run is idempotent."""
        if self.state.has_commit(run_no):
            return
        if run_no < (self.state.last_commit() or 0):
            raise ValueError(
                f"run {run_no} comes too late: the state already includes run {self.state.last_commit()}"
            )
        prior_state = self.state.read().drop("last_date")
        scored = score(
            readings,
            SERIES_KEYS,
            self.order,
            "reading_value",
            self.rule,
            initial=prior_state,
        )
        required_cols = (
            *self.outliers.schema.names,
            "arrived_at",
            "is_outlier",
            "n_prior",
            "moments_after",
            "outliers",
        )
        scored = materialize(scored.select(*required_cols))

        # Commit the state last, because that commit marks the run as complete.
        self.outliers.append(scored.where("is_outlier"), run_no)
        last_date = F.max(utc_date("arrived_at")).alias("last_date")
        total_outliers = (
            F.zeroifnull(F.max("outliers")) + F.count_if("is_outlier")
        ).alias("outliers")
        self.state.upsert(
            final_state(scored, SERIES_KEYS, last_date, total_outliers), run_no
        )
