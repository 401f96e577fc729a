"""A streaming detector whose statistics can be rebuilt after a NaN or infinite value corrupts them.

A repair does not modify the checkpoint. It writes corrected statistics to a table, and each series applies them on its
next message. The cumulative count of removed values only increases, so it acts as a version number that shows whether
a repair has been applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.functions import moments
from gaugewatch.functions.numbers import finite_or_null, is_finite
from gaugewatch.operators.joins import broadcast_if_small, lookup_join
from gaugewatch.operators.messages import LOG_ORDER, MESSAGE_SERIES_KEYS
from gaugewatch.operators.scoring import DEFAULT_RULE, Rule
from gaugewatch.sources.folders import materialize_to_parquet
from gaugewatch.sources.logs import POSITION_COLUMNS, MessageSource
from gaugewatch.sources.tables import KeyedTable, Table
from gaugewatch.streaming.detector import STATE_SCHEMA, archive_state, start_job
from gaugewatch.streaming.memory import (
    resolve_state_groups,
    read_state,
    with_keyed_state,
)
from gaugewatch.streaming.recurrences import StateFields, RunningMoments
from gaugewatch.streaming.runner import LIVE, Pacing, table_sink
from gaugewatch.streaming.scoring import with_scores

_REPAIRS_SCHEMA = f"{STATE_SCHEMA}, removed bigint"
_SCORES_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, device_key string, repaired boolean, n_prior bigint, "
    "score double, is_outlier boolean, reading_value double"
)


class RepairableDetector:
    """Scores a message log with state bootstrapped from an archive, storing its checkpoint and tables in one folder.

    ``groups`` only takes effect when the folder is new; see ``with_keyed_state``.

    Attributes:
        scores: every well-formed message consumed so far, with its value, score and outlier flag.
        repairs: the rebuilt statistics and cumulative ``removed`` count for each repaired series.
    """

    def __init__(
        self,
        source: MessageSource,
        archive: DataFrame,
        folder: str,
        topics: Sequence[str] | None = None,
        rule: Rule = DEFAULT_RULE,
        groups: int | None = None,
    ):
        self.source = source
        self.archive = archive
        self.topics = topics
        self.rule = rule
        self.groups = groups
        self.checkpoint = f"{folder}/checkpoint"
        self.initial = Table(source.spark, f"{folder}/initial", _REPAIRS_SCHEMA)
        self.scores = Table(source.spark, f"{folder}/scores", _SCORES_SCHEMA)
        self.repairs = KeyedTable(
            source.spark, f"{folder}/repairs", _REPAIRS_SCHEMA, MESSAGE_SERIES_KEYS
        )

    def start(self, pacing: Pacing = LIVE) -> StreamingQuery:
        """Start from the archive's statistics, or resume from the checkpoint and apply any pending repairs."""
        self.initial.append(
            archive_state(self.archive, self.rule).withColumn(
                "removed", F.lit(0).cast("bigint")
            ),
            0,
        )
        repairs_df = self.repairs.read().select(
            *MESSAGE_SERIES_KEYS, F.struct("n", "mean", "m2", "removed").alias("repair")
        )
        groups = resolve_state_groups(self.source.spark, self.checkpoint, self.groups)

        def score_readings(readings: DataFrame) -> DataFrame:
            df = readings.select(*POSITION_COLUMNS, "device_key", "reading_value").join(
                repairs_df, list(MESSAGE_SERIES_KEYS), "left"
            )
            recurrence = _RepairableMoments("reading_value", self.rule.zero_start)
            df = with_keyed_state(
                df,
                MESSAGE_SERIES_KEYS,
                LOG_ORDER,
                [recurrence],
                initial=self.initial.read(),
                groups=groups,
            )
            repair, state = F.col("repair"), F.col("memory")
            effective_state = F.when(
                repair["removed"] > state["removed"], repair
            ).otherwise(state)
            df = df.withColumns(
                {"memory": effective_state, "repaired": repair.isNotNull()}
            )
            return with_scores(df, "reading_value", self.rule)

        return start_job(
            self.source,
            score_readings,
            table_sink(self.scores),
            self.checkpoint,
            self.topics,
            pacing,
        )

    def repair(self) -> int:
        """Rebuild the statistics of corrupted series from their finite values and return the number repaired.

        The detector must be stopped first.
        """
        corrupted_df = broadcast_if_small(self._spoilt())
        if corrupted_df.isEmpty():
            return 0
        history_df = materialize_to_parquet(
            lookup_join(self._history(), corrupted_df, MESSAGE_SERIES_KEYS, "inner")
        )
        value = F.col("reading_value")
        if self.rule.zero_start:
            first_positions_df = history_df.groupBy(*MESSAGE_SERIES_KEYS).agg(
                F.min("place").alias("first")
            )
            history_df = lookup_join(
                history_df, first_positions_df, MESSAGE_SERIES_KEYS
            )
            value = F.when(F.col("place") == F.col("first"), 0.0).otherwise(value)
        rebuilt_df = history_df.groupBy(*MESSAGE_SERIES_KEYS, "removed_before").agg(
            moments.aggregate_moments(finite_or_null(value)).alias("state"),
            F.count_if(~is_finite(value)).alias("removed"),
        )
        changed_df = materialize_to_parquet(
            rebuilt_df.where(F.col("removed") > F.col("removed_before")).select(
                "*", "state.*"
            )
        )
        self.repairs.upsert(changed_df)
        return changed_df.count()

    def _spoilt(self) -> DataFrame:
        """Return the series that have non-finite statistics and no pending repair."""
        has_run = self.scores.last_commit() is not None
        state_df = (
            read_state(self.source.spark, self.checkpoint, _REPAIRS_SCHEMA)
            if has_run
            else self.initial.read()
        )
        state_df = state_df.where(~is_finite("mean")).select(
            *MESSAGE_SERIES_KEYS, F.col("removed").alias("removed_before")
        )
        joined_df = lookup_join(state_df, self.repairs.read(), MESSAGE_SERIES_KEYS)
        return joined_df.where(
            F.zeroifnull("removed") == F.col("removed_before")
        ).select(*state_df.columns)

    def _history(self) -> DataFrame:
        archived_df = self.archive.select(
            "channel", "producer_id", "reading_value", F.lit(0), "arrival_no"
        )
        consumed_df = self.scores.read().select(
            *MESSAGE_SERIES_KEYS, "reading_value", F.lit(1).alias("era"), "n_prior"
        )
        return (
            consumed_df.union(archived_df)
            .withColumn("place", F.struct("era", "n_prior"))
            .drop("era", "n_prior")
        )


class _RepairableMoments(RunningMoments):
    def blank(self) -> StateFields:
        return super().blank() | {"removed": 0}

    def advance(self, state: StateFields, row: dict) -> StateFields:
        if row["repair"] and row["repair"]["removed"] > state["removed"]:
            state = row["repair"] | {
                name: float(row["repair"][name]) for name in ("mean", "m2")
            }
        return state | super().advance(state, row)
