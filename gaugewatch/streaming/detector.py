"""The streaming outlier detector, plus source and sink helpers for jobs with a custom stage or writer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators import messages
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.messages import LOG_ORDER, MESSAGE_SERIES_KEYS, OUTLIER_TOPIC
from gaugewatch.operators.readings import ARRIVAL_ORDER, POWER_USE, SERIES_KEYS
from gaugewatch.operators.scoring import (
    DEFAULT_RULE,
    Rule,
    final_moments,
    final_state,
    score,
)
from gaugewatch.sources.folders import materialize
from gaugewatch.sources.logs import KAFKA_SCHEME, MessageSource, open_log
from gaugewatch.sources.tables import KeyedTable
from gaugewatch.streaming.memory import resolve_state_groups, read_state
from gaugewatch.streaming.runner import LIVE, BatchWriter, Pacing, Sink, Stage, start
from gaugewatch.streaming.scoring import score_stream

DEFAULT_TOPICS = (POWER_USE,)
STATE_SCHEMA = "topic string, device_key string, n bigint, mean double, m2 double"


def start_detector(
    spark: SparkSession,
    source: str | MessageSource,
    sink: str,
    checkpoint: str,
    *,
    topics: Sequence[str] = DEFAULT_TOPICS,
    outlier_topic: str = OUTLIER_TOPIC,
    rule: Rule = DEFAULT_RULE,
    pacing: Pacing = LIVE,
    initial_state: str | None = None,
    client: Mapping[str, str] | None = None,
    groups: int | None = None,
) -> StreamingQuery:
    """Score the readings on ``topics`` per device and publish the outliers, resuming from the checkpoint.

    ``source``, ``sink`` and ``client`` are passed to ``open_log``. Malformed messages go to the sink's quarantine
    topic, and null payloads are skipped. ``initial_state`` and ``groups`` apply only when the checkpoint
    is new; see ``scoring_stage``.
    """
    if source == sink and not sink.startswith(KAFKA_SCHEME):
        raise ValueError(
            "a folder log cannot be both the source and the sink of a stream"
        )
    stream, replay = open_log(spark, source, client=client).subscribe(
        topics, checkpoint, pacing.max_messages
    )
    validated = messages.drop_redundant_payloads(
        messages.validate_messages(stream.drop("logged_at", "headers"))
    )
    groups = resolve_state_groups(spark, checkpoint, groups)
    scored = validated.transform(
        scoring_stage(rule, initial_state, only_outliers=True, groups=groups)
    )
    output = messages.result_messages(scored, outlier_topic)
    return start(
        output, open_log(spark, sink, client=client).sink, checkpoint, pacing, replay
    )


def start_job(
    source: MessageSource,
    stage: Stage,
    sink: Sink,
    checkpoint: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    pacing: Pacing = LIVE,
) -> StreamingQuery:
    """Decode the readings on ``topics``, apply ``stage``, and write the result to ``sink``."""
    stream, replay = source.subscribe(topics, checkpoint, pacing.max_messages)
    return start(
        messages.decode(stream).transform(stage), sink, checkpoint, pacing, replay
    )


def scoring_stage(
    rule: Rule = DEFAULT_RULE,
    initial_state: str | None = None,
    only_outliers: bool = False,
    groups: int | None = None,
) -> Stage:
    """Return a stage that scores decoded messages per topic and device. Rows with a ``reason`` pass through unscored.

    ``initial_state`` is a Parquet folder with the columns of ``STATE_SCHEMA``, loaded once with the first batch.
    ``groups`` improves throughput when batches are full, as in a backlog; see ``with_keyed_state``.
    """

    def score_messages(readings: DataFrame) -> DataFrame:
        initial_df = initial_state and readings.sparkSession.read.schema(
            STATE_SCHEMA
        ).parquet(initial_state)
        bypass = F.isnotnull("reason") if "reason" in readings.columns else None
        series_args = (
            readings.drop("headers"),
            MESSAGE_SERIES_KEYS,
            LOG_ORDER,
            "reading_value",
        )
        scored = score_stream(
            *series_args,
            rule,
            initial=initial_df,
            only_outliers=only_outliers,
            bypass=bypass,
            groups=groups,
        )
        return scored.drop("memory")

    return score_messages


def detector_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the statistics from a detector's checkpoint. Saved as Parquet, they can seed another detector's state."""
    return read_state(spark, checkpoint, STATE_SCHEMA)


def archive_state(readings: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Compute the state a detector would hold after processing archived readings, with the ``STATE_SCHEMA`` columns."""
    state = final_moments(readings, SERIES_KEYS, ARRIVAL_ORDER, "reading_value", rule)
    return state.withColumnsRenamed({"channel": "topic", "producer_id": "device_key"})


class DetectorStateTable:
    """Table-backed detector state, for batches in which a single series is too large for one task."""

    def __init__(self, spark: SparkSession, path: str, rule: Rule = DEFAULT_RULE):
        self.table = KeyedTable(spark, path, STATE_SCHEMA, MESSAGE_SERIES_KEYS)
        self.rule = rule

    def scoring(self, write_batch: BatchWriter) -> BatchWriter:
        """Return a batch writer that scores decoded messages, passes them to ``write_batch``, then upserts the state."""

        def score_batch(readings: DataFrame, batch_no: int) -> None:
            if not self.table.has_commit(batch_no):
                series_args = (
                    readings.drop("headers"),
                    MESSAGE_SERIES_KEYS,
                    LOG_ORDER,
                    "reading_value",
                )
                scored = materialize(
                    score(*series_args, self.rule, initial=self.table.read())
                )
                write_batch(scored, batch_no)
                self.table.upsert(final_state(scored, MESSAGE_SERIES_KEYS), batch_no)

        return score_batch


class LatestOutliersWriter:
    """A batch writer that maintains each device's outlier count and latest outlier."""

    SCHEMA = "device_key string, outliers bigint, last_reading_id string, last_reading_value double, last_score double"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, keys=["device_key"])

    def __call__(self, outliers: DataFrame, batch_no: int) -> None:
        latest_columns = [
            F.col(name).alias(f"last_{name}")
            for name in ("reading_id", "reading_value", "score")
        ]
        updates = outliers.groupBy("device_key").agg(
            F.count("*").alias("new_outliers"),
            F.max_by(F.struct(*latest_columns), F.struct(*LOG_ORDER)).alias("last"),
        )
        joined = lookup_join(
            updates, self.table.read().select("device_key", "outliers"), ["device_key"]
        )
        total = F.col("new_outliers") + F.zeroifnull("outliers")
        self.table.upsert(
            joined.select("device_key", total.alias("outliers"), "last.*"),
            commit_no=batch_no,
        )
