"""Consumer lag monitoring for the streaming detector."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators import messages
from gaugewatch.sources.logs import MessageSource
from gaugewatch.sources.tables import Table
from gaugewatch.streaming.detector import DEFAULT_TOPICS
from gaugewatch.streaming.runner import (
    LIVE,
    BatchWriter,
    Pacing,
    Stage,
    batch_sink,
    start,
)

_PARTITION_KEYS = ["topic", "partition_no"]
_CARRY_FORWARD_COLUMNS = [
    "read_offset",
    "end_offset",
    "unread_messages",
    "read_up_to",
    "end_logged_at",
]
_PROGRESS_SCHEMA = (
    "batch_no bigint, topic string, partition_no bigint, messages bigint, batch_seconds double, read_offset bigint, "
    "end_offset bigint, unread_messages bigint, read_up_to timestamp, end_logged_at timestamp, alerts bigint, "
    "mean_alert_delay_s double, max_alert_delay_s double"
)


class LagMonitor:
    """Runs a detector and records each partition's end offset and consumed offset after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        source: MessageSource,
        path: str,
        topics: Sequence[str] = DEFAULT_TOPICS,
    ):
        self.source = source
        self.topics = topics
        self.progress = Table(spark, path, _PROGRESS_SCHEMA)

    def start(
        self,
        scoring: Stage,
        publish: BatchWriter,
        checkpoint: str,
        pacing: Pacing = LIVE,
    ) -> StreamingQuery:
        """Start the detector with a ``scoring_stage``; ``publish`` receives each batch's outlier messages."""
        last_finished_at, cursor = time.time(), None

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            nonlocal last_finished_at, cursor
            publish(messages.outlier_messages(batch_df), batch_no)
            now = time.time()
            log_tail_df, cursor = self.source.tail(self.topics, cursor) or (
                batch_df.limit(0),
                cursor,
            )
            timing = {
                "batch_no": F.lit(batch_no).cast("bigint"),
                "batch_seconds": F.lit(now - last_finished_at),
            }
            self.progress.append(
                self._advanced(batch_df, log_tail_df, now).withColumns(timing), batch_no
            )
            last_finished_at = now

        stream, replay = self.source.subscribe(
            self.topics, checkpoint, pacing.max_messages
        )
        scored_df = scoring(
            messages.drop_redundant_payloads(messages.validate_messages(stream))
        )
        return start(scored_df, batch_sink(process_batch), checkpoint, pacing, replay)

    def report(self) -> DataFrame:
        """Return throughput, consumer lag and alert latency for each batch and partition.

        Alert latency is measured from when a message is logged to when its alert is published, so it includes time
        spent in the backlog. ``batch_seconds`` is the portion spent on the batch itself.
        """
        lag_seconds = F.col("end_logged_at").cast("double") - F.col("read_up_to").cast(
            "double"
        )
        metrics = {
            "messages_per_second": F.col("messages") / F.col("batch_seconds"),
            "seconds_behind": lag_seconds,
        }
        return (
            self.progress.read()
            .withColumns(metrics)
            .drop("read_up_to", "end_logged_at")
        )

    def _advanced(
        self, batch_df: DataFrame, log_tail_df: DataFrame, published_at: float
    ) -> DataFrame:
        """Return each partition's latest progress record, updated with newly logged and newly consumed messages."""
        last_commit = self.progress.last_commit()
        previous_df = (
            self.progress.read()
            if last_commit is None
            else self.progress.tail(last_commit - 1)[0]
        )
        previous_df = previous_df.select(*_PARTITION_KEYS, *_CARRY_FORWARD_COLUMNS)
        new_messages_df = log_tail_df.join(previous_df, _PARTITION_KEYS, "left")
        new_messages_df = new_messages_df.where(
            F.isnull("end_offset") | (F.col("msg_offset") > F.col("end_offset"))
        )
        arrived_df = new_messages_df.groupBy(*_PARTITION_KEYS).agg(
            F.count("*").alias("arrived"),
            F.max("msg_offset").alias("arrived_offset"),
            F.min("logged_at").alias("arrived_from"),
            F.max("logged_at").alias("arrived_until"),
        )
        alert_delay = F.when(
            F.col("is_outlier"), published_at - F.col("logged_at").cast("double")
        )
        consumed_df = batch_df.groupBy(*_PARTITION_KEYS).agg(
            F.count("*").alias("messages"),
            F.max("msg_offset").alias("taken_offset"),
            F.max("logged_at").alias("taken_until"),
            F.count(alert_delay).alias("alerts"),
            F.avg(alert_delay).alias("mean_alert_delay_s"),
            F.max(alert_delay).alias("max_alert_delay_s"),
        )
        joined_df = previous_df.join(arrived_df, _PARTITION_KEYS, "full").join(
            consumed_df, _PARTITION_KEYS, "full"
        )
        return joined_df.fillna(
            0, ["unread_messages", "arrived", "messages", "alerts"]
        ).withColumns(
            {
                "read_offset": F.greatest("read_offset", "taken_offset"),
                "end_offset": F.greatest("end_offset", "arrived_offset"),
                "unread_messages": F.col("unread_messages")
                + F.col("arrived")
                - F.col("messages"),
                "read_up_to": F.coalesce(
                    F.greatest("read_up_to", "taken_until"), "arrived_from"
                ),
                "end_logged_at": F.greatest("end_logged_at", "arrived_until"),
            }
        )
