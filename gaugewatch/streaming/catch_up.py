"""Consume a retained backlog at a limited rate, recording the messages in each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.sources.logs import POSITION_COLUMNS, MessageSource
from gaugewatch.sources.tables import Table
from gaugewatch.streaming.runner import LIVE, Pacing, batch_sink, drain, start


class ConsumptionLedger:
    """Audit tables for the messages consumed from a log.

    Attributes:
        receipts: one row per message, with its size and the batch that consumed it.
        batches: the number of ``messages`` consumed by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        receipt_schema = "topic string, partition_no bigint, msg_offset bigint, payload_bytes bigint, batch_no bigint"
        self.receipts = Table(spark, f"{folder}/receipts", receipt_schema)
        self.batches = Table(
            spark, f"{folder}/batches", "batch_no bigint, messages bigint"
        )

    def catch_up(
        self, source: MessageSource, checkpoint: str, pacing: Pacing = LIVE
    ) -> None:
        """Consume unread messages from all topics at the given rate, and stop once caught up."""
        payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
        stream, replay = source.subscribe(None, checkpoint, pacing.max_messages)
        drain(
            start(
                stream.select(*POSITION_COLUMNS, payload_bytes),
                batch_sink(self._record),
                checkpoint,
                pacing,
                replay,
            )
        )

    def _record(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_no_col = F.lit(batch_no).cast("bigint")
        self.receipts.append(batch_df.withColumn("batch_no", batch_no_col), batch_no)
        self.batches.append(
            batch_df.agg(F.count("*").alias("messages")).withColumn(
                "batch_no", batch_no_col
            ),
            batch_no,
        )
