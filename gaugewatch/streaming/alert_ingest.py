"""Ingest the outlier topic into a deduplicated table of flagged readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators import messages
from gaugewatch.operators.alert_audit import READING_KEYS, inspect_alerts
from gaugewatch.operators.joins import lookup_join
from gaugewatch.sources.logs import MessageSource, open_log
from gaugewatch.sources.tables import KeyedTable
from gaugewatch.streaming.runner import LIVE, Pacing, batch_sink, start

_DELIVERY_COLUMNS = (
    "logged_at",
    "partition_no",
    "msg_offset",
    "reading_value",
    "score",
)


class FlaggedReadingsWriter:
    """A batch writer for alerts. Duplicates can arrive at any time, so it checks the table instead of streaming state.

    Attributes:
        table: one row per reading, with its earliest alert and its number of ``deliveries``.
        quarantine: the malformed alerts, with their raw bytes preserved.
    """

    SCHEMA = (
        "partition_no bigint, msg_offset bigint, logged_at timestamp, reading_id string, producer_id string, "
        "measured_at timestamp, reading_value double, score double, deliveries bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/readings", self.SCHEMA, READING_KEYS)
        self.quarantine = messages.quarantine_table(spark, f"{folder}/quarantine")

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        self.quarantine.upsert(messages.rejected_messages(batch_df), batch_no)
        incoming = messages.valid_readings(batch_df).select(
            *READING_KEYS, *_DELIVERY_COLUMNS, F.lit(1).alias("deliveries")
        )
        existing = lookup_join(
            self.table.read(), incoming.select(*READING_KEYS), READING_KEYS, "left_semi"
        )
        merged = incoming.unionByName(existing).groupBy(*READING_KEYS)
        merged = merged.agg(
            F.min(F.struct(*_DELIVERY_COLUMNS)).alias("first"),
            F.sum("deliveries").alias("deliveries"),
        )
        self.table.upsert(merged.select("*", "first.*"), batch_no)


def start_alert_ingest(
    spark: SparkSession,
    source: str | MessageSource,
    table_path: str,
    checkpoint: str,
    *,
    topic: str = messages.OUTLIER_TOPIC,
    pacing: Pacing = LIVE,
    client: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Stream alerts to a ``FlaggedReadingsWriter`` at ``table_path``, resuming from the checkpoint tied to that table."""
    stream, replay = open_log(spark, source, client=client).subscribe(
        [topic], checkpoint, pacing.max_messages
    )
    return start(
        inspect_alerts(stream),
        batch_sink(FlaggedReadingsWriter(spark, table_path)),
        checkpoint,
        pacing,
        replay,
    )
