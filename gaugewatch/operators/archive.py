"""Deduplicate and upsert resent or corrected readings to keep one current row per reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.operators import messages
from gaugewatch.sources.folders import materialize
from gaugewatch.sources.tables import KeyedTable

_READING_COLUMNS = ("channel", "producer_id", "measured_at", "reading_value")


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return the latest row for each reading, with a ``copies`` count and a ``values_differ`` flag.

    Rows with a null id are treated as distinct readings. Partial aggregation combines duplicates before the shuffle,
    however many there are.
    """
    null_id_key = F.when(F.isnull("reading_id"), F.col("arrival_no"))
    latest = F.max_by(
        F.struct("producer_id", "channel", "measured_at", "reading_value"), "arrival_no"
    )
    deduplicated = readings.groupBy("reading_id", null_id_key).agg(
        F.max("arrival_no").alias("arrival_no"),
        latest.alias("last"),
        F.count("*").alias("copies"),
        (F.min("reading_value") != F.max("reading_value")).alias("values_differ"),
    )
    return deduplicated.select(
        "arrival_no", "reading_id", "last.*", "copies", "values_differ"
    )


class CurrentReadings:
    """A persisted table with the latest version of each reading. ``origin`` is ``archive``, ``log`` or ``both``."""

    SCHEMA = (
        "reading_id string, channel string, producer_id string, measured_at timestamp, reading_value double, "
        "origin string"
    )

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, keys=["reading_id"])
        self.set_aside = messages.quarantine_table(spark, quarantine_path)

    def start_from(self, readings: DataFrame) -> None:
        """Overwrite the table with the latest archived row for each reading id."""
        grouped_by_id = readings.where(F.isnotnull("reading_id")).groupBy(
            F.lower("reading_id").alias("reading_id")
        )
        latest = grouped_by_id.agg(
            F.max_by(F.struct(*_READING_COLUMNS), "arrival_no").alias("newest")
        )
        self.table.replace(
            latest.select("reading_id", "newest.*", F.lit("archive").alias("origin"))
        )

    def merge(self, log: DataFrame) -> None:
        """Upsert the latest logged message for each id, and quarantine messages that are malformed or have no id.

        The merge is idempotent: reprocessing the same messages changes neither table.
        """
        reason = F.coalesce("reason", F.when(F.isnull("reading_id"), "no_id"))
        validated = materialize(
            messages.drop_redundant_payloads(
                messages.validate_messages(log).withColumn("reason", reason)
            )
        )
        self.set_aside.upsert(messages.rejected_messages(validated))

        readings = messages.to_archive_schema(messages.valid_readings(validated))
        order_key = F.struct("logged_at", "topic", *messages.LOG_ORDER)
        latest = readings.groupBy("reading_id").agg(
            F.max_by(F.struct(*_READING_COLUMNS), order_key).alias("newest")
        )
        updates = latest.join(
            self.table.read().select("reading_id", "origin"), "reading_id", "left"
        )
        origin = F.when(F.col("origin") != "log", "both").otherwise("log")
        self.table.upsert(
            updates.select("reading_id", "newest.*", origin.alias("origin"))
        )
