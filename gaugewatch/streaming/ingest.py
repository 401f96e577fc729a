"""Continuous ingestion of wide CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators.channels import keep_numeric
from gaugewatch.sources.tables import Table
from gaugewatch.sources.wide_csv import (
    ALL_SUBFOLDERS,
    FILE_LISTING_SCHEMA,
    TIME_COLUMN,
    WideCsv,
    cell,
    file_names,
)
from gaugewatch.streaming.runner import LIVE, Pacing, start


def measurement_table(spark: SparkSession, path: str) -> Table:
    """Return the ingestion target table, partitioned by channel."""
    schema = "file string, time_text string, channel string, reading_value double"
    return Table(spark, path, schema, partition_by=["channel"])


def start_csv_ingest(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint: str,
    pacing: Pacing = LIVE,
    max_files: int = 10_000,
) -> StreamingQuery:
    """Ingest every numeric cell of each incoming file exactly once. Every column except the time column is a channel.

    Files must be complete when they appear. The table is tied to the checkpoint: batch numbers are its commit numbers.
    """
    measurements = measurement_table(spark, table_path)

    def write_batch(files: DataFrame, batch_no: int) -> None:
        if (csv := WideCsv.of_batch(files)) is not None:
            cells = csv.cells("file", cell(TIME_COLUMN).alias("time_text"))
            measurements.append(
                keep_numeric(cells.where(cells["channel"] != TIME_COLUMN)),
                commit_no=batch_no,
            )

    # Moved files keep their old modification time, so raise maxFileAge to stop Spark from skipping them.
    reader = spark.readStream.options(
        **ALL_SUBFOLDERS, maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )
    files = file_names(
        reader.format("binaryFile").schema(FILE_LISTING_SCHEMA).load(landing_path)
    )
    return start(
        files,
        lambda stream: stream.writeStream.foreachBatch(write_batch),
        checkpoint,
        pacing,
    )
