"""Run a streaming query over stored data to completion and read back its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.sources.folders import Folder
from gaugewatch.sources.replay import Replay
from gaugewatch.sources.tables import KeyedTable
from gaugewatch.streaming.runner import drain, parquet_sink, start, table_sink


class Backfill:
    """A single run of a streaming query, with a new results folder for its checkpoint and output."""

    def __init__(self, spark: SparkSession, job_name: str):
        self.spark = spark
        self.folder = Folder.for_results(spark, job_name)
        self.checkpoint = self.folder / "checkpoint"
        self.output = self.folder / "output"

    def append(self, replay: Replay, stream: DataFrame) -> DataFrame:
        """Append the replayed stream to a Parquet table and return its contents."""
        drain(start(stream, parquet_sink(self.output), self.checkpoint, replay=replay))
        return self.spark.read.schema(stream.schema).parquet(self.output)

    def upsert(
        self, replay: Replay, stream: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the stream's updates into a keyed table and return its contents."""
        # The table is not read until the run ends, so compaction can be infrequent.
        table = KeyedTable(
            self.spark, self.output, stream.schema, keys, max_changes=256
        )
        drain(
            start(stream, table_sink(table, "update"), self.checkpoint, replay=replay)
        )
        return table.read()
