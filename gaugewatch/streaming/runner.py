"""Helpers for starting streaming queries and running them until their input is exhausted."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugewatch.functions.times import SECOND, interval
from gaugewatch.session import STATE_SETTINGS, cores, temporary_settings
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.replay import DEFAULT_BATCH_SIZE, Replay
from gaugewatch.sources.tables import Table

# On a mounted filesystem a plain rename is already atomic, and the default manager spawns shell commands to rename.
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_POLL_SECONDS = 0.05

Stage = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame], DataStreamWriter]
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pacing:
    """Micro-batch settings for a streaming query.

    Attributes:
        every: the trigger interval. If None, batches run back to back and the query stops once it has caught up.
        max_messages: the maximum number of messages read from a message log per batch.
        state_partitions: the number of state store partitions, one per core if None. This is fixed when the
            checkpoint is created, so set it explicitly if the cluster is expected to grow.
    """

    every: timedelta | None = SECOND
    max_messages: int = DEFAULT_BATCH_SIZE
    state_partitions: int | None = None


LIVE = Pacing()
BACKLOG = Pacing(every=None)


class ReplayedQuery(StreamingQuery):
    """A query over a ``Replay``. Batches are released during ``processAllAvailable`` or ``awaitTermination``."""

    def __init__(self, query: StreamingQuery, replay: Replay, every: timedelta | None):
        super().__init__(query._jsq)
        self._replay, self._every = replay, every

    def processAllAvailable(self) -> None:
        self._feed(math.inf)
        super().processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        deadline = math.inf if timeout is None else time.monotonic() + timeout
        while self._feed(deadline):
            if self._every is None:
                drain(self)
            else:
                time.sleep(self._every.total_seconds())
        return False if self.isActive else super().awaitTermination(timeout)

    def _feed(self, deadline: float) -> bool:
        """Release the replay's batches one at a time.

        Return True once every reader has started the last batch, or False if a reader stops or the deadline passes.
        """
        while (
            all(reader.isActive for reader in self._replay.readers.values())
            and time.monotonic() < deadline
        ):
            if not self._replay.is_taken():
                time.sleep(_POLL_SECONDS)
            elif not self._replay.show_next():
                return True
        return False


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    pacing: Pacing = BACKLOG,
    replay: Replay | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint. Pass the ``replay`` that it reads, if any."""
    spark = stream.sparkSession
    if pacing.every is None and replay is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": interval(pacing.every or timedelta(0))}
    settings = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": pacing.state_partitions or cores(spark),
        # Merge a hot key's session windows locally before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Limit Python worker memory usage when each row is a bundle of many input rows.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    if Folder(spark, checkpoint).is_mounted:
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    if replay is not None:
        replay.show_first()
    with temporary_settings(spark, settings):
        query = (
            sink(stream)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    if replay is None:
        return query
    replay.readers[checkpoint] = query
    return ReplayedQuery(query, replay, pacing.every)


def drain(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available input, then stop them. Query failures are propagated."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def parquet_sink(path: str, partition_by: Sequence[str] = ()) -> Sink:
    """Return a sink that appends to a Parquet directory with exactly-once semantics."""
    return (
        lambda stream: stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )


def table_sink(table: Table, output_mode: str = "append") -> Sink:
    """Return an exactly-once sink that commits each batch under its batch number. Keyed tables are upserted.

    A new checkpoint restarts batch numbering at 0, so it requires a new table.
    """
    return lambda stream: stream.writeStream.outputMode(output_mode).foreachBatch(
        table.append_batch
    )


def batch_sink(
    write_batch: BatchWriter, output_mode: str = "append", skip_empty: bool = False
) -> Sink:
    """Return a sink that caches each batch and passes it to ``write_batch`` with its batch number.

    Delivery is at-least-once: a batch may be retried after a failure.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            # State is only updated for partitions that are computed, so every batch must be fully materialized.
            if batch_df.count() or not skip_empty:
                write_batch(batch_df, batch_no)
        finally:
            batch_df.unpersist()

    return lambda stream: stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch
    )
