"""Replay stored rows as an ordered stream of bounded micro-batches.

Spark's file source orders files by modification time, which does not reflect row order. Instead, one job sorts the
rows into one folder per batch, and each folder is released to the stream only after it has picked up the previous one.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewatch.session import cores, shuffle_tasks
from gaugewatch.sources.folders import Folder

# Maximum rows per micro-batch for a live stream.
DEFAULT_BATCH_SIZE = 100_000
# Batch sizing when latency does not matter: target rows per core and approximate maximum rows per key.
ROWS_PER_CORE = 125_000
ROWS_PER_KEY = 500_000
# Approximate maximum number of messages that one task sorts and writes.
ROWS_PER_WRITER = 250_000

_PENDING_BATCHES_GLOB = "waiting/*/_batch=*"
_MIN_BATCHES = 3
_MIN_FILE_ROWS = 2_000
_MAX_TASK_ROWS = 1_000_000
# Range partitions vary in size, so target a size below the limit.
_FILL_FACTOR = 0.8
_KEY_SAMPLE_ROWS = 100_000

Tail = Callable[[int | None], tuple[DataFrame, int] | None]


class Replay:
    """A batch queue for streaming queries that use it as their only source.

    Rows are batched in the order they were added, then by ``order``. Each batch has at most ``max_rows`` rows; above
    one million rows, the limit is approximate because it relies on sampled range boundaries. Batch folders move from
    ``waiting`` (pending) to ``shown`` (released) to ``taken`` (archived). When no batches are pending, ``tail`` is
    called with the last delivery number and returns the newer rows with their delivery number.

    Attributes:
        stream: streaming DataFrame over the released batches.
        readers: streaming queries that consume the stream, keyed by checkpoint path.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        order: Sequence[str],
        max_rows: int,
        tail: Tail | None = None,
    ):
        self.folder = folder
        self.order = tuple(order)
        self.max_rows = max_rows
        self._tail = tail
        self.readers: dict[str, StreamingQuery] = {}
        self._waiting: Iterator[str] = iter(())
        for stage in ("waiting", "shown", "taken"):
            Folder(folder.spark, folder / stage).create()
        # Batches can stay queued for a long time, so raise maxFileAge to keep Spark from skipping old files.
        self.stream = (
            folder.spark.readStream.schema(schema)
            .option("maxFileAge", "36500d")
            .parquet(folder / "shown/*")
        )

    @classmethod
    def empty(
        cls, df: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
    ) -> "Replay":
        """Create an empty temporary queue for rows of ``df``, with batches as large as the cluster and key skew allow.

        Pass ``keys`` if the stream shuffles all rows for a key to the same task.
        """
        return cls(
            Folder.for_scratch(df.sparkSession, "replay"),
            df.schema,
            order,
            bulk_batch_size(df, keys),
        )

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
    ) -> "Replay":
        """Create a temporary queue holding ``rows``, split into several batches even if small. See ``empty``."""
        replay = cls.empty(rows, order, keys)
        replay.add(rows, min_batches=_MIN_BATCHES)
        return replay

    def add(
        self, rows: DataFrame, delivery_no: int | None = None, min_batches: int = 1
    ) -> None:
        """Sort rows into batches and append them to the queue."""
        n_rows = rows.count()
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        n_batches = max(min_batches, math.ceil(n_rows / _FILL_FACTOR / self.max_rows))
        tasks_per_batch = max(1, math.ceil(n_rows / n_batches / _MAX_TASK_ROWS))
        if tasks_per_batch > 1:
            tasks_per_batch = max(tasks_per_batch, cores(self.folder.spark))
        overflow_index = (
            F.floor(row_index_in_partition() / self.max_rows)
            if tasks_per_batch == 1
            else F.lit(0)
        )
        batch_id = F.format_string(
            "%09d-%06d",
            F.floor(F.spark_partition_id() / tasks_per_batch),
            overflow_index,
        )
        writer = (
            sort_across_partitions(rows, self.order, n_batches * tasks_per_batch)
            .withColumn("_batch", batch_id)
            .write
        )
        rows_per_file = max(
            _MIN_FILE_ROWS,
            math.ceil(n_rows / _FILL_FACTOR / n_batches / cores(self.folder.spark)),
        )
        writer.partitionBy("_batch").option("maxRecordsPerFile", rows_per_file).parquet(
            self.folder / staging_dir
        )
        if delivery_no is None:
            delivery_no = (self._last_number("waiting") or 0) + 1
        self.folder.rename(staging_dir, _entry_path("waiting", delivery_no))

    def is_taken(self) -> bool:
        """Return whether every query has picked up all released batches, according to its checkpoint's source log."""
        last_id = self._last_number("shown")
        source_logs = (
            Folder(self.folder.spark, f"{checkpoint}/sources/0")
            for checkpoint in self.readers
        )
        return last_id is None or all(
            log.has(str(last_id)) or log.has(f"{last_id}.compact")
            for log in source_logs
        )

    def show_first(self) -> None:
        """Release the first batch if none has been released yet, so a new stream's first trigger is not idle."""
        if self._last_number("shown") is None:
            self.show_next()

    def show_next(self) -> bool:
        """Release the next batch, or return False if there is none. Call only once ``is_taken`` is true."""
        batch_path = self._next_waiting()
        if batch_path is None:
            return False
        last_id = self._last_number("shown")
        if last_id is not None:
            self._retire(
                "shown",
                before=min(
                    last_id, *map(_count_completed_batches, self.readers.values())
                ),
            )
        self.folder.rename(
            batch_path, _entry_path("shown", 0 if last_id is None else last_id + 1)
        )
        return True

    def _next_waiting(self) -> str | None:
        if batch_path := next(self._waiting, None):
            return batch_path
        batch_paths = list(self.folder.find(_PENDING_BATCHES_GLOB))
        last_delivery_no = self._last_number("waiting")
        if (
            not batch_paths
            and self._tail is not None
            and (increment := self._tail(last_delivery_no))
        ):
            self.add(*increment)
            self._retire("waiting", before=increment[1])
            batch_paths = list(self.folder.find(_PENDING_BATCHES_GLOB))
        self._waiting = reversed(batch_paths)
        return next(self._waiting, None)

    def _retire(self, stage: str, before: int) -> None:
        """Archive processed entries so file listings do not grow over the stream's lifetime."""
        for name in self.folder.find(f"{stage}/[0-9]*"):
            if name < _entry_path(stage, before):
                self.folder.rename(name, f"taken/{name.replace('/', '-')}")

    def _last_number(self, stage: str) -> int | None:
        name = next(self.folder.find(f"{stage}/[0-9]*"), None)
        return None if name is None else int(name.rpartition("/")[2])


def sort_across_partitions(
    rows: DataFrame, order: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Sort rows into a fixed number of range partitions, so they are not coalesced before an expensive step."""
    return rows.repartitionByRange(
        n_partitions or shuffle_tasks(rows.sparkSession), *order
    ).sortWithinPartitions(*order)


def writer_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to sort and write ``n_rows`` messages with bounded memory per task."""
    return max(shuffle_tasks(spark), math.ceil(n_rows / ROWS_PER_WRITER))


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % (1 << 33)


def split_at_midpoint(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or before the approximate median of the numeric ``order`` columns and the rest."""
    is_before, is_tied = F.lit(False), F.lit(True)
    for name in order:
        median = (
            rows.where(is_tied)
            .agg(F.percentile_approx(name, 0.5, accuracy=100))
            .first()[0]
        )
        is_before = is_before | is_tied & (F.col(name) < median)
        is_tied = is_tied & (F.col(name) == median)
    in_first_half = F.coalesce(is_before | is_tied, F.lit(False))
    return rows.where(in_first_half), rows.where(~in_first_half)


def cluster_batch_size(spark: SparkSession) -> int:
    """Return a batch size large enough to keep every core busy."""
    return max(_MAX_TASK_ROWS, cores(spark) * ROWS_PER_CORE)


def backlog_batch_size(spark: SparkSession, n_rows: int) -> int:
    """Return a batch size for streams that scan their state every batch: few batches, within the per-task row limit."""
    return max(
        cluster_batch_size(spark),
        min(
            math.ceil(n_rows / _FILL_FACTOR / _MIN_BATCHES),
            cores(spark) * _MAX_TASK_ROWS,
        ),
    )


def bulk_batch_size(rows: DataFrame, keys: Sequence[str] = ()) -> int:
    """Return ``cluster_batch_size``, or ``backlog_batch_size`` if ``keys`` are given.

    The keyed batch size is reduced if a hot key would send too many rows to one task.
    """
    if not keys:
        return cluster_batch_size(rows.sparkSession)
    n_rows = rows.count()
    batch_size = backlog_batch_size(rows.sparkSession, n_rows)
    if batch_size <= _MAX_TASK_ROWS:
        return batch_size
    sample = rows.sample(min(1.0, _KEY_SAMPLE_ROWS / max(n_rows, 1)), seed=0)
    total_to_hot_key_ratio = (
        sample.groupBy(*keys).count().agg(F.sum("count") / F.max("count")).first()[0]
    )
    return min(batch_size, int(ROWS_PER_KEY * (total_to_hot_key_ratio or 1)))


def _count_completed_batches(query: StreamingQuery) -> int:
    progress = query.lastProgress
    offset = progress and json.loads(progress.json)["sources"][0]["endOffset"]
    return offset["logOffset"] + 1 if offset else 0


def _entry_path(stage: str, sequence_no: int) -> str:
    return f"{stage}/{sequence_no:012d}"
