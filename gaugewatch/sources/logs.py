"""Message logs backed by a Kafka cluster, a folder of Parquet files, or a table exported from either.

All sources return the columns ``topic``, ``partition_no``, ``msg_offset``, ``logged_at``, ``msg_key``, ``payload``
and ``headers``. Writes require ``topic``, ``msg_key``, ``payload`` and ``headers``.
"""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaugewatch.session import cores, shuffle_tasks
from gaugewatch.sources.catalog import MESSAGE_SCHEMA
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.replay import DEFAULT_BATCH_SIZE, Replay, row_index_in_partition
from gaugewatch.sources.tables import Table

POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
KAFKA_SCHEME = "kafka://"
# Optional column on outgoing messages. If present, per-key ordering is guaranteed only within each scope value.
ORDER_SCOPE = "order_scope"

# Producer settings for bulk writes: large compressed batches, acks from all replicas and idempotent retries.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.batch.size": "200000",
    "kafka.linger.ms": "200",
    "kafka.compression.type": "gzip",
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
}

_LOG_SCHEMA = f"{MESSAGE_SCHEMA}, headers map<string,string>"
# Client settings that Spark's Kafka connector manages itself and does not allow callers to override.
_RESERVED_SETTING = re.compile(
    r"(key|value)\.(de)?serializer|auto\.offset\.reset|enable\.auto\.commit"
)
_PROPERTY_PATTERN = re.compile(
    r"^[ \t]*([^#!\s=:]+)[ \t]*[=:]?[ \t]*(.*?)[ \t]*$", re.MULTILINE
)
_MAX_CLOCK_SKEW_MS = 60_000
_MAX_STREAM_TASKS = 1 << 20

Topics = Sequence[str] | None


class MessageSource(ABC):
    """A source of keyed messages organised by topic. ``topics=None`` selects all topics."""

    spark: SparkSession

    @abstractmethod
    def read(self, topics: Topics = None) -> DataFrame:
        """Read all retained messages."""

    @abstractmethod
    def tail(self, topics: Topics, cursor: int | None) -> tuple[DataFrame, int] | None:
        """Return the messages logged since ``cursor`` and the cursor for the next call.

        The result may also include earlier messages. Returns None if the source is known to have no new messages.
        """

    def subscribe(
        self, topics: Topics, checkpoint: str, max_messages: int = DEFAULT_BATCH_SIZE
    ) -> tuple[DataFrame, Replay | None]:
        """Return a stream from the earliest offsets and the replay queue, if any, that ``start`` must advance.

        Each micro-batch has at most ``max_messages`` rows. Stored messages are queued under the checkpoint folder.
        """
        folder = Folder(self.spark, f"{checkpoint}/intake")
        replay = Replay(
            folder,
            StructType.fromDDL(_LOG_SCHEMA),
            POSITION_COLUMNS,
            max_messages,
            partial(self.tail, topics),
        )
        return replay.stream, replay


class MessageLog(MessageSource):
    """A message source that also supports writes."""

    @abstractmethod
    def publish(self, messages: DataFrame, tally: Sequence[Column] = ()) -> list[int]:
        """Write messages, preserving per-key order, and return how many matched each ``tally`` condition on write."""

    @abstractmethod
    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of messages."""


def open_log(
    spark: SparkSession,
    location: str | MessageSource,
    partitions: int = 2,
    client: Mapping[str, str] | None = None,
) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port]`` or a folder path. An already open log is returned unchanged.

    ``partitions`` applies only to folder logs. ``client`` holds Kafka client settings, such as security and retries.
    """
    if not isinstance(location, str):
        return location
    if location.startswith(KAFKA_SCHEME):
        settings = {
            name: value
            for name, value in (client or {}).items()
            if not _RESERVED_SETTING.fullmatch(name)
        }
        options = {f"kafka.{name}": value for name, value in settings.items()}
        return KafkaLog(spark, location.removeprefix(KAFKA_SCHEME), options)
    return FolderLog(spark, location, partitions)


def read_client_settings(path: str) -> dict[str, str]:
    """Parse a ``name=value`` properties file on the submitting machine. Supports backslash line continuations."""
    return dict(
        _PROPERTY_PATTERN.findall(
            re.sub(r"\\\n[ \t]*", "", Path(path).read_text(encoding="utf-8"))
        )
    )


class KafkaLog(MessageLog):
    """A Kafka-backed log with at-least-once delivery. Requires the ``spark-sql-kafka`` connector."""

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {**(options or {}), "kafka.bootstrap.servers": servers}

    def read(self, topics: Topics = None) -> DataFrame:
        return self._load(self._consumer(topics))

    def tail(self, topics: Topics, cursor: int | None) -> tuple[DataFrame, int]:
        start = (
            {}
            if cursor is None
            else {
                "startingTimestamp": cursor,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        )
        return (
            self._load(self._consumer(topics) | start),
            time.time_ns() // 1_000_000 - _MAX_CLOCK_SKEW_MS,
        )

    def subscribe(
        self, topics: Topics, checkpoint: str, max_messages: int = DEFAULT_BATCH_SIZE
    ) -> tuple[DataFrame, None]:
        reader = self.spark.readStream.format(self.FORMAT).options(
            **self._consumer(topics)
        )
        return (
            self._from_records(
                reader.option("maxOffsetsPerTrigger", max_messages).load()
            ),
            None,
        )

    def publish(self, messages: DataFrame, tally: Sequence[Column] = ()) -> list[int]:
        # Kafka guarantees ordering only per producer, so messages that must stay ordered are sent from the same task.
        scope_columns = [ORDER_SCOPE] if ORDER_SCOPE in messages.columns else []
        null_key_salt = F.when(F.isnull("msg_key"), F.hash("payload"))
        sequenced = messages.withColumn("_sequence", F.monotonically_increasing_id())
        partitioned = sequenced.repartition(
            shuffle_tasks(self.spark), "topic", "msg_key", null_key_salt, *scope_columns
        )
        return _write_counted(
            partitioned.sortWithinPartitions("_sequence"), tally, self._send
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        writer = self._to_records(messages).writeStream.format(self.FORMAT)
        return writer.options(**KAFKA_PRODUCER_OPTIONS | self.options)

    def _load(self, options: Mapping[str, str | int]) -> DataFrame:
        return self._from_records(
            self.spark.read.format(self.FORMAT).options(**options).load()
        )

    def _send(self, messages: DataFrame) -> None:
        writer = self._to_records(messages).write.format(self.FORMAT)
        writer.options(**KAFKA_PRODUCER_OPTIONS | self.options).mode("append").save()

    def _consumer(self, topics: Topics) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        # Spread decoding across all cores even when a topic has few partitions or one hot partition.
        parallelism = {"minPartitions": str(cores(self.spark))}
        return {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **parallelism,
            **subscription,
            **self.options,
        }

    @staticmethod
    def _from_records(records: DataFrame) -> DataFrame:
        # Kafka allows duplicate header keys but a map does not, so keep the first occurrence.
        headers = F.filter(
            "headers",
            lambda header, index: F.array_position("headers.key", header["key"])
            == index + 1,
        )
        return records.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("logged_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
            F.map_from_entries(headers).cast("map<string,string>").alias("headers"),
        )

    @staticmethod
    def _to_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            "topic",
            F.col("msg_key").alias("key"),
            F.col("payload").alias("value"),
            F.map_entries("headers")
            .cast("array<struct<key:string,value:binary>>")
            .alias("headers"),
        )


class ExportedLog(MessageSource):
    """A read-only message source backed by a static table."""

    def __init__(self, messages: DataFrame):
        self.spark = messages.sparkSession
        self._messages = _with_defaults(messages, headers=_null_headers())

    def read(self, topics: Topics = None) -> DataFrame:
        return _filter_topics(self._messages, topics)

    def tail(self, topics: Topics, cursor: int | None) -> tuple[DataFrame, int] | None:
        return (self.read(topics), 0) if cursor is None else None


class FolderLog(MessageLog):
    """A single-writer log stored as a Parquet table partitioned by topic, with exactly-once delivery.

    Existing partition, offset and timestamp columns are preserved. Otherwise, partitions are assigned by key hash and
    offsets are increasing but not consecutive. A folder accepts either batch writes or one stream's output, not both.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 2):
        if partitions < 1:
            raise ValueError(f"a topic needs at least one partition, got {partitions}")
        self.spark = spark
        self.path = path
        self.partitions = partitions
        self.table = Table(spark, path, _LOG_SCHEMA, partition_by=["topic"])
        self._end_offset, self._end_commit = 0, None

    def read(self, topics: Topics = None) -> DataFrame:
        return _filter_topics(_with_topic(self.table.read()), topics)

    def tail(self, topics: Topics, cursor: int | None) -> tuple[DataFrame, int] | None:
        increment = self.table.tail(cursor)
        return increment and (
            _filter_topics(_with_topic(increment[0]), topics),
            increment[1],
        )

    def stream(self, topics: Topics = None) -> DataFrame:
        """Read messages as a file stream. Each batch reads all new commits, so it is ordered but has no size limit."""
        return _filter_topics(_with_topic(self.table.stream()), topics)

    def publish(self, messages: DataFrame, tally: Sequence[Column] = ()) -> list[int]:
        return _write_counted(
            self._positioned(messages, F.monotonically_increasing_id()),
            tally,
            self.table.append,
        )

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it has already been written."""
        # Interleaving offsets across tasks leaves smaller gaps than reserving a range for each task.
        relative_offset = (
            row_index_in_partition() * _MAX_STREAM_TASKS + F.spark_partition_id()
        )
        self.table.append_batch(self._positioned(messages, relative_offset), batch_id)

    def rebuild(self, messages: DataFrame) -> None:
        """Replace all retained messages."""
        self.table.replace(
            self._positioned(messages, F.monotonically_increasing_id(), first_offset=0)
        )
        self.table.hide_superseded()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self.write_batch)

    def _positioned(
        self,
        messages: DataFrame,
        relative_offset: Column,
        first_offset: int | None = None,
    ) -> DataFrame:
        return _with_defaults(
            messages,
            partition_no=F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
            msg_offset=relative_offset
            + (self._next_offset() if first_offset is None else first_offset),
            logged_at=F.current_timestamp(),
            headers=_null_headers(),
        )

    def _next_offset(self) -> int:
        if increment := self.table.tail(self._end_commit):
            end_offset = (
                increment[0].agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]
            )
            self._end_offset, self._end_commit = (
                max(self._end_offset, end_offset),
                increment[1],
            )
        return self._end_offset


def _write_counted(
    messages: DataFrame, tally: Sequence[Column], write: Callable[[DataFrame], None]
) -> list[int]:
    if not tally:
        write(messages)
        return []
    observation = Observation()
    write(
        messages.observe(
            observation,
            *(F.count_if(condition).alias(str(i)) for i, condition in enumerate(tally)),
        )
    )
    counts = observation.get
    return [counts.get(str(i), 0) for i in range(len(tally))]


def _with_defaults(messages: DataFrame, **defaults: Column) -> DataFrame:
    return messages.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
    )


def _null_headers() -> Column:
    return F.lit(None).cast("map<string,string>")


def _with_topic(messages: DataFrame) -> DataFrame:
    """Restore empty topic names. Empty partition values are read back as null, and topics are never null."""
    return messages.fillna("", "topic")


def _filter_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    return (
        messages
        if topics is None
        else messages.where(F.col("topic").isin(list(topics)))
    )
