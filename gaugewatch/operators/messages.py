"""Message validation, decoding to readings, and encoding from readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.functions import wire
from gaugewatch.functions.evaluation import prevent_inlining
from gaugewatch.sources.catalog import MESSAGE_SCHEMA
from gaugewatch.sources.tables import KeyedTable

OUTLIER_TOPIC = "outliers"
QUARANTINE_TOPIC = "quarantine"

MESSAGE_SERIES_KEYS = ("topic", "device_key")
LOG_ORDER = ("partition_no", "msg_offset")

_NO_PAYLOAD = "no_payload"


def validate_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add each message's decoded reading, and a ``reason`` that is null if the message is valid.

    The reason is the first failed check among ``no_payload``, ``bad_key``, ``not_object``, ``unknown_field`` and
    ``bad_field``. ``device_key`` comes from the message key, regardless of the device in the payload. UUIDs are
    normalized to lower case.

    With ``strict``, a malformed message fails the job. A null payload does not, because readings without a timestamp
    are serialized as null.
    """
    key = F.col("msg_key").cast("string")
    fields = F.col("_fields")
    reason = (
        F.when(F.isnull("payload"), _NO_PAYLOAD)
        .when(key.isNull() | ~wire.is_uuid(key), "bad_key")
        .when(F.col("_compact"), None)
        .when(fields.isNull(), "not_object")
        .when(wire.has_unknown_field(fields), "unknown_field")
        .when(wire.has_invalid_field(fields), "bad_field")
    )
    if strict:
        error_message = F.format_string(
            "malformed message %s/%d/%d: %s", "topic", *LOG_ORDER, reason
        )
        reason = F.when(reason != _NO_PAYLOAD, F.raise_error(error_message)).otherwise(
            reason
        )
    validated = (
        _with_decoded_reading(messages)
        .withColumn("reason", prevent_inlining(reason))
        .drop("_compact", "_fields")
    )
    uuids = {
        "device_key": key,
        "reading_id": F.col("reading_id"),
        "producer_id": F.col("producer_id"),
    }
    return validated.withColumns(
        {name: F.lower(column) for name, column in uuids.items()}
    )


def valid_readings(validated: DataFrame) -> DataFrame:
    """Return the readings from messages that passed validation."""
    return validated.where(F.isnull("reason")).drop("reason", "msg_key", "payload")


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their ``reason`` and raw key and payload."""
    invalid = validated.where(F.isnotnull("reason"))
    return invalid.select(
        "topic", *LOG_ORDER, "logged_at", "msg_key", "payload", "reason"
    )


def drop_redundant_payloads(validated: DataFrame) -> DataFrame:
    """Null out the raw bytes of valid messages and the decoded IDs of rejected ones, for jobs that process both."""
    is_valid = F.isnull("reason")
    raw = {name: F.when(~is_valid, F.col(name)) for name in ("msg_key", "payload")}
    decoded = {
        name: F.when(is_valid, F.col(name))
        for name in ("device_key", "reading_id", "producer_id")
    }
    return validated.withColumns(raw | decoded)


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table for ``rejected_messages``, keyed by topic, partition and offset to deduplicate rejections."""
    return KeyedTable(
        spark, path, f"{MESSAGE_SCHEMA}, reason string", keys=["topic", *LOG_ORDER]
    )


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode a table or stream of messages into typed readings; see ``validate_messages``."""
    return valid_readings(validate_messages(messages, strict))


def to_archive_schema(readings: DataFrame) -> DataFrame:
    """Map decoded messages to the archive schema: the topic becomes ``channel`` and the key ``producer_id``."""
    return readings.withColumns(
        {"channel": F.col("topic"), "producer_id": F.col("device_key")}
    )


def decode_unvalidated(messages: DataFrame) -> DataFrame:
    """Add ``message_key`` and the reading exactly as written, unvalidated, to check what a job has published."""
    readings = _with_decoded_reading(messages).drop("_compact", "_fields")
    return readings.withColumn("message_key", F.col("msg_key").cast("string"))


def reading_messages(
    readings: DataFrame,
    headers: Mapping[str, Column] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Encode each reading as a message on its channel's topic, keyed by device, keeping any ``extra_columns``."""
    columns = message(
        F.col("channel"), F.col("producer_id"), wire.serialize_reading(), headers or {}
    )
    return readings.select(*columns, *extra_columns)


def outlier_messages(scored: DataFrame, topic: str = OUTLIER_TOPIC) -> DataFrame:
    """Build one message per outlier from decoded and scored messages, keyed by reading ID."""
    return scored.where("is_outlier").select(*_outlier_message(topic))


def result_messages(scored: DataFrame, outlier_topic: str = OUTLIER_TOPIC) -> DataFrame:
    """Build ``outlier_messages`` and ``dead_letters`` in one pass over validated messages, with valid ones scored."""
    outlier, dead_letter = (
        F.struct(*columns)
        for columns in (_outlier_message(outlier_topic), _dead_letter())
    )
    results = scored.where(F.col("is_outlier") | (F.col("reason") != _NO_PAYLOAD))
    return results.select(
        F.inline(F.array(F.when(F.isnull("reason"), outlier).otherwise(dead_letter)))
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """The malformed messages, addressed to the quarantine topic with their reason in a header."""
    return validated.where(F.col("reason") != _NO_PAYLOAD).select(*_dead_letter())


def decode_outliers(messages: DataFrame) -> DataFrame:
    """Decode outlier messages into scored readings with ``message_key`` and the source topic, partition and offset."""
    outlier = F.col("_outlier")
    parsed = messages.withColumn("_outlier", wire.parse_outlier(F.col("payload")))
    return parsed.select(
        header("source_topic").alias("topic"),
        header("source_partition", "bigint").alias("partition_no"),
        header("source_offset", "bigint").alias("msg_offset"),
        header("device_key"),
        F.col("logged_at").alias("alerted_at"),
        F.col("msg_key").cast("string").alias("message_key"),
        F.col("payload").cast("string"),
        *(column.alias(name) for name, column in wire.outlier_columns(outlier).items()),
    )


def header(name: str, data_type: str = "string") -> Column:
    """Return a message header's value, cast to ``data_type`` and aliased to the header name."""
    return F.col("headers")[name].cast(data_type).alias(name)


def message(
    topic: Column, key: Column, payload: Column, headers: Mapping[str, Column]
) -> list[Column]:
    """Build the columns of an outgoing message."""
    entries = [
        part
        for name, value in headers.items()
        for part in (F.lit(name), value.cast("string"))
    ]
    return [
        topic.alias("topic"),
        key.cast("binary").alias("msg_key"),
        payload.cast("binary").alias("payload"),
        F.create_map(*entries).cast("map<string,string>").alias("headers"),
    ]


def _with_decoded_reading(messages: DataFrame) -> DataFrame:
    """Add the reading columns, a ``_compact`` payload flag, and the parsed ``_fields`` of non-compact payloads."""
    payload = F.col("payload")
    is_compact = F.col("_compact")
    raw_fields = F.when(is_compact, wire.parse_compact_fields(payload)).otherwise(
        wire.extract_reading_fields(F.col("_fields"))
    )
    return (
        messages.withColumn(
            "_compact", prevent_inlining(wire.is_compact_reading(payload))
        )
        .withColumn(
            "_fields",
            prevent_inlining(F.when(~is_compact, wire.parse_json_fields(payload))),
        )
        .withColumn("_texts", raw_fields)
        .withColumns(wire.reading_columns(F.col("_texts")))
        .drop("_texts")
    )


def _outlier_message(topic: str) -> list[Column]:
    headers = {**_source_headers(), "device_key": F.col("device_key")}
    return message(F.lit(topic), F.col("reading_id"), wire.serialize_outlier(), headers)


def _dead_letter() -> list[Column]:
    headers = {**_source_headers(), "reason": F.col("reason")}
    return message(F.lit(QUARANTINE_TOPIC), F.col("msg_key"), F.col("payload"), headers)


def _source_headers() -> dict[str, Column]:
    return {
        "source_topic": F.col("topic"),
        "source_partition": F.col("partition_no"),
        "source_offset": F.col("msg_offset"),
    }
