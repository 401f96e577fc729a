"""The JSON wire format of readings and outliers.

A reading is ``{"timestamp": <epoch ms>, "value": <number>, "id": <uuid>, "producerId": <uuid>}``, and an outlier is
``{"id": <uuid>, "original": <reading>, "stdevRation": <score>}``. Non-finite numbers are serialized as the strings
``NaN``, ``Infinity`` and ``-Infinity``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names must match the spelling used by existing producers and consumers.
READING_FIELDS = ("timestamp", "value", "id", "producerId")
OUTLIER_FIELDS = ("id", "original", "stdevRation")

_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Spark returns a JSON number that overflows a double as "Infinity", including the quotes.
_VALUE = rf'{_JSON_NUMBER}|NaN|-?Infinity|"-?Infinity"'
_COMPACT_READING = rf'\{{"timestamp":[1-9]\d{{0,13}},"value":{_JSON_NUMBER},"id":"{_UUID}","producerId":"{_UUID}"\}}'
# Epoch milliseconds from 0001-01-02 to 9999-12-31: the timestamp range that every client can represent.
_EARLIEST_MS = -62_135_510_400_000
_LATEST_MS = 253_402_214_400_000

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def is_uuid(text: Column) -> Column:
    """Return true if the entire string is an 8-4-4-4-12 hexadecimal UUID (case-insensitive); null for null."""
    return _full_match(text, _UUID)


def is_compact_reading(payload: Column) -> Column:
    """Return true for a complete, valid reading in the producers' compact layout. Nearly all payloads match."""
    return _full_match(payload.cast("string"), _COMPACT_READING)


def parse_compact_fields(payload: Column) -> Column:
    """Extract a compact reading's fields as substrings, which is several times faster than parsing JSON."""
    text = payload.cast("string")
    timestamp, value = (
        F.substring_index(F.substring_index(text, ",", n), ":", -1) for n in (1, 2)
    )
    reading_id, producer_id = (
        F.substring(payload, start, 36).cast("string") for start in (-90, -38)
    )
    return _named_struct(READING_FIELDS, timestamp, value, reading_id, producer_id)


def parse_json_fields(payload: Column) -> Column:
    """Parse a payload into a map of field names to strings, or return null if it is not a UTF-8 JSON object.

    A map exposes unknown fields and type mismatches, which parsing into a struct would silently ignore.
    """
    text = payload.cast("string")
    return F.when(
        F.is_valid_utf8(text), F.from_json(text, "map<string,string>", _STRICT_JSON)
    )


def extract_reading_fields(fields: Column) -> Column:
    """Extract a reading's fields from a map into a struct with the same schema as ``parse_compact_fields``."""
    return _named_struct(READING_FIELDS, *(fields[name] for name in READING_FIELDS))


def has_unknown_field(fields: Column) -> Column:
    """Return true if an object has a duplicate field or a field outside the reading schema."""
    return F.size(fields) > sum(
        F.map_contains_key(fields, name).cast("int") for name in READING_FIELDS
    )


def has_invalid_field(fields: Column) -> Column:
    """Return true if any reading field has an invalid value; false or null otherwise."""
    timestamp, value, reading_id, producer_id = (
        fields[name] for name in READING_FIELDS
    )
    in_range = timestamp.try_cast("bigint").between(_EARLIEST_MS, _LATEST_MS)
    invalid_timestamp = timestamp.isNotNull() & ~F.coalesce(in_range, F.lit(False))
    return (
        invalid_timestamp
        | ~_full_match(value, _VALUE)
        | ~is_uuid(reading_id)
        | ~is_uuid(producer_id)
    )


def reading_columns(fields: Column) -> dict[str, Column]:
    """Convert a reading's fields to typed columns. A missing value defaults to 0; other missing fields are null."""
    timestamp, value, reading_id, producer_id = (
        fields[name] for name in READING_FIELDS
    )
    millis = timestamp.try_cast("bigint")
    return {
        "measured_at": F.timestamp_millis(
            F.when(millis.between(_EARLIEST_MS, _LATEST_MS), millis)
        ),
        "reading_value": F.coalesce(
            F.btrim(value, F.lit('"')).try_cast("double"), F.lit(0.0)
        ),
        "reading_id": reading_id,
        "producer_id": producer_id,
    }


def serialize_reading() -> Column:
    """Serialize the current row as a reading payload, or return null if ``measured_at`` is null."""
    return F.when(F.col("measured_at").isNotNull(), _encoded(_reading_struct()))


def serialize_outlier() -> Column:
    """Serialize the scored reading in the current row as an outlier payload."""
    return _encoded(
        _named_struct(
            OUTLIER_FIELDS, F.col("reading_id"), _reading_struct(), F.col("score")
        )
    )


def parse_outlier(payload: Column) -> Column:
    """Parse an outlier payload into a struct for ``outlier_columns``."""
    _, original_field, score_field = OUTLIER_FIELDS
    return F.from_json(
        payload.cast("string"),
        f"{original_field} map<string,string>, {score_field} double",
    )


def outlier_columns(outlier: Column) -> dict[str, Column]:
    """Return an outlier's typed reading columns and its ``score``."""
    _, original_field, score_field = OUTLIER_FIELDS
    return {**reading_columns(outlier[original_field]), "score": outlier[score_field]}


def parse_alert_reading(payload: Column) -> Column:
    """Parse an external alert's reading into a map, as in ``parse_json_fields``; null unless it is a JSON object."""
    _, original_field, _ = OUTLIER_FIELDS
    return F.from_json(
        payload.cast("string"), f"{original_field} map<string,string>", _STRICT_JSON
    )[original_field]


def parse_alert_score(payload: Column, fields: Column) -> Column:
    """Parse an external alert's score; null unless it is a JSON number or the string ``Infinity``.

    ``fields`` is the result of ``parse_json_fields`` for the same payload.
    """
    _, _, score_field = OUTLIER_FIELDS
    parsed_score = F.from_json(
        payload.cast("string"), f"{score_field} double", _STRICT_JSON
    )[score_field]
    return F.when(fields[score_field] == "Infinity", math.inf).otherwise(parsed_score)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _reading_struct() -> Column:
    values = (
        F.unix_millis("measured_at"),
        F.col("reading_value"),
        F.col("reading_id"),
        F.col("producer_id"),
    )
    return _named_struct(READING_FIELDS, *values)


def _named_struct(names: tuple[str, ...], *values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _encoded(record: Column) -> Column:
    return F.to_json(record, _KEEP_NULLS).cast("binary")
