"""Tests for the wire format and the jobs that write it. The malformed payloads are synthetic test data."""

import datetime
import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugewatch.batch_detector import replay_log
from gaugewatch.operators import messages
from gaugewatch.plans.logs import jobs
from gaugewatch.sources.catalog import MESSAGE_SCHEMA
from gaugewatch.sources.logs import POSITION_COLUMNS, FolderLog
from gaugewatch.streaming.runner import batch_sink, drain, start
from tests import brute_force
from tests.awkward_tables import EPOCH, START, device_id
from tests.support import assert_same_rows, to_records

KEY = device_id(1).encode()

VALID_PAYLOADS = {
    b"{}": 0.0,
    b' {\n"value" : null, "id": null}\t': 0.0,
    b'{"value":"1.5e1"}': 15.0,
    b'{"value":"NaN"}': math.nan,
    b'{"value":"-Infinity"}': -math.inf,
    b'{"value":-1e999}': -math.inf,
    b'{"\\u0076alue":"\\u0031"}': 1.0,
    b'{"value":2' + b" " * 100_000 + b"}": 2.0,
}
INVALID_PAYLOADS = {
    "no_payload": [None],
    "not_object": [
        b"",
        b"null",
        b"7",
        b"[{}]",
        b'{"value":1',
        b"{'value':1}",
        b'{"value":NaN}',
        b'{"id":"\xff"}',
    ],
    "unknown_field": [b'{"Value":1}', b'{"note":null}', b'{"value":"x","note":1}'],
    "bad_field": [
        b'{"value":true}',
        b'{"value":"nan"}',
        b'{"value":"1,5"}',
        b'{"value":""}',
        b'{"value":{"kw":1}}',
        b'{"timestamp":[1]}',
        b'{"timestamp":9223372036854775807}',
        b'{"id":5}',
        b'{"producerId":"' + KEY + b'\\n"}',
    ],
}


def create_messages_df(spark, payloads, key=KEY):
    return spark.createDataFrame(
        [("use", 0, n, START, key, p) for n, p in enumerate(payloads)], MESSAGE_SCHEMA
    )


def to_json_value(value):
    return value if math.isfinite(value) else json.dumps(value)


def to_reading_payload(row):
    measured_at = row["measured_at"]
    return {
        "timestamp": measured_at
        and (measured_at - EPOCH) // datetime.timedelta(milliseconds=1),
        "value": to_json_value(row["reading_value"]),
        "id": row["reading_id"],
        "producerId": row["producer_id"],
    }


def test_decodes_valid_payloads(spark):
    readings = messages.decode(create_messages_df(spark, VALID_PAYLOADS, KEY.upper()))
    expected = [
        (offset, KEY.decode(), value)
        for offset, value in enumerate(VALID_PAYLOADS.values())
    ]
    assert_same_rows(
        readings.select("msg_offset", "device_key", "reading_value"), expected
    )


def test_compact_and_padded_payloads_decode_identically(spark):
    timestamps = [
        b"1",
        b"0",
        b"01",
        b"1709856000250",
        b"99999999999999",
        b"999999999999999",
    ]
    values = [
        b"0",
        b"-0.0",
        b"1.5E+3",
        b"1e999",
        b"0.12345678901234567890123",
        b"01",
        b"1.",
        b"+1",
        b"1e",
    ]
    template = b'{"timestamp":%b,"value":%b,"id":"%b","producerId":"%b"}'
    payloads = [
        template % (ts, value, KEY.upper(), device_id(2).encode())
        for ts in timestamps
        for value in values
    ]
    compact_df, padded_df = (
        messages.validate_messages(
            create_messages_df(spark, [padding + payload for payload in payloads])
        ).drop("payload")
        for padding in (b"", b" ")
    )
    assert_same_rows(compact_df, padded_df, tolerance=0)


def test_rejected_messages_preserve_raw_payload(spark):
    expected = [
        (reason, KEY, payload)
        for reason, payloads in INVALID_PAYLOADS.items()
        for payload in payloads
    ]
    validated_df = messages.validate_messages(
        create_messages_df(spark, [payload for *_, payload in expected])
    )
    assert_same_rows(
        messages.rejected_messages(validated_df).select("reason", "msg_key", "payload"),
        expected,
    )


def test_strict_mode_raises_on_malformed_message_but_not_null_payload(
    spark, awkward_dir
):
    assert (
        messages.decode(create_messages_df(spark, [None, b"{}"]), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="use/0/1: not_object"):
        messages.decode(create_messages_df(spark, [b"{}", b"["]), strict=True).count()
    with pytest.raises(PySparkException, match="malformed message"):
        jobs.quarantine_messages(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_published_readings_round_trip_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = {
        row["arrival_no"]: row for row in brute_force.table(data_dir, "sensor_readings")
    }
    published = to_records(jobs.publish_readings(spark, data_dir))
    assert sorted(message["arrival_no"] for message in published) == sorted(readings)
    for message in published:
        reading = readings[message["arrival_no"]]
        assert (message["topic"], message["message_key"]) == (
            reading["channel"],
            reading["producer_id"],
        )
        decoded = [message["wire_timestamp"], message["wire_value"], message["wire_id"]]
        if reading["measured_at"] is None:
            assert [message["payload"], *decoded] == [None] * 4
        else:
            assert json.loads(message["payload"]) == to_reading_payload(reading)
            assert [decoded[0], to_json_value(decoded[1]), decoded[2]] == list(
                to_reading_payload(reading).values()
            )[:3]
    for key_messages in brute_force.group_rows(
        published, "topic", "message_key"
    ).values():
        assert {message["partition_no"] for message in key_messages} in ({0}, {1})
    for partition in brute_force.group_rows(
        published, "topic", "partition_no", order=("arrival_no",)
    ).values():
        offsets = [message["msg_offset"] for message in partition]
        assert offsets == sorted(set(offsets))


def test_replay_is_idempotent(spark, tmp_path):
    output_log = FolderLog(spark, str(tmp_path))
    messages_df = create_messages_df(spark, [b"{}", b'{"value":1}', None, b"["])
    for _ in range(2):
        output_log.rebuild(replay_log(messages_df))
    streamed_rows = []
    sink = batch_sink(
        lambda batch_df, batch_no: streamed_rows.extend(batch_df.collect())
    )
    drain(start(output_log.stream(), sink, str(tmp_path / "_checkpoint")))
    for rows in (
        output_log.read().collect(),
        spark.read.parquet(output_log.path).collect(),
        streamed_rows,
    ):
        source_offsets = sorted(
            (row.topic, row.headers["source_offset"]) for row in rows
        )
        assert source_offsets == [("outliers", "1"), ("quarantine", "3")]


def test_output_positions_are_unique_when_source_topics_share_offsets(spark, tmp_path):
    output_log = FolderLog(spark, str(tmp_path))
    messages_df = create_messages_df(spark, [b"{}", b'{"value":1}', b"["])
    output_log.rebuild(
        replay_log(messages_df.union(messages_df.withColumn("topic", F.lit("other"))))
    )
    assert output_log.read().select(*POSITION_COLUMNS).distinct().count() == 4
