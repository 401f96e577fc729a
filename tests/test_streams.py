"""Tests for the operational guarantees of streaming queries: restarts, rate limiting and bounded state."""

import datetime
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from gaugewatch.functions.times import HOUR
from gaugewatch.operators.readings import (
    RECEIPT_ORDER,
    SERIES_KEYS,
    filter_with_device,
    filter_timestamped,
)
from gaugewatch.plans.live import jobs
from gaugewatch.sources import replay as replays
from gaugewatch.sources.catalog import MESSAGE_SCHEMA, load
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.logs import POSITION_COLUMNS, ExportedLog, FolderLog
from gaugewatch.sources.replay import Replay, split_at_midpoint
from gaugewatch.streaming import aggregates, alerts, detector
from gaugewatch.streaming.backfill import Backfill
from gaugewatch.streaming.ingest import measurement_table, start_csv_ingest
from gaugewatch.streaming.lag import LagMonitor
from gaugewatch.streaming.memory import StateExpiry, read_state, with_keyed_state
from gaugewatch.streaming.recurrences import LastTimestamp
from gaugewatch.streaming.repair import RepairableDetector
from gaugewatch.streaming.runner import (
    BACKLOG,
    Pacing,
    batch_sink,
    drain,
    parquet_sink,
    start,
)
from gaugewatch.streaming.scoring import drop_redeliveries, score_stream
from tests import brute_force
from tests.awkward_tables import START, TICK, device_id
from tests.support import assert_same_rows, to_records


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def power_log(spark, awkward_dir):
    return ExportedLog(
        load(spark, awkward_dir, "sensor_messages").where("topic = 'use'")
    )


def ignore(batch_df, batch_no):
    pass


def test_repair_is_idempotent_and_handles_repeated_corruption(
    spark, empty_dir, tmp_path
):
    log = FolderLog(spark, str(tmp_path / "log"))
    offsets = itertools.count()
    live_detector = RepairableDetector(
        log, load(spark, empty_dir, "sensor_readings"), str(tmp_path / "detector")
    )

    def publish_and_process(*values):
        payloads = (json.dumps({"value": value}).encode() for value in values)
        rows = [
            ("use", 0, next(offsets), START, device_id(1).encode(), payload)
            for payload in payloads
        ]
        log.publish(spark.createDataFrame(rows, MESSAGE_SCHEMA))
        drain(live_detector.start(BACKLOG))

    publish_and_process(7, "NaN")
    assert (live_detector.repair(), live_detector.repair()) == (1, 0)
    publish_and_process("Infinity", 2)
    assert live_detector.repair() == 1
    publish_and_process(5)
    assert_same_rows(
        live_detector.repairs.read(), [("use", device_id(1), 2, 1.0, 2.0, 2)]
    )
    assert live_detector.scores.read().where("msg_offset = 4").select(
        "repaired", "n_prior", "score"
    ).first() == (True, 2, 4.0)


def test_backlog_is_consumed_in_order_within_batch_limit(spark, awkward_dir):
    pacing = Pacing(every=datetime.timedelta(milliseconds=100), max_messages=300)
    consumed_df = jobs.stream_backlog_catch_up(spark, awkward_dir, pacing)
    expected_df = load(spark, awkward_dir, "sensor_messages").select(
        *POSITION_COLUMNS, F.length("payload").alias("payload_bytes")
    )
    assert_same_rows(consumed_df.drop("batch_no"), expected_df)
    rows = to_records(consumed_df)
    assert max(map(len, brute_force.group_rows(rows, "batch_no").values())) <= 300
    for partition in brute_force.group_rows(
        rows, "topic", "partition_no", order=("msg_offset",)
    ).values():
        batch_numbers = [row["batch_no"] for row in partition]
        assert batch_numbers == sorted(batch_numbers)


def test_replay_respects_order_and_batch_limit_despite_file_mtimes_and_ties(
    spark, tmp_path, checkpoint
):
    df = spark.range(60).select(F.greatest("id", F.lit(25)).alias("place"))
    replay = Replay(
        Folder(spark, str(tmp_path / "queue")), df.schema, ["place"], max_rows=6
    )
    batches = []
    replay.add(df)
    for age, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        os.utime(path, (1e9 - age, 1e9 - age))
    sink = batch_sink(
        lambda batch_df, batch_no: batches.append(
            sorted(row.place for row in batch_df.collect())
        )
    )
    start(replay.stream, sink, checkpoint, replay=replay).awaitTermination()
    assert sum(batches, []) == [25] * 25 + list(range(25, 60))
    assert max(map(len, batches)) == 6 and len(batches) > 10


def test_bulk_batch_size_scales_with_cores_up_to_hot_key_limit(spark, monkeypatch):
    monkeypatch.setattr(replays, "cores", lambda session: 1000)
    df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(999)))
    assert (
        replays.bulk_batch_size(df)
        == replays.bulk_batch_size(df, ["id"])
        == 1000 * replays.ROWS_PER_CORE
    )
    assert replays.bulk_batch_size(df, ["key"]) == 3 * replays.ROWS_PER_KEY


def test_micro_batch_updates_state_only_for_its_keys(spark, checkpoint):
    initial_state = spark.range(2000).selectExpr(
        "id AS key", "5L AS n", "1d AS mean", "2d AS m2"
    )
    replay = Replay.of(
        spark.range(90).selectExpr("id % 7 AS key", "id", "1d AS value"), ["id"]
    )
    scored_df = score_stream(
        replay.stream, ["key"], ["id"], "value", initial=initial_state
    )
    query = start(scored_df, batch_sink(ignore), checkpoint, replay=replay)
    drain(query)
    rows_updated = [
        progress.stateOperators[0].numRowsUpdated
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert rows_updated[1:] == [7, 7]
    state_df = read_state(spark, checkpoint, "key bigint, n bigint")
    assert state_df.agg(F.count("*"), F.sum("n")).first() == (2000, 10_090)


def test_with_keyed_state_preserves_input_columns(spark):
    column_exprs = {
        "at": "timestamp_micros(id * 1000001)",
        "wall": "CAST(timestamp_micros(id) AS timestamp_ntz)",
        "single": "float(id / 10)",
        "odd": "get(array(-0d, double('nan'), double('-inf'), 1e-320d), int(id))",
        "large": "IF(id = 0, NULL, 9007199254740993 + id)",
        "raw": "X'ff00'",
        "text": "IF(id = 0, NULL, repeat('é\"', int(id) - 1))",
    }
    df = spark.range(6).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    replay = Replay.of(df, ["id"])
    stateful_df = with_keyed_state(
        replay.stream, ["raw"], ["large"], [LastTimestamp("at", "before")]
    )
    assert_same_rows(
        Backfill(spark, "test").append(replay, stateful_df.drop("memory")),
        df,
        tolerance=0,
    )


def test_new_messages_do_not_change_lag_of_earlier_batches(
    spark, power_log, tmp_path, checkpoint
):
    log = FolderLog(spark, str(tmp_path / "log"))
    reports = []
    for half in split_at_midpoint(power_log.read(), ["msg_offset"]):
        log.publish(half)
        monitor = LagMonitor(spark, log, str(tmp_path / "progress"))
        drain(monitor.start(detector.scoring_stage(), ignore, checkpoint, BACKLOG))
        reports.append(to_records(monitor.report()))
    last_batches = [max(row["batch_no"] for row in report) for report in reports]
    assert_same_rows(
        [row for row in reports[1] if row["batch_no"] <= last_batches[0]], reports[0]
    )
    assert {
        row["unread_messages"] for row in reports[1] if row["batch_no"] in last_batches
    } == {0}


def test_silence_alert_fires_once_while_device_is_inactive(spark, checkpoint, output):
    schema = "producer_id string, arrived_at timestamp"
    replay = Replay.empty(spark.createDataFrame([], schema), ["arrived_at"])
    stream = alerts.silence_alerts(replay.stream, 8 * HOUR)
    deadline = START + 8 * HOUR

    def process_and_read_alerts(*rows):
        replay.add(spark.createDataFrame(list(rows), schema))
        drain(start(stream, parquet_sink(output), checkpoint, replay=replay))
        return spark.read.schema(stream.schema).parquet(output)

    assert process_and_read_alerts(("quiet", START), ("other", deadline)).isEmpty()
    assert_same_rows(
        process_and_read_alerts((None, deadline + TICK)), [("quiet", START, deadline)]
    )
    assert_same_rows(
        process_and_read_alerts(("quiet", deadline + HOUR)),
        [("quiet", START, deadline)],
    )


def remembering_statistics(readings):
    return score_stream(
        readings,
        SERIES_KEYS,
        RECEIPT_ORDER,
        "reading_value",
        expiry=StateExpiry("arrived_at", 8 * HOUR),
    )


@pytest.mark.parametrize(
    ("operator", "keys", "limit"),
    [
        (drop_redeliveries, (*SERIES_KEYS, "reading_id"), HOUR),
        (remembering_statistics, SERIES_KEYS, 8 * HOUR),
    ],
)
def test_expired_keys_are_evicted_from_state(
    spark, awkward_dir, checkpoint, operator, keys, limit
):
    readings = filter_with_device(load(spark, awkward_dir, "sensor_readings")).dropna(
        subset="reading_id"
    )
    replay = Replay.of(readings, RECEIPT_ORDER)
    drain(start(operator(replay.stream), batch_sink(ignore), checkpoint, replay=replay))
    rows = to_records(readings)
    expiry_cutoff = (
        max(row["arrived_at"] for row in rows).replace(microsecond=0)
        - limit
        - StateExpiry.lateness
    )
    active_keys = {
        tuple(row[key] for key in keys)
        for row in rows
        if row["arrived_at"] >= expiry_cutoff
    }
    assert_same_rows(
        read_state(spark, checkpoint, ", ".join(f"{key} string" for key in keys)),
        active_keys,
    )


def test_closed_windows_are_evicted_from_state(spark, awkward_dir, tmp_path):
    message_replay = Replay.of(
        load(spark, awkward_dir, "sensor_messages"), ["logged_at"]
    )
    reading_replay = Replay.of(
        load(spark, awkward_dir, "sensor_readings"), RECEIPT_ORDER
    )
    throughput = aggregates.live_throughput(message_replay.stream)
    stats = aggregates.sliding_statistics(filter_timestamped(reading_replay.stream))
    for name, replay, stream in [
        ("seconds", message_replay, throughput),
        ("hours", reading_replay, stats),
    ]:
        query = start(
            stream, batch_sink(ignore, "update"), str(tmp_path / name), replay=replay
        )
        drain(query)
        state_metrics = [
            progress.stateOperators[0] for progress in query.recentProgress
        ]
        assert state_metrics[-1].numRowsTotal < 0.05 * sum(
            metrics.numRowsUpdated for metrics in state_metrics
        )
        assert not any(metrics.numRowsDroppedByWatermark for metrics in state_metrics)


def test_files_are_ingested_exactly_once_regardless_of_name_or_mtime(
    spark, tmp_path, checkpoint, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    expected = []
    for index, name in enumerate(["a b+c%20.csv", "[old] {x}*.csv"]):
        (landing_dir / name).write_text(f"use,time\n{index},t\n")
        (landing_dir / f"blank {index}.csv").write_text("\n")
        if "old" in name:
            os.utime(landing_dir / name, (1e9, 1e9))
        expected.append(("t", "use", float(index)))
        drain(
            start_csv_ingest(
                spark, str(landing_dir), output, checkpoint, BACKLOG, max_files=1
            )
        )
        assert_same_rows(measurement_table(spark, output).read().drop("file"), expected)
