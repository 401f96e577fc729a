"""Tests for grouped streaming state: keys share state rows, giving the same results with far fewer store accesses."""

import json
import math

import pytest

from gaugewatch.functions.times import HOUR
from gaugewatch.operators.readings import RECEIPT_ORDER, SERIES_KEYS, filter_with_device
from gaugewatch.sources.catalog import load
from gaugewatch.sources.logs import FolderLog
from gaugewatch.sources.replay import Replay, split_at_midpoint
from gaugewatch.streaming import detector
from gaugewatch.streaming.memory import StateExpiry, read_state
from gaugewatch.streaming.runner import BACKLOG, ReplayedQuery, batch_sink, drain, start
from gaugewatch.streaming.scoring import drop_redeliveries
from tests import awkward_tables
from tests.awkward_tables import START, TICK, device_id
from tests.support import assert_same_rows, to_records

NUM_DEVICES = 400
JOBS = [
    "stream_detect_deduplicated",
    "stream_state_expiry",
    "stream_scores",
    "stream_notifications",
    "repair_detector_state",
    "detect_outliers_stream",
]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write six synthetic readings per device, including duplicate IDs, time gaps, spikes and NaN values."""
    readings, message_rows = [], []
    for step, hours in enumerate([0, 1, 2, 11, 400, 401]):
        for device in range(NUM_DEVICES):
            arrival_no = step * NUM_DEVICES + device
            producer_id = device_id(device)
            timestamp = START + hours * HOUR + step * (device % 2) * TICK
            value = (
                math.nan
                if arrival_no % 97 == 0
                else float((device * 7 + step) % 5) ** 4
            )
            reading_id = device_id(
                NUM_DEVICES + (device if device % 3 == 0 else arrival_no)
            )
            readings.append(
                (
                    arrival_no,
                    timestamp,
                    "use",
                    producer_id,
                    reading_id,
                    timestamp,
                    value,
                )
            )
            payload = json.dumps(
                {"value": "NaN" if math.isnan(value) else value, "id": reading_id}
            )
            message_rows.append(
                (
                    "use",
                    0,
                    arrival_no,
                    timestamp,
                    producer_id.encode(),
                    payload.encode(),
                )
            )
    tables = {"sensor_readings": readings, "sensor_messages": message_rows}
    return awkward_tables.write(tmp_path_factory.mktemp("fleet"), tables)


@pytest.fixture
def values_written(monkeypatch):
    """Record the number of state store rows updated in each micro-batch when a query stops."""
    update_counts = []
    original_stop = ReplayedQuery.stop

    def record_and_stop(query):
        update_counts.extend(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        original_stop(query)

    monkeypatch.setattr(ReplayedQuery, "stop", record_and_stop)
    return update_counts


def test_expired_keys_are_evicted_from_state_group(spark, awkward_dir, tmp_path):
    readings_df = filter_with_device(
        load(spark, awkward_dir, "sensor_readings")
    ).dropna(subset="reading_id")
    replay = Replay.of(readings_df, RECEIPT_ORDER)
    keys = (*SERIES_KEYS, "reading_id")
    deduplicated_df = drop_redeliveries(replay.stream, groups=20)
    drain(
        start(
            deduplicated_df,
            batch_sink(lambda batch_df, batch_id: None),
            str(tmp_path),
            replay=replay,
        )
    )
    rows = to_records(readings_df)
    expiry_cutoff = (
        max(row["arrived_at"] for row in rows).replace(microsecond=0)
        - HOUR
        - StateExpiry.lateness
    )
    unexpired_keys = {
        tuple(row[key] for key in keys)
        for row in rows
        if row["arrived_at"] >= expiry_cutoff
    }
    assert_same_rows(
        read_state(spark, str(tmp_path), ", ".join(f"{key} string" for key in keys)),
        unexpired_keys,
    )


def test_restart_from_checkpoint_keeps_original_group_count(spark, fleet_dir, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    checkpoint = str(tmp_path / "checkpoint")
    for half_df, num_groups in zip(
        split_at_midpoint(load(spark, fleet_dir, "sensor_messages"), ["msg_offset"]),
        [5, 9],
        strict=True,
    ):
        log.publish(half_df)
        drain(
            detector.start_detector(
                spark,
                log,
                str(tmp_path / "alerts"),
                checkpoint,
                pacing=BACKLOG,
                groups=num_groups,
            )
        )
    state_df = detector.detector_state(spark, checkpoint).select("device_key", "n")
    assert_same_rows(
        state_df, [(device_id(device), 6) for device in range(NUM_DEVICES)]
    )
