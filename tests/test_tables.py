"""Tests for table storage and batch job idempotency."""

import datetime

import pytest

from gaugewatch.batch_detector import IncrementalDetector
from gaugewatch.operators.archive import CurrentReadings
from gaugewatch.sources.catalog import load
from gaugewatch.sources.tables import KeyedTable, Table
from tests.awkward_tables import START
from tests.support import assert_same_rows

SCHEMA = "key string, value int"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def test_append_replace_and_idempotent_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA, partition_by=["key"])
    assert table.read().isEmpty()
    table.append(rows(spark, ("a", 1)))
    table.append(rows(spark, ("A", 2)), commit_no=7)
    table.append(rows(spark, ("again", 3)), commit_no=7)
    assert_same_rows(table.read(), [("a", 1), ("A", 2)])
    table.replace(rows(spark, ("007", 4)))
    table.append(rows(spark, ("b", 5)))
    assert_same_rows(table.read(), [("007", 4), ("b", 5)])


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, commit_no=0)
    assert table.read().isEmpty()
    table.append(rows(spark, ("a", 1)), commit_no=0)
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_updates_inserts_and_preserves_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    expected = {}
    for i in range(6):
        changes = {None: i, f"cycle {i % 3}": i, f"new {i}": i}
        table.upsert(rows(spark, *changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3


def test_log_merge_is_idempotent(spark, awkward_dir, tmp_path):
    current = CurrentReadings(
        spark, str(tmp_path / "readings"), str(tmp_path / "aside")
    )
    current.start_from(load(spark, awkward_dir, "sensor_readings"))
    current.merge(load(spark, awkward_dir, "sensor_messages"))
    readings = current.table.read().toArrow()
    quarantined = current.set_aside.read().toArrow()
    assert {"no_id", "not_object"} <= set(quarantined["reason"].to_pylist())
    current.merge(load(spark, awkward_dir, "sensor_messages"))
    assert_same_rows(current.table.read(), readings)
    assert_same_rows(current.set_aside.read(), quarantined)


def test_daily_run_is_idempotent_after_crash_and_rejects_out_of_order_dates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive = load(spark, awkward_dir, "sensor_readings")
    detector = IncrementalDetector(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(detector.state, "upsert", lambda *args: 1 / 0)
        detector.run_day(archive, START.date())
    detector.run_day(archive, START.date())
    state = detector.state.read().toArrow()
    detector.run_day(archive, START.date())
    assert_same_rows(detector.state.read(), state)
    assert detector.outliers.read().count() == sum(state["outliers"].to_pylist()) > 0
    with pytest.raises(ValueError, match="too late"):
        detector.run_day(archive, START.date() - datetime.timedelta(days=1))
