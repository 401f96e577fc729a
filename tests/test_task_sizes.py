"""Tests that directory, task and batch counts scale with data volume rather than the number of small files."""

import pytest
from pyspark.sql import functions as F

from gaugewatch.feed import feed_and_reconcile
from gaugewatch.operators import fleet
from gaugewatch.sources import replay, wide_csv
from gaugewatch.sources.catalog import load
from gaugewatch.sources.logs import FolderLog
from gaugewatch.sources.wide_csv import WideCsv, archived_file_id, cell, restore_files
from tests import awkward_tables
from tests.awkward_tables import START
from tests.support import assert_same_rows

NUM_FILES = 60


@pytest.fixture(scope="module")
def small_files_dir(tmp_path_factory):
    lines = [
        (file_id, *line)
        for file_id in range(-1, NUM_FILES - 1)
        for line in enumerate(["", "time,use", f"é,{file_id}"])
    ]
    return awkward_tables.write(
        tmp_path_factory.mktemp("small-files"), {"meter_csv_lines": lines[::-1]}
    )


@pytest.mark.parametrize("tasks_can_open_files", [True, False])
def test_restored_files_share_directories(
    spark, small_files_dir, tmp_path, monkeypatch, tasks_can_open_files
):
    monkeypatch.setattr(wide_csv, "_can_open", lambda uri: tasks_can_open_files)
    output_dir = tmp_path / "a b"
    for _ in range(2):
        restore_files(load(spark, small_files_dir, "meter_csv_lines"), str(output_dir))
    restored_df = WideCsv.read(spark, str(output_dir)).rows.select(
        archived_file_id(), cell("time"), cell("use")
    )
    assert_same_rows(
        restored_df,
        [(file_id, "é", str(file_id)) for file_id in range(-1, NUM_FILES - 1)] * 2,
    )
    assert (
        sum(path.is_dir() for path in output_dir.rglob("*")) < NUM_FILES
    ) == tasks_can_open_files


@pytest.fixture
def split_per_file(spark):
    """Lower maxPartitionBytes so a few files produce as many input splits as thousands normally would."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_small_file_headers_are_read_in_few_partitions(
    spark, small_files_dir, tmp_path, split_per_file
):
    restore_files(load(spark, small_files_dir, "meter_csv_lines"), str(tmp_path))
    headers = WideCsv.read(spark, str(tmp_path)).headers
    assert (
        headers.count() == NUM_FILES and headers.rdd.getNumPartitions() < NUM_FILES / 2
    )


def get_max_rows_per_file(spark, files):
    counts = spark.read.parquet(*files).groupBy(F.input_file_name()).count()
    return counts.agg(F.max("count")).first()[0]


def test_feed_limits_messages_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_WRITER", 100)
    csv_path = tmp_path / "meter.csv"
    log = FolderLog(spark, str(tmp_path / "log"))
    csv_path.write_text("use\n" + "1\n" * 600)
    reconciliation_df = feed_and_reconcile(
        spark, str(csv_path), "use", log, fleet.generate_profiles(spark, 4, "test")
    )
    assert_same_rows(reconciliation_df.select("stored", "balanced"), [(600, True)] * 4)
    assert get_max_rows_per_file(spark, log.read().inputFiles()) < 200
