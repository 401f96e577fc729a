"""Tests for converting wide-format measurements to messages."""

import datetime
import gzip
import math
import random
import re
import statistics
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from gaugewatch.feed import feed_csv, feed_and_reconcile
from gaugewatch.functions.numbers import parse_cell
from gaugewatch.operators import channels, fleet, messages
from gaugewatch.plans.feeds import jobs
from gaugewatch.session import temporary_settings
from gaugewatch.sources import wide_csv
from gaugewatch.sources.logs import FolderLog
from gaugewatch.sources.wide_csv import WideCsv, cell
from tests import brute_force
from tests.support import assert_same_rows, to_records

NUMERIC = {
    "2": 2,
    "2.": 2,
    " .5\t": 0.5,
    "-1e-3": -0.001,
    "2f": 2,
    "+3D": 3,
    "0x1p3": 8,
    "0X.8P1d": 1,
}
NUMERIC |= {"1e999": math.inf, "-NaN": math.nan, " -Infinity\n": -math.inf}
NOT_NUMERIC = [
    None,
    "",
    ".",
    "nan",
    "inf",
    "NaNf",
    "1,5",
    "1_000",
    "2 kW",
    "0x10",
    "1e",
    "１２",
    " 1",
    "\x011",
]


def assert_standard_normal(noise):
    noise = [value for value in noise if math.isfinite(value)]
    assert abs(statistics.fmean(noise)) < 5 / math.sqrt(len(noise))
    assert abs(statistics.pstdev(noise) - 1) < 5 / math.sqrt(len(noise))
    assert abs(statistics.correlation(noise[1:], noise[:-1])) < 5 / math.sqrt(
        len(noise)
    )


def assert_distinct_uuids(ids):
    assert len(set(ids)) == len(ids)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text) for text in ids
    )


def test_parse_cell_accepts_only_numeric_strings(spark):
    expected = [(text, float(value)) for text, value in NUMERIC.items()] + [
        (text, None) for text in NOT_NUMERIC
    ]
    cells_df = spark.createDataFrame([row[:1] for row in expected], "cell string")
    assert_same_rows(cells_df.select("cell", parse_cell(F.col("cell"))), expected)


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        (None, [("use", "1"), ("Use", "2"), ("Temp.in [F]", None)]),
        (" Use ,water, Use", [("Use", "2")]),
        ("USE,id", []),
    ],
)
def test_channels_are_selected_by_exact_name(spark, wanted, expected):
    wide_df = spark.sql("SELECT 7 AS id, '1' AS use, '2' AS Use, NULL AS `Temp.in [F]`")
    assert_same_rows(
        channels.unpivot_channels(wide_df, ["id"], wanted),
        [(7, *pair) for pair in expected],
    )


@pytest.mark.parametrize("tasks_can_open_files", [True, False])
def test_csv_split_across_partitions_drops_only_header(
    spark, tmp_path, monkeypatch, tasks_can_open_files
):
    monkeypatch.setattr(wide_csv, "_can_open", lambda uri: tasks_can_open_files)
    body = b"".join(b"%d,t\r\nuse,time\r\n" % n for n in range(500))
    (tmp_path / "long.csv").write_bytes(b"\r\n\r\nuse,time\r\n" + body)
    (tmp_path / "short.csv").write_text('\ufefftime,"a,b",use\n1,2,3,4\n5')
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        df = WideCsv.read(spark, str(tmp_path)).rows.select(cell("use"), cell("time"))
        long_csv_rows = [(str(n), "t") for n in range(500)] + [("use", "time")] * 500
        assert_same_rows(df, [*long_csv_rows, ("3", "1"), (None, "5")])


def test_header_detection_does_not_scan_data_rows(spark, tmp_path):
    # The gzip file is deliberately truncated, so reading it to the end would fail.
    compressed = gzip.compress(
        b"time,use\n" + random.Random(0).randbytes(2_000_000).hex("\n", 20).encode()
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert WideCsv.read(spark, str(tmp_path)).headers.first().names == ["time", "use"]


@pytest.mark.parametrize(("copies", "stored"), [(0, 2), (2, 4)])
def test_reconciliation_detects_dropped_or_duplicated_message(
    spark, tmp_path, copies, stored
):
    class FaultyLog(FolderLog):
        def read(self, topics=None):
            messages_df = super().read(topics)
            first_offset = (
                messages_df.where("topic = 'use'").agg(F.min("msg_offset")).first()[0]
            )
            copy_count = F.when(F.col("msg_offset") == first_offset, copies).otherwise(
                1
            )
            return messages_df.withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), copy_count))
            )

    source = tmp_path / "meter.csv"
    log = FaultyLog(spark, str(tmp_path / "log"))
    source.write_text("use,gen\n1,1\nNaN\n3,x\n,2\n")
    report_df = feed_and_reconcile(
        spark,
        str(source),
        "use,gen,water",
        log,
        fleet.generate_profiles(spark, 1, "test"),
    )
    assert_same_rows(
        report_df.drop("producer_id"),
        [
            ("use", 4, 1, 3, stored, min(stored, 3), False),
            ("gen", 4, 2, 2, 2, 2, True),
            ("water", 0, 0, 0, 0, 0, True),
        ],
    )


def test_multi_line_option_allows_newlines_in_quoted_cells(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('remark,use\n"two\nlines",1\n')
    df = WideCsv.read(spark, str(tmp_path), multi_line=True).rows
    assert_same_rows(df.select(cell("remark"), cell("use")), [("two\nlines", "1")])


def test_feed_preserves_file_order_and_returns_message_count(spark, tmp_path):
    source = tmp_path / "meter.csv"
    sink = str(tmp_path / "log")
    source.write_text(
        "time,use,gen\n" + "".join(f"{n},{1000 * n},n/a\n" for n in range(300))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        for _ in range(2):
            assert (
                feed_csv(
                    spark,
                    str(source),
                    "use, gen",
                    sink,
                    3,
                    fleet.generate_profiles(spark, 4, "test"),
                )
                == 1200
            )
    readings = to_records(messages.decode(FolderLog(spark, sink).read(), strict=True))
    rows_by_device = brute_force.group_rows(
        readings,
        "topic",
        "partition_no",
        "device_key",
        "producer_id",
        order=("msg_offset",),
    )
    assert len(rows_by_device) == 4
    for series in rows_by_device.values():
        values = brute_force.values_of(series)
        assert len(values) == 600 and values == sorted(values[:300]) + sorted(
            values[300:]
        )
    assert_distinct_uuids([reading["reading_id"] for reading in readings])


@pytest.mark.parametrize("missing", ["input_path", "channels", "sink", "partitions"])
def test_feed_raises_on_missing_required_setting(spark, missing):
    settings = {
        "input_path": "in",
        "channels": "use",
        "sink": "out",
        "partitions": 2,
    } | {missing: None}
    with pytest.raises(ValueError, match=missing):
        feed_csv(spark, profiles=fleet.generate_profiles(spark, 1, "test"), **settings)


def test_simulated_readings_depend_on_seed_not_partitioning(spark):
    def simulate_readings(num_partitions, seed):
        measurements_df = (
            spark.range(40)
            .repartition(num_partitions)
            .withColumn("base_value", F.lit(1.0))
        )
        return set(
            fleet.simulate_device_readings(
                measurements_df, fleet.generate_profiles(spark, 3, seed), ["id"], seed
            ).collect()
        )

    assert simulate_readings(1, "one") == simulate_readings(5, "one")
    assert simulate_readings(1, "one").isdisjoint(simulate_readings(1, "other"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_feed_and_detect_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = {
        row["row_id"]: brute_force.parse_finite_cell(row["use_kw"])
        for row in brute_force.table(data_dir, "meter_rows")
    }
    measurements = sorted(
        (row_id, value) for row_id, value in cells.items() if value is not None
    )
    rows_by_device = brute_force.group_rows(
        to_records(jobs.feed_and_detect(spark, data_dir)),
        "producer_id",
        order=("row_id",),
    )
    for profile in brute_force.table(data_dir, "feed_profiles"):
        rows = rows_by_device.pop((profile["producer_id"],))
        scores = brute_force.detector_scores(brute_force.values_of(rows))
        expected = [
            (*measurement, score, score >= 4)
            for measurement, score in zip(measurements, scores, strict=True)
        ]
        assert_same_rows(
            map(itemgetter("row_id", "base_value", "score", "is_outlier"), rows),
            expected,
        )
        assert_standard_normal(
            [row["reading_value"] - row["base_value"] * profile["gain"] for row in rows]
        )
    assert not rows_by_device
