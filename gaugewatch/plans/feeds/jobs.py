"""Jobs that read wide-format measurements and publish them to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.feed import feed_csv, publish_measurements, feed_and_reconcile
from gaugewatch.operators import channels, fleet, messages
from gaugewatch.operators.readings import POWER_USE
from gaugewatch.session import listing_settings, temporary_settings
from gaugewatch.sources.catalog import METER_CHANNELS, load
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.logs import FolderLog
from gaugewatch.sources.replay import backlog_batch_size, split_at_midpoint
from gaugewatch.sources.tables import Table
from gaugewatch.sources.wide_csv import WideCsv, archived_file_id, cell, restore_files
from gaugewatch.streaming.detector import DetectorStateTable, start_job
from gaugewatch.streaming.ingest import measurement_table, start_csv_ingest
from gaugewatch.streaming.runner import BACKLOG, Pacing, batch_sink, drain

_FEED_CHANNELS = "use, gen, water"
_METER_IDS = ("row_id", "site_id", "sampled_at")
_FEED_SCORES_SCHEMA = "producer_id string, row_id bigint, base_value double, reading_value double, score double, is_outlier boolean"


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with different headers into one DataFrame of string values, matching columns by name."""
    columns = {
        "time_text": "time",
        "use_text": "use",
        "gen_text": "gen",
        "temp_text": "Temp.out [C]",
        "hall_heater_text": "heater, hall",
        "remark": "remark",
    }
    raw_df = WideCsv.read(spark, _csv_folder(spark, data_dir)).rows
    return raw_df.select(
        archived_file_id(),
        *(cell(header).alias(name) for name, header in columns.items()),
    )


def csv_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV columns available as channels, with the number of cells a feed would drop from each."""
    return channels.profile_channels(
        WideCsv.read(spark, _csv_folder(spark, data_dir)), archived_file_id()
    )


def ingest_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land, restarting between two batches, and return all stored numeric values."""
    lines = load(spark, data_dir, "meter_csv_lines")
    landing_dir = Folder.for_scratch(spark, "landing").path
    work_dir = Folder.for_results(spark, "ingest")
    for batch in split_at_midpoint(lines, ["file_id"]):
        restore_files(batch, landing_dir)
        with temporary_settings(spark, listing_settings(spark)):
            drain(
                start_csv_ingest(
                    spark,
                    landing_dir,
                    work_dir / "measurements",
                    work_dir / "checkpoint",
                    BACKLOG,
                )
            )
    measurements = measurement_table(spark, work_dir / "measurements").read()
    return measurements.select(
        archived_file_id(), "time_text", "channel", "reading_value"
    )


def unpivot_numeric_channels(
    spark: SparkSession,
    data_dir: str,
    channel_names: str | None = "use_kw , gen_kw,temp_c, heater_kw, Fridge_kw, water_l",
) -> DataFrame:
    """Unpivot the comma-separated ``channel_names`` (all channels if None) into one row per numeric value."""
    wide_df = load(spark, data_dir, "meter_rows").select(*_METER_IDS, *METER_CHANNELS)
    return channels.keep_numeric(
        channels.unpivot_channels(wide_df, _METER_IDS, channel_names)
    )


def augment_with_devices(
    spark: SparkSession, data_dir: str, devices: int = 5, seed: str = "fleet"
) -> DataFrame:
    """Fan out each power measurement to simulated devices, with gain, noise and IDs determined by ``seed``."""
    wide_df = (
        load(spark, data_dir, "meter_rows")
        .select("row_id", "sampled_at", "use_kw", "gen_kw")
        .distinct()
    )
    measurements = channels.keep_numeric(
        channels.unpivot_channels(wide_df, ["row_id", "sampled_at"]), "base_value"
    )
    profiles = fleet.generate_profiles(spark, devices, seed)
    return fleet.simulate_device_readings(
        measurements, profiles, ["row_id", "channel"], seed
    ).select(
        "row_id",
        "channel",
        *profiles.columns,
        "base_value",
        "reading_value",
        "reading_id",
        F.col("sampled_at").alias("measured_at"),
    )


def feed_csv_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each power column of the CSV files to its own topic, then read back and return the messages."""
    sink = Folder.for_results(spark, "feed").path
    lineage_headers = {
        "file_id": archived_file_id(),
        "time_text": F.col("time_text"),
        "base_value": F.col("base_value"),
    }
    feed_csv(
        spark,
        input_path=_csv_folder(spark, data_dir),
        channels=_FEED_CHANNELS,
        sink=sink,
        partitions=2,
        profiles=load(spark, data_dir, "feed_profiles"),
        headers=lineage_headers,
    )
    return messages.decode_unvalidated(FolderLog(spark, sink).read()).select(
        messages.header("file_id", "bigint"),
        messages.header("time_text"),
        "topic",
        "message_key",
        messages.header("base_value", "double"),
        "reading_value",
        "reading_id",
        "measured_at",
    )


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CSV cell counts with stored message counts to detect lost or duplicate messages."""
    sink = Folder.for_results(spark, "reconciled-feed").path
    profiles = load(spark, data_dir, "feed_profiles")
    return feed_and_reconcile(
        spark, _csv_folder(spark, data_dir), _FEED_CHANNELS, sink, profiles
    )


def feed_and_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish power use to a topic, run the detector on it, and return every reading with its score."""
    work_dir = Folder.for_results(spark, "feed-and-detect")
    log = FolderLog(spark, work_dir / "log")
    alerts = FolderLog(spark, work_dir / "alerts")
    profiles = load(spark, data_dir, "feed_profiles")
    wide_df = channels.finite_measurements(
        load(spark, data_dir, "meter_rows"), ["row_id"], ["use_kw"]
    ).dropna()
    measurements = wide_df.select(
        "row_id", F.lit(POWER_USE).alias("channel"), F.col("use_kw").alias("base_value")
    )
    lineage_headers = {"row_id": F.col("row_id"), "base_value": F.col("base_value")}
    published_count = publish_measurements(
        measurements, ["row_id"], profiles, log, headers=lineage_headers
    )

    scores = Table(spark, work_dir / "scores", _FEED_SCORES_SCHEMA)
    # With so few series, most tasks of a stateful stream would be idle. The batch scorer splits series into blocks.
    state_table = DetectorStateTable(spark, work_dir / "state")

    def add_lineage_columns(readings: DataFrame) -> DataFrame:
        lineage_cols = messages.header("row_id", "bigint"), messages.header(
            "base_value", "double"
        )
        return readings.select("*", *lineage_cols).drop("headers", "logged_at")

    def write_batch(scored: DataFrame, batch_id: int) -> None:
        alerts.write_batch(messages.outlier_messages(scored), batch_id)
        scores.append(scored, batch_id)

    pacing = Pacing(every=None, max_messages=backlog_batch_size(spark, published_count))
    drain(
        start_job(
            log,
            add_lineage_columns,
            batch_sink(state_table.scoring(write_batch)),
            work_dir / "checkpoint",
            pacing=pacing,
        )
    )
    return scores.read()


def _csv_folder(spark: SparkSession, data_dir: str) -> str:
    folder = Folder.for_scratch(spark, "csv").path
    restore_files(load(spark, data_dir, "meter_csv_lines"), folder)
    return folder
