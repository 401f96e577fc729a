"""Streaming jobs that replay stored tables and stop once all input is processed."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.batch_detector import IncrementalDetector
from gaugewatch.functions import moments
from gaugewatch.operators import messages
from gaugewatch.operators.joins import lookup_join
from gaugewatch.operators.messages import LOG_ORDER, OUTLIER_TOPIC
from gaugewatch.operators.quality import SILENCE_LIMIT
from gaugewatch.operators.readings import (
    ARRIVAL_ORDER,
    POWER_GENERATION,
    POWER_USE,
    RECEIPT_ORDER,
    SERIES_KEYS,
    filter_with_device,
    filter_timestamped,
)
from gaugewatch.operators.reshape import calibrate
from gaugewatch.sources.catalog import load, load_topic
from gaugewatch.sources.folders import Folder
from gaugewatch.sources.logs import POSITION_COLUMNS, ExportedLog, FolderLog
from gaugewatch.sources.replay import Replay, bulk_batch_size, split_at_midpoint
from gaugewatch.sources.tables import Table
from gaugewatch.streaming import aggregates, alerts, detector
from gaugewatch.streaming.alert_ingest import FlaggedReadingsWriter, start_alert_ingest
from gaugewatch.streaming.backfill import Backfill
from gaugewatch.streaming.catch_up import ConsumptionLedger
from gaugewatch.streaming.lag import LagMonitor
from gaugewatch.streaming.memory import StateExpiry, state_groups_for_table
from gaugewatch.streaming.repair import RepairableDetector
from gaugewatch.streaming.runner import (
    LIVE,
    Pacing,
    batch_sink,
    drain,
    parquet_sink,
    start,
    table_sink,
)
from gaugewatch.streaming.scoring import (
    drop_redeliveries,
    fading_scores,
    dedup_state_groups,
    score_stream,
)

REPAIR_TIME = datetime.datetime(2024, 3, 8, 18, tzinfo=datetime.UTC)

_SCORE_COLUMNS = ("n_prior", "score", "is_outlier")
_LOGGING_ORDER = ("logged_at", *POSITION_COLUMNS)


def detect_outliers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the power topic in one-second micro-batches and return the published outliers."""
    run = Backfill(spark, "detector")
    log = _load_log(spark, data_dir)
    groups = state_groups_for_table(log.read([POWER_USE]), ["msg_key"])
    drain(
        detector.start_detector(spark, log, run.output, run.checkpoint, groups=groups)
    )
    outliers = messages.decode_outliers(
        FolderLog(spark, run.output).read([OUTLIER_TOPIC])
    )
    return outliers.select(
        *LOG_ORDER,
        "message_key",
        "measured_at",
        "reading_value",
        "producer_id",
        "score"
    )


def detect_outliers_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the detector halfway through the log and return each device's statistics and outlier count."""
    run = Backfill(spark, "restart")
    source_df = _load_log(spark, data_dir).read([POWER_USE])
    log = FolderLog(spark, Folder.for_scratch(spark, "log").path)
    start_query = partial(
        detector.start_detector,
        spark,
        log.path,
        run.output,
        run.checkpoint,
        pacing=_bulk_pacing(source_df),
    )
    for half in split_at_midpoint(source_df, LOG_ORDER):
        log.publish(half)
        drain(start_query())
    # This restart has no new input, so it writes nothing.
    drain(start_query())

    outliers = messages.decode_outliers(
        FolderLog(spark, run.output).read([OUTLIER_TOPIC])
    )
    counts = outliers.groupBy("device_key").agg(F.count("*").alias("outliers"))
    state = (
        detector.detector_state(spark, run.checkpoint)
        .join(counts, "device_key", "left")
        .fillna(0, "outliers")
    )
    return state.select(
        "device_key",
        *moments.to_output_columns(F.struct("n", "mean", "m2")),
        "outliers"
    )


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the detector state from archive statistics to avoid a cold start for known devices."""
    run = Backfill(spark, "warm-start")
    source_df = _load_log(spark, data_dir).read([POWER_USE])
    archive = load(spark, data_dir, "sensor_readings").where(
        F.col("channel") == POWER_USE
    )
    detector.archive_state(archive).write.parquet(run.folder / "state")
    score = detector.scoring_stage(initial_state=run.folder / "state")
    replay = Replay.of(source_df, POSITION_COLUMNS, ["msg_key"])
    readings = messages.decode(replay.stream).select(
        *POSITION_COLUMNS, "device_key", "reading_value"
    )
    return run.append(
        replay, score(readings).select(*LOG_ORDER, "device_key", *_SCORE_COLUMNS)
    )


def repair_detector_state(
    spark: SparkSession, data_dir: str, stop_at: datetime.datetime = REPAIR_TIME
) -> DataFrame:
    """Stop the detector, rebuild state corrupted by non-finite values, and resume from the repaired state."""
    source_df = _load_log(spark, data_dir).read()
    partition_keys = POSITION_COLUMNS[:2]
    stop_offsets = (
        source_df.where(F.col("logged_at") >= stop_at)
        .groupBy(*partition_keys)
        .agg(F.min("msg_offset").alias("stop"))
    )
    joined_df = lookup_join(source_df, stop_offsets, partition_keys)
    is_post_repair = F.isnotnull("stop") & (F.col("msg_offset") >= F.col("stop"))

    log = FolderLog(spark, Folder.for_scratch(spark, "log").path)
    pacing = _bulk_pacing(source_df)
    archive = load(spark, data_dir, "sensor_readings")
    groups = max(
        state_groups_for_table(archive, SERIES_KEYS),
        state_groups_for_table(source_df, ["topic", "msg_key"]),
    )
    live_detector = RepairableDetector(
        log, archive, Folder.for_results(spark, "repair").path, groups=groups
    )
    log.publish(joined_df.where(~is_post_repair))
    drain(live_detector.start(pacing))
    live_detector.repair()
    log.publish(joined_df.where(is_post_repair))
    drain(live_detector.start(pacing))
    return live_detector.scores.read().drop("reading_value")


def ingest_outlier_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the outlier topic into a deduplicated table of flagged readings, restarting halfway."""
    run = Backfill(spark, "flagged")
    log = FolderLog(spark, Folder.for_scratch(spark, "log").path)
    for half in split_at_midpoint(
        load_topic(spark, data_dir, "outlier_messages", OUTLIER_TOPIC), LOG_ORDER
    ):
        log.publish(half)
        drain(
            start_alert_ingest(
                spark,
                log,
                run.output,
                run.checkpoint,
                pacing=_bulk_pacing(half, keys=()),
            )
        )
    return FlaggedReadingsWriter(spark, run.output).table.read()


def stream_custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom stage between the standard source and sink that divides readings by the device's rated gain."""
    run = Backfill(spark, "custom-stage")
    log = _load_log(spark, data_dir)
    schema = (
        "partition_no bigint, msg_offset bigint, device_key string, site_id bigint, reading_value double, "
        "calibrated_value double"
    )
    output = Table(spark, run.output, schema)
    stage = partial(calibrate, devices=load(spark, data_dir, "devices"))
    drain(
        detector.start_job(
            log,
            stage,
            table_sink(output),
            run.checkpoint,
            pacing=_bulk_pacing(log.read(), keys=()),
        )
    )
    return output.read()


def stream_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write outliers to a custom sink that upserts each device's latest outlier."""
    run = Backfill(spark, "custom-sink")
    log = _load_log(spark, data_dir)
    stage = detector.scoring_stage(only_outliers=True)
    writer = detector.LatestOutliersWriter(spark, run.output)
    drain(
        detector.start_job(
            log,
            stage,
            batch_sink(writer),
            run.checkpoint,
            pacing=_bulk_pacing(log.read([POWER_USE])),
        )
    )
    return writer.table.read()


def stream_backlog_catch_up(
    spark: SparkSession, data_dir: str, pacing: Pacing = LIVE
) -> DataFrame:
    """Process the log backlog in rate-limited micro-batches and report which batch consumed each message."""
    run = Backfill(spark, "catch-up")
    ledger = ConsumptionLedger(spark, run.output)
    ledger.catch_up(_load_log(spark, data_dir), run.checkpoint, pacing)
    return ledger.receipts.read()


def stream_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running detector's input rate, consumer lag and alert latency per batch and partition."""
    run = Backfill(spark, "lag")
    log = _load_log(spark, data_dir)
    monitor = LagMonitor(spark, log, run.folder / "progress")
    # Split even a small backlog into multiple batches so the report shows the lag decreasing.
    pacing = Pacing(
        every=None,
        max_messages=min(LIVE.max_messages, log.read([POWER_USE]).count() // 2 + 1),
    )
    stage = detector.scoring_stage(
        groups=state_groups_for_table(log.read([POWER_USE]), ["msg_key"])
    )
    drain(
        monitor.start(
            stage, FolderLog(spark, run.output).write_batch, run.checkpoint, pacing
        )
    )
    return monitor.report()


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of readings from all channels, keeping per-series statistics as state across micro-batches."""
    readings = _load_readings(spark, data_dir)
    replay = Replay.of(readings, ARRIVAL_ORDER, SERIES_KEYS)
    scored = score_stream(
        replay.stream,
        SERIES_KEYS,
        ARRIVAL_ORDER,
        "reading_value",
        groups=state_groups_for_table(readings, SERIES_KEYS),
    )
    return Backfill(spark, "scores").append(
        replay, scored.select("arrival_no", *SERIES_KEYS, *_SCORE_COLUMNS)
    )


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a state TTL: evict a series after eight inactive hours and reinitialize it on its next reading."""
    readings = _load_readings(spark, data_dir, "arrived_at")
    replay = Replay.of(readings, RECEIPT_ORDER, SERIES_KEYS)
    expiry = StateExpiry("arrived_at", SILENCE_LIMIT)
    groups = state_groups_for_table(readings, SERIES_KEYS)
    scored = score_stream(
        replay.stream,
        SERIES_KEYS,
        RECEIPT_ORDER,
        "reading_value",
        expiry=expiry,
        groups=groups,
    )
    return Backfill(spark, "expiry").append(
        replay, scored.select("arrival_no", *SERIES_KEYS, *_SCORE_COLUMNS)
    )


def stream_fading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream against exponentially weighted statistics so each baseline tracks gradual drift."""
    readings = _load_readings(spark, data_dir)
    replay = Replay.of(readings, ARRIVAL_ORDER, SERIES_KEYS)
    scored = fading_scores(
        replay.stream, groups=state_groups_for_table(readings, SERIES_KEYS)
    )
    scored = scored.select(
        "arrival_no", *SERIES_KEYS, "faded_mean", "score", "is_outlier"
    )
    return Backfill(spark, "fading").append(replay, scored)


def stream_detect_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers after deduplication, so redelivered readings cause no duplicate alerts or double counting."""
    run = Backfill(spark, "deduplicated")
    readings = filter_with_device(
        _load_readings(spark, data_dir, "arrived_at", "reading_id")
    )
    replay = Replay.of(readings, RECEIPT_ORDER, [*SERIES_KEYS, "reading_id"])
    # Store the statistics in a table so a hot series can be scored by multiple tasks.
    scorer = IncrementalDetector(spark, run.output, RECEIPT_ORDER)
    deduplicated = drop_redeliveries(replay.stream, groups=dedup_state_groups(readings))
    drain(
        start(
            deduplicated,
            batch_sink(scorer.run, skip_empty=True),
            run.checkpoint,
            replay=replay,
        )
    )
    return scorer.outliers.read()


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish notifications for missing data, invalid data, limit breaches and outliers, restarting halfway."""
    run = Backfill(spark, "notifications")
    readings = load(spark, data_dir, "sensor_readings")
    devices = load(spark, data_dir, "devices")
    limits = load(spark, data_dir, "channel_limits")
    replay = Replay.empty(readings, ARRIVAL_ORDER, SERIES_KEYS)
    log = FolderLog(spark, run.output)
    groups = state_groups_for_table(readings, SERIES_KEYS)
    notifications = alerts.notification_messages(
        alerts.notifications(replay.stream, devices, limits, groups=groups)
    )
    for half in split_at_midpoint(readings, ARRIVAL_ORDER):
        replay.add(half)
        drain(start(notifications, log.sink, run.checkpoint, replay=replay))
    return alerts.decode_notifications(log.read([alerts.NOTIFICATION_TOPIC]))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a device has been inactive for eight hours, without waiting for its next reading."""
    replay = Replay.of(
        load(spark, data_dir, "sensor_readings").select("producer_id", *RECEIPT_ORDER),
        RECEIPT_ORDER,
    )
    return Backfill(spark, "silence").append(
        replay, alerts.silence_alerts(replay.stream, SILENCE_LIMIT)
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle limit breach alerts to one per hour per device and channel, counting the suppressed breaches."""
    replay = Replay.of(
        _load_readings(spark, data_dir, "arrived_at"), RECEIPT_ORDER, SERIES_KEYS
    )
    breaches = alerts.breaches_with_cooldown(
        replay.stream, load(spark, data_dir, "channel_limits")
    )
    return Backfill(spark, "cooldown").append(replay, breaches)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and upsert per-second message and byte counts into a table."""
    replay = Replay.of(
        load(spark, data_dir, "sensor_messages").drop("msg_key"), _LOGGING_ORDER
    )
    return Backfill(spark, "throughput").upsert(
        replay, aggregates.live_throughput(replay.stream), ["second_start"]
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sliding one-hour statistics per series, routing late or clock-skewed readings to a side output."""
    run = Backfill(spark, "window-stats")
    replay = Replay.of(
        _load_readings(spark, data_dir, "arrived_at", "measured_at"), RECEIPT_ORDER
    )
    late_or_skewed = filter_timestamped(replay.stream).where(~aggregates.is_on_time())
    side_sink = parquet_sink(run.folder / "off_time")
    side_query = start(
        late_or_skewed, side_sink, run.folder / "off_time_checkpoint", replay=replay
    )
    try:
        statistics = run.upsert(
            replay,
            aggregates.sliding_statistics(filter_timestamped(replay.stream)),
            [*SERIES_KEYS, "window_start"],
        )
        side_query.processAllAvailable()
    finally:
        side_query.stop()
    return statistics


def stream_net_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net power use (consumption minus generation) per device and 15-minute window from two topics."""
    replay = Replay.of(
        _load_log(spark, data_dir).read([POWER_USE, POWER_GENERATION]), _LOGGING_ORDER
    )
    consumption, generation = (
        replay.stream.where(F.col("topic") == topic)
        for topic in (POWER_USE, POWER_GENERATION)
    )
    return Backfill(spark, "net-use").upsert(
        replay,
        aggregates.net_use(consumption, generation),
        ["device_key", "window_start"],
    )


def _load_readings(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings").select(
        "arrival_no", *SERIES_KEYS, "reading_value", *extra_cols
    )


def _load_log(spark: SparkSession, data_dir: str) -> ExportedLog:
    return ExportedLog(load(spark, data_dir, "sensor_messages"))


def _bulk_pacing(source_df: DataFrame, keys: Sequence[str] = ("msg_key",)) -> Pacing:
    return Pacing(every=None, max_messages=bulk_batch_size(source_df, keys))
