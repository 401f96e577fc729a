"""Feed sensor readings to a message log, detect outliers in them, and run analysis jobs.

A log location is kafka://host:port or a folder.
"""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from gaugewatch.batch_detector import IncrementalDetector, replay_log
from gaugewatch.feed import feed_csv
from gaugewatch.operators.channels import channel_list
from gaugewatch.operators.fleet import generate_profiles
from gaugewatch.operators.messages import OUTLIER_TOPIC, QUARANTINE_TOPIC
from gaugewatch.operators.scoring import DEFAULT_RULE, Rule
from gaugewatch.plans.catalog import jobs
from gaugewatch.session import get_session
from gaugewatch.sources.logs import FolderLog, open_log, read_client_settings
from gaugewatch.streaming import detector
from gaugewatch.streaming.alert_ingest import start_alert_ingest
from gaugewatch.streaming.alerts import NOTIFICATION_TOPIC
from gaugewatch.streaming.ingest import start_csv_ingest
from gaugewatch.streaming.runner import LIVE, Pacing


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _feed(options: argparse.Namespace) -> None:
    """Publish wide CSV files as readings, one topic per channel."""
    spark = get_session()
    profiles = generate_profiles(spark, options.devices, options.fleet)
    for _ in range(options.passes):
        settings = options.input, options.channels, options.sink, options.partitions
        feed_csv(
            spark,
            *settings,
            profiles,
            multi_line=options.multi_line,
            client=options.client_settings,
        )


def _detect(options: argparse.Namespace) -> None:
    """Score readings as they arrive and publish the outliers."""
    query = detector.start_detector(
        get_session(),
        options.source,
        options.sink,
        options.checkpoint,
        topics=options.topics,
        outlier_topic=options.outlier_topic,
        rule=_build_rule(options),
        pacing=Pacing(
            _get_trigger_interval(options),
            options.max_messages,
            options.state_partitions,
        ),
        initial_state=options.initial_state,
        client=options.client_settings,
    )
    _await_termination(query)


def _replay(options: argparse.Namespace) -> None:
    """Score a whole retained log in one batch run. A folder sink is rebuilt; a Kafka sink is appended to."""
    spark = get_session()
    log = open_log(spark, options.source, client=options.client_settings).read(
        options.topics
    )
    readings = log.where(
        ~log["topic"].isin(OUTLIER_TOPIC, QUARANTINE_TOPIC, NOTIFICATION_TOPIC)
    )
    results = replay_log(readings, _build_rule(options))
    sink = open_log(spark, options.sink, client=options.client_settings)
    if isinstance(sink, FolderLog):
        sink.rebuild(results)
    else:
        sink.publish(results)


def _daily(options: argparse.Namespace) -> None:
    """Score one day of an archive on top of the statistics of earlier days."""
    spark = get_session()
    scorer = IncrementalDetector(spark, options.folder, rule=_build_rule(options))
    scorer.run_day(spark.read.parquet(options.archive), options.day)


def _ingest(options: argparse.Namespace) -> None:
    """Store the numeric cells of CSV files as they land in a folder."""
    pacing = Pacing(_get_trigger_interval(options))
    _await_termination(
        start_csv_ingest(
            get_session(), options.landing, options.table, options.checkpoint, pacing
        )
    )


def _alerts(options: argparse.Namespace) -> None:
    """Keep a table of the flagged readings current, with each once however often its alert was delivered."""
    locations = (options.source, options.table, options.checkpoint)
    pacing = Pacing(_get_trigger_interval(options))
    _await_termination(
        start_alert_ingest(
            get_session(), *locations, pacing=pacing, client=options.client_settings
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    result = jobs()[options.job](get_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _build_rule(options: argparse.Namespace) -> Rule:
    return Rule(
        options.threshold, options.min_history, zero_start=not options.true_start
    )


def _get_trigger_interval(options: argparse.Namespace) -> datetime.timedelta | None:
    return (
        None if options.until_drained else datetime.timedelta(seconds=options.interval)
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser, **required: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        sub.set_defaults(command=run)
        for name, meaning in required.items():
            sub.add_argument(f"--{name}", required=True, help=meaning)
        return sub

    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="least score of an outlier",
    )
    rule.add_argument(
        "--min-history",
        type=int,
        default=DEFAULT_RULE.min_history,
        help="readings before any flag",
    )
    rule.add_argument(
        "--true-start",
        action="store_true",
        help="keep each series' first value instead of 0",
    )

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder from which a restart resumes"
    )
    stream.add_argument(
        "--interval",
        type=float,
        default=LIVE.every.total_seconds(),
        help="seconds between batches",
    )
    stream.add_argument(
        "--until-drained",
        action="store_true",
        help="stop when the backlog is worked off",
    )

    kafka = argparse.ArgumentParser(add_help=False)
    kafka.add_argument(
        "--client-settings",
        type=read_client_settings,
        help="properties file for the Kafka clients",
    )

    feed = command(
        _feed,
        kafka,
        input="CSV file or folder",
        channels="comma-separated headers",
        sink="log to write",
    )
    feed.add_argument(
        "--partitions",
        type=int,
        required=True,
        help="partitions per topic of a folder log",
    )
    feed.add_argument(
        "--devices",
        type=int,
        default=5,
        help="devices that each measurement is copied to",
    )
    feed.add_argument(
        "--fleet", default="fleet", help="seed that fixes the devices' ids and gains"
    )
    feed.add_argument(
        "--passes", type=int, default=1, help="how often to send the input"
    )
    feed.add_argument(
        "--multi-line", action="store_true", help="let quoted cells span lines"
    )

    detect = command(
        _detect, rule, stream, kafka, source="log to read", sink="log to write"
    )
    detect.add_argument(
        "--topics",
        type=channel_list,
        default=detector.DEFAULT_TOPICS,
        help="comma-separated",
    )
    detect.add_argument("--outlier-topic", default=OUTLIER_TOPIC)
    detect.add_argument(
        "--max-messages", type=int, default=LIVE.max_messages, help="cap on each batch"
    )
    detect.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state; one per core by default",
    )
    detect.add_argument(
        "--initial-state", help="Parquet folder of statistics to start from"
    )

    replay = command(_replay, rule, kafka, source="log to read", sink="log to write")
    replay.add_argument(
        "--topics",
        type=channel_list,
        help="comma-separated; by default all but the result topics",
    )

    daily = command(
        _daily,
        rule,
        archive="Parquet table of readings",
        folder="where state and outliers are kept",
    )
    daily.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        required=True,
        help="UTC date of arrival",
    )

    command(
        _ingest, stream, landing="folder to watch", table="folder of the table to fill"
    )
    command(
        _alerts,
        stream,
        kafka,
        source="log with the outlier topic",
        table="folder of the tables to fill",
    )

    run = command(_run, data="folder with one <name>.parquet per table")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )

    command(_list)
    return parser
