"""Test KafkaLog against a fake connector that uses the Kafka columns and records its options. No broker is needed."""

import datetime
import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from gaugewatch.feed import feed_and_reconcile
from gaugewatch.operators import messages
from gaugewatch.sources.logs import KafkaLog, open_log, read_client_settings
from gaugewatch.streaming.alert_ingest import FlaggedReadingsWriter, start_alert_ingest
from gaugewatch.streaming.detector import start_detector
from gaugewatch.streaming.runner import Pacing, drain
from tests.awkward_tables import device_id

DEVICE_ID = device_id(1)


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    """Register a fake Kafka connector.

    Reads return the connector's options followed by two readings. Writes create one file per task in the
    directory given as the bootstrap server.
    """

    def make_records(options):
        payloads = [
            json.dumps(options),
            "{}",
            json.dumps({"value": 5, "id": DEVICE_ID}),
        ]
        now = datetime.datetime.now(datetime.UTC)
        headers = [("trace", b"first"), ("trace", b"second")]
        return iter(
            [
                (DEVICE_ID.encode(), text.encode(), "use", 1, n, now, headers)
                for n, text in enumerate(payloads)
            ]
        )

    class OptionsMixin:
        def __init__(self, options):
            self.options = {name.lower(): value for name, value in options.items()}

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return make_records(self.options)

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"done": False}

        def read(self, start):
            return iter([]) if start["done"] else make_records(self.options), {
                "done": True
            }

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            if records := [
                [
                    row.topic,
                    row.key.decode(),
                    row.value.decode(),
                    dict(row.headers).keys(),
                ]
                for row in rows
            ]:
                path = (
                    Path(self.options["kafka.bootstrap.servers"])
                    / f"{uuid.uuid4()}.json"
                )
                path.write_text(json.dumps([self.options, records], default=list))
            return WriterCommitMessage()

    class StreamWriter(OptionsMixin, DataSourceStreamWriter):
        write = Writer.write

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                "headers array<struct<key: string, value: binary>>"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    spark.dataSource.register(Connector)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KafkaLog, "FORMAT", Connector.name())
        yield


def read_sent_records_by_task(output_dir, **settings):
    task_outputs = [json.loads(path.read_text()) for path in output_dir.glob("*.json")]
    assert all(
        options["kafka.enable.idempotence"] == "true" for options, _ in task_outputs
    )
    assert all(
        options[f"kafka.{name}"] == value
        for name, value in settings.items()
        for options, _ in task_outputs
    )
    return [records for _, records in task_outputs]


def test_read_converts_kafka_records_to_messages(spark):
    message = (
        open_log(spark, "kafka://broker.invalid:9092").read(["use", "gen"]).first()
    )
    assert (
        message.topic,
        message.partition_no,
        message.msg_offset,
        message.msg_key,
    ) == ("use", 1, 0, DEVICE_ID.encode())
    assert message.headers == {"trace": "first"}
    options = json.loads(message.payload)
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (options["subscribe"], options["startingoffsets"]) == ("use,gen", "earliest")


def test_each_key_is_sent_by_one_task_and_in_order(spark, tmp_path):
    id_str = F.col("id").cast("string")
    columns = messages.message(
        F.lit("use"), id_str.substr(-1, 1), id_str, {"trace": id_str}
    )
    KafkaLog(spark, str(tmp_path)).publish(
        spark.range(0, 100, numPartitions=5).select(*columns)
    )
    records_by_task = read_sent_records_by_task(tmp_path)
    for key in range(10):
        (key_records,) = filter(
            None,
            (
                [record for record in records if record[1] == str(key)]
                for records in records_by_task
            ),
        )
        assert key_records == [
            ["use", str(key), str(value), ["trace"]] for value in range(key, 100, 10)
        ]


def test_detector_reads_from_and_writes_to_same_cluster(spark, tmp_path):
    cluster_url = f"kafka://{tmp_path}"
    settings = {"pacing": Pacing(max_messages=77), "client": {"retries": "9"}}
    drain(
        start_detector(
            spark, cluster_url, cluster_url, str(tmp_path / "checkpoint"), **settings
        )
    )
    records_by_task = read_sent_records_by_task(tmp_path, retries="9")
    payloads = {
        topic: json.loads(payload)
        for records in records_by_task
        for topic, _, payload, _ in records
    }
    assert payloads["quarantine"]["kafka.retries"] == "9"
    assert (payloads["outliers"]["id"], payloads["outliers"]["stdevRation"]) == (
        DEVICE_ID,
        "Infinity",
    )
    assert (
        payloads["quarantine"]["subscribe"],
        payloads["quarantine"]["maxoffsetspertrigger"],
    ) == ("use", "77")


def test_client_settings_load_from_file_without_overriding_connector_options(
    spark, tmp_path
):
    # The password is made up for the test.
    lines = [
        "# note",
        "retries = 7",
        "sasl.jaas.config=Plain \\",
        '  password="a=b";',
        "key.serializer: Mine",
    ]
    (tmp_path / "client.properties").write_text(
        "\n".join([*lines, "bootstrap.servers=elsewhere"])
    )
    client_settings = read_client_settings(str(tmp_path / "client.properties"))
    assert open_log(
        spark, "kafka://broker.invalid", client=client_settings
    ).options == {
        "kafka.retries": "7",
        "kafka.sasl.jaas.config": 'Plain password="a=b";',
        "kafka.bootstrap.servers": "broker.invalid",
    }


def test_tail_resumes_from_previous_tail_timestamp(spark):
    log = open_log(spark, "kafka://broker.invalid")
    _, cursor = log.tail(["use"], None)
    assert json.loads(log.tail(["use"], cursor)[0].first().payload)[
        "startingtimestamp"
    ] == str(cursor)


def test_alert_ingest_forwards_client_settings_and_quarantines_malformed_messages(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    drain(
        start_alert_ingest(
            spark,
            "kafka://broker.invalid",
            table_path,
            checkpoint,
            client={"retries": "4"},
        )
    )
    quarantined = (
        FlaggedReadingsWriter(spark, table_path)
        .quarantine.read()
        .orderBy("msg_offset")
        .collect()
    )
    assert [(row.msg_key, row.reason) for row in quarantined] == [
        (DEVICE_ID.encode(), "bad_score")
    ] * 3
    assert json.loads(quarantined[0].payload)["kafka.retries"] == "4"


def test_reconciliation_counts_messages_sent_to_connector(spark, tmp_path):
    source = tmp_path / "meter.csv"
    settings_path = tmp_path / "client.properties"
    source.write_text("use\n1\n2\n3\n4\nn/a\n")
    settings_path.write_text("retries=5")
    profiles_df = spark.createDataFrame(
        [(DEVICE_ID, 1.0)], "producer_id string, gain double"
    )
    report_df = feed_and_reconcile(
        spark,
        str(source),
        "use",
        f"kafka://{tmp_path}",
        profiles_df,
        str(settings_path),
    )
    assert report_df.collect() == [("use", DEVICE_ID, 5, 1, 4, 3, 1, False)]
    assert sum(map(len, read_sent_records_by_task(tmp_path, retries="5"))) == 4
