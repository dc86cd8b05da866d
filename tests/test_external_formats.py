"""Test the options and rows passed to the Kafka and Iceberg connectors, using a fake Python data source."""

import json
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from rillworks import copy, generate_messages, sink, source, word_count
from tests.support import Inbox, monday_plus, make_df, make_record

FAKE_FORMAT = "stand_in"
KAFKA_SOURCE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def stand_in(records: list[tuple]) -> type[DataSource]:
    """Build a data source that streams ``records`` once and saves the options and rows it receives as JSON.

    The ``path`` or ``kafka.bootstrap.servers`` option is used as the output directory. The classes are local so that
    they are pickled by value and Spark's Python workers do not need to import the tests.
    """

    def record_call(options: dict, kind: str, content: object) -> None:
        folder = Path(options.get("path") or options["kafka.bootstrap.servers"])
        (folder / f"{kind}-{uuid4().hex}").write_text(
            json.dumps(content, default=lambda value: bytes(value).decode())
        )

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter(records[start["sent"] :]), {"sent": len(records)}

    class Writer(DataSourceStreamWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            for row in iterator:
                record_call(self.options, "row", row.asDict())
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return FAKE_FORMAT

        def schema(self):
            return KAFKA_SOURCE_SCHEMA

        def simpleStreamReader(self, schema):
            record_call(self.options, "reader", dict(self.options))
            return Reader()

        def streamWriter(self, schema, overwrite):
            record_call(self.options, "writer", dict(self.options))
            return Writer(dict(self.options))

    return FakeDataSource


@pytest.fixture(scope="module", autouse=True)
def stand_in_for_kafka(spark):
    spark.dataSource.register(stand_in([make_record("chat", 7, "hi hi", key=b"k")]))
    with pytest.MonkeyPatch.context() as patch:
        for module in ("rillworks.sources.kafka", "rillworks.sinks.topics"):
            patch.setattr(f"{module}.KAFKA_FORMAT", FAKE_FORMAT)
        yield


def read_recorded_calls(folder: Path, kind: str) -> list[dict]:
    return [json.loads(file.read_text()) for file in folder.glob(f"{kind}-*")]


def test_topic_copy_isolates_consumer_and_producer_options(spark, tmp_path, checkpoint):
    broker = {"bootstrap_servers": str(tmp_path)}
    kafka_source = source(
        "kafka",
        **broker,
        subscribe="chat",
        starting_offsets="earliest",
        client_options={"a.b": "1"},
    )
    kafka_sink = sink("kafka", **broker, topic="relay", client_options={"acks": "all"})
    copy(spark, kafka_source, kafka_sink, checkpoint=checkpoint).run_until(
        lambda batches: batches.input_rows > 0
    )

    reader = read_recorded_calls(tmp_path, "reader")[0]
    writer = read_recorded_calls(tmp_path, "writer")[0]
    assert (reader["subscribe"], reader["kafka.a.b"], reader.get("kafka.acks")) == (
        "chat",
        "1",
        None,
    )
    assert (writer["topic"], writer["kafka.acks"], writer.get("kafka.a.b")) == (
        "relay",
        "all",
        None,
    )
    expected_envelope = (
        '{"key":"aw==","value":"aGkgaGk=","topic":"chat","partition":0,"offset":7,'
        '"timestamp":"2025-03-03T00:00:00.000Z","timestampType":0}'
    )
    assert read_recorded_calls(tmp_path, "row") == [{"value": expected_envelope}]


def test_generated_messages_are_published_without_key_or_envelope(
    spark, tmp_path, checkpoint
):
    ticks = Inbox(tmp_path, "timestamp timestamp, value bigint")
    ticks.land_rows((monday_plus(), 0))
    corpus = make_df(spark, [(1, " a line ")], "line_no bigint, line_text string")
    kafka_sink = sink("kafka", bootstrap_servers=str(tmp_path), topic="lines")
    generate_messages(
        spark,
        kafka_sink,
        corpus=corpus,
        ticks=ticks.source("parquet"),
        checkpoint=checkpoint,
    ).drain()
    assert read_recorded_calls(tmp_path, "row") == [{"value": "a line"}]


def test_table_format_receives_options_and_word_counts(spark, tmp_path, checkpoint):
    inbox = Inbox(tmp_path)
    inbox.land_text("a a\n")
    table_sink = sink(
        "table",
        table=str(tmp_path),
        format=FAKE_FORMAT,
        options={"fanout-enabled": "true"},
    )
    word_count(
        spark,
        inbox.source(),
        table_sink,
        text_expression="value",
        checkpoint=checkpoint,
    ).drain()
    assert read_recorded_calls(tmp_path, "writer")[0]["fanout-enabled"] == "true"
    assert read_recorded_calls(tmp_path, "row") == [{"word": "a", "count": 2}]
