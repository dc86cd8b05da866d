"""Tests for source and sink lookup by name and for connector options."""

import json

import pytest
from pyspark.errors import AnalysisException

from rillworks import copy, sink, source
from rillworks.sinks import Catalog, ConsoleSink, FileSink, KafkaSink, TableSink
from rillworks.sources import KafkaSource, RateSource
from rillworks.sources.files import TEXT_SCHEMA
from tests.support import Inbox

# Dummy credentials; no such account exists.
SASL_OPTIONS = {"sasl.jaas.config": "password=made-up-secret"}


def test_connector_names_are_case_insensitive():
    assert source("RATE", rows_per_second=5) == RateSource(5)
    assert sink("Console") == ConsoleSink(rows_shown=20, truncate=True)
    assert sink("File", path="out") == FileSink("out", format="text")
    assert sink("ICEBERG", table="db.counts") == TableSink(
        "db.counts", format="iceberg"
    )


@pytest.mark.parametrize(
    ("build", "name", "message"),
    [
        (source, "pigeon", "unknown source pigeon"),
        (sink, "pigeon", "unknown sink pigeon"),
        (source, "console", "console cannot be used as a source"),
        (source, "iceberg", "iceberg cannot be used as a source"),
        (sink, "rate", "rate cannot be used as a sink"),
    ],
)
def test_rejects_unknown_or_unsupported_sources_and_sinks(build, name, message):
    with pytest.raises(ValueError, match=message):
        build(name)


@pytest.mark.parametrize(
    ("build", "name", "options"),
    [
        (
            source,
            "file",
            {"path": "in", "schema": TEXT_SCHEMA, "max_files_per_trigger": 1},
        ),
        (
            source,
            "kafka",
            {
                "bootstrap_servers": "broker:9092",
                "subscribe": "a",
                "starting_offsets": "latest",
            },
        ),
        (source, "rate", {"rows_per_second": 1}),
        (sink, "file", {"path": "out"}),
        (sink, "kafka", {"bootstrap_servers": "broker:9092", "topic": "a"}),
        (sink, "table", {"table": "counts"}),
    ],
)
def test_rejects_missing_blank_or_unknown_options(build, name, options):
    build(name, **options)
    for required_key in options:
        other_options = {
            key: value for key, value in options.items() if key != required_key
        }
        for invalid_options in (other_options, {**other_options, required_key: " "}):
            with pytest.raises(ValueError, match=required_key):
                build(name, **invalid_options)
    with pytest.raises(ValueError, match="colour"):
        build(name, **options, colour="blue")


@pytest.mark.parametrize(
    "schema",
    ["value string", "{}", "[]", '{"type": "struct", "fields": [{"name": "a"}]}'],
)
def test_rejects_invalid_schema_json(schema):
    with pytest.raises(ValueError, match="schema JSON"):
        source("file", path="in", schema=schema, max_files_per_trigger=1)


@pytest.mark.parametrize("rate", [0, 1.5, "100", True])
def test_rate_must_be_positive_integer(rate):
    with pytest.raises(ValueError, match="rows_per_second"):
        RateSource(rate)


def test_kafka_source_options():
    kafka_source = KafkaSource(
        "b1:9092,b2:9092",
        ["chat", "notes"],
        {"chat": {0: 2**33, 1: -2}},
        max_offsets_per_trigger=7,
        client_options=SASL_OPTIONS,
    )
    assert kafka_source.reader_options() == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "kafka.sasl.jaas.config": "password=made-up-secret",
        "subscribe": "chat,notes",
        "startingOffsets": json.dumps({"chat": {"0": 2**33, "1": -2}}),
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "7",
    }
    options = KafkaSource(
        "b:1", "a, b", "Earliest", fail_on_data_loss=False
    ).reader_options()
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["failOnDataLoss"],
    ) == ("a,b", "earliest", "false")


def test_kafka_sink_options():
    assert KafkaSink("b:9092", "out", {"acks": "all"}).writer_options() == {
        "kafka.bootstrap.servers": "b:9092",
        "kafka.acks": "all",
        "topic": "out",
    }


@pytest.mark.parametrize(
    "offsets", ["yesterday", "[1]", '{"a": 1}', '{"a": {"x": 1}}', '{"a": {"0": -3}}']
)
def test_rejects_invalid_starting_offsets(offsets):
    with pytest.raises(ValueError, match="starting_offsets"):
        KafkaSource("b:1", "a", offsets)


def test_client_options_are_not_leaked(spark, tmp_path, checkpoint, capfd):
    kafka_source = KafkaSource("b:1", "a", "latest", client_options=SASL_OPTIONS)
    kafka_sink = KafkaSink("b:1", "a", SASL_OPTIONS)
    with pytest.raises(ValueError) as exc_info:
        source("kafka", client_options=SASL_OPTIONS)
    reprs = [
        repr(kafka_source),
        repr(copy(spark, Inbox(tmp_path).source(), kafka_sink, checkpoint=checkpoint)),
    ]
    assert "made-up-secret" not in "".join(
        [*reprs, str(exc_info.value), *capfd.readouterr()]
    )


def test_missing_kafka_connector_raises(spark, tmp_path, checkpoint):
    with pytest.raises(AnalysisException, match="kafka"):
        KafkaSource("b:1", "a", "latest").read(spark, checkpoint)
    with pytest.raises(AnalysisException, match="kafka"):
        copy(
            spark,
            Inbox(tmp_path).source(),
            KafkaSink("b:1", "a"),
            checkpoint=checkpoint,
        ).drain()


def test_catalog_settings():
    assert Catalog("lake", "Hadoop", warehouse="hdfs:///lake").settings() == {
        "spark.sql.catalog.lake": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.lake.type": "hadoop",
        "spark.sql.catalog.lake.warehouse": "hdfs:///lake",
    }
    assert Catalog(
        "shop", "hive", uri="thrift://meta.example:9083", implementation="my.Catalog"
    ).settings() == {
        "spark.sql.catalog.shop": "my.Catalog",
        "spark.sql.catalog.shop.type": "hive",
        "spark.sql.catalog.shop.uri": "thrift://meta.example:9083",
    }


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"type": "hadoop", "uri": "thrift://meta.example"}, "needs a warehouse"),
        ({"type": "hive", "warehouse": "/lake"}, "needs a uri"),
        ({"type": "drawer", "warehouse": "/lake"}, "hadoop, hive"),
    ],
)
def test_rejects_invalid_catalog_settings(settings, message):
    with pytest.raises(ValueError, match=message):
        Catalog("lake", **settings)


def test_catalog_is_registered_before_table_write(spark, tmp_path, checkpoint):
    session = spark.newSession()
    catalog = Catalog(
        "lake",
        "hadoop",
        warehouse=str(tmp_path / "lake"),
        implementation="no.such.Catalog",
    )
    table_sink = TableSink("lake.db.lines", catalog=catalog)
    with pytest.raises(Exception, match="no.such.Catalog"):
        copy(
            session, Inbox(tmp_path).source(), table_sink, checkpoint=checkpoint
        ).drain()
    with pytest.raises(
        ValueError, match="already defines spark.sql.catalog.lake.warehouse"
    ):
        Catalog(
            "lake", "hadoop", warehouse="/elsewhere", implementation="no.such.Catalog"
        ).register(session)


def test_kafka_source_accepts_wildcard_subscription_and_offsets_dataframe(spark):
    offsets_df = spark.sql(
        "VALUES ('a', 0, 5L), ('a', 1, -2L) AS starts(topic, partition_no, start_offset)"
    )
    options = KafkaSource("b:1", None, offsets_df).reader_options()
    assert "subscribe" not in options
    assert (options["subscribePattern"], options["startingOffsets"]) == (
        ".*",
        '{"a": {"0": 5, "1": -2}}',
    )
