"""Sinks that publish rows as unkeyed messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillworks.arguments import validate_choice, require_arguments
from rillworks.operators.messages import encode_json
from rillworks.operators.small_tables import create_empty_table
from rillworks.sinks.base import RunOptions, Sink
from rillworks.sinks.files import FileSink
from rillworks.sources.kafka import KAFKA_FORMAT, build_client_options


@dataclass(frozen=True)
class TopicSink(Sink):
    """Base class for message sinks.

    Set ``encoding`` to ``json`` to serialize the whole row as a JSON object, or ``raw`` to send its ``value`` as bytes.
    """

    encoding: str = field(default="json", kw_only=True)

    def __post_init__(self) -> None:
        validate_choice("encoding", self.encoding, ("json", "raw"))

    def messages(self, df: DataFrame) -> DataFrame:
        """Serialize each row's payload into the binary ``value`` column."""
        payload_df = encode_json(df) if self.encoding.lower() == "json" else df
        return payload_df.withColumn("value", col("value").cast("binary"))


@dataclass(frozen=True)
class KafkaSink(TopicSink):
    """Publishes rows to a Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    ``client_options`` are producer settings such as ``security.protocol``. They are never displayed or logged.
    """

    bootstrap_servers: str
    topic: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        require_arguments(bootstrap_servers=self.bootstrap_servers, topic=self.topic)

    def writer_options(self) -> dict[str, str]:
        return {
            **build_client_options(self.bootstrap_servers, self.client_options),
            "topic": self.topic,
        }

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        writer = run_options.writer(self.messages(df).select("value"))
        return writer.format(KAFKA_FORMAT).options(**self.writer_options()).start()


@dataclass(frozen=True)
class MessageFolderSink(TopicSink):
    """Simulates a topic without a broker by appending the same payloads to Parquet files.

    Raw messages retain the other input columns, so a test run can trace each message back to its source row.
    """

    path: str

    def __post_init__(self) -> None:
        super().__post_init__()
        require_arguments(path=self.path)

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        return FileSink(self.path, "parquet").start(self.messages(df), run_options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the messages with ``value`` cast to string. Outside append mode, ``batch_id`` gives their order."""
        storage_schema = self.messages(create_empty_table(spark, schema)).schema
        return (
            FileSink(self.path, "parquet")
            .read(spark, storage_schema)
            .withColumn("value", col("value").cast("string"))
        )
