"""Kafka streaming source."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rillworks.arguments import parse_name_list, require_arguments, require_integer
from rillworks.operators.offsets import EARLIEST
from rillworks.sources.base import Source

KAFKA_FORMAT = "kafka"

PartitionOffsets = Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class KafkaSource(Source):
    """Subscribes to topics and streams their raw records. Requires Spark's Kafka connector on the classpath.

    ``subscribe`` lists exact topic names; None subscribes to all topics. ``starting_offsets`` is earliest, latest,
    or an offset for every partition (-2 for earliest, -1 for latest), given as a mapping or JSON keyed by topic, or
    as a DataFrame of ``topic``, ``partition_no`` and ``start_offset``. It applies only to the first run; restarts
    resume from the checkpoint.
    ``client_options`` are consumer settings such as ``security.protocol``. They are never shown or logged.
    ``min_partitions`` distributes a micro-batch across that many tasks, which splits up skewed partitions.
    """

    bootstrap_servers: str
    subscribe: str | Sequence[str] | None
    starting_offsets: str | PartitionOffsets | DataFrame
    fail_on_data_loss: bool = True
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_arguments(bootstrap_servers=self.bootstrap_servers)
        if self.subscribe is not None:
            require_arguments(subscribe=parse_name_list(self.subscribe))
        if not isinstance(self.starting_offsets, DataFrame):
            parse_starting_offsets(self.starting_offsets)
        for name in ("max_offsets_per_trigger", "min_partitions"):
            if getattr(self, name) is not None:
                require_integer(name, getattr(self, name), minimum=1)

    def reader_options(self) -> dict[str, str]:
        offsets = parse_starting_offsets(self.starting_offsets)
        subscription = (
            {"subscribe": ",".join(parse_name_list(self.subscribe))}
            if self.subscribe
            else {"subscribePattern": ".*"}
        )
        limits = {
            "maxOffsetsPerTrigger": self.max_offsets_per_trigger,
            "minPartitions": self.min_partitions,
        }
        return {
            **build_client_options(self.bootstrap_servers, self.client_options),
            **subscription,
            "startingOffsets": (
                offsets if isinstance(offsets, str) else json.dumps(offsets)
            ),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **{name: str(limit) for name, limit in limits.items() if limit is not None},
        }

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return (
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self.reader_options())
            .load()
        )


def build_client_options(
    bootstrap_servers: str, client_options: Mapping[str, str]
) -> dict[str, str]:
    """Return the Kafka client settings with the ``kafka.`` prefix that Spark's connector requires."""
    settings = {**client_options, "bootstrap.servers": bootstrap_servers}
    return {f"kafka.{name}": value for name, value in settings.items()}


def parse_starting_offsets(
    offsets: str | PartitionOffsets | DataFrame,
) -> str | dict[str, dict[int, int]]:
    """Return "earliest", "latest", or validated offsets keyed by topic and partition."""
    require_arguments(starting_offsets=offsets)
    if isinstance(offsets, DataFrame):
        # Safe to collect: the row count is bounded by the Kafka partitions, which Spark lists for every batch anyway.
        partition_offsets, offsets = (
            offsets.select("topic", "partition_no", "start_offset").collect(),
            {},
        )
        for topic, partition_no, offset in partition_offsets:
            offsets.setdefault(topic, {})[partition_no] = offset
    if isinstance(offsets, str) and offsets.strip().lower() in ("earliest", "latest"):
        return offsets.strip().lower()
    try:
        topics = json.loads(offsets) if isinstance(offsets, str) else offsets
        parsed = {
            topic: {
                int(partition_no): offset
                for partition_no, offset in partition_offsets.items()
            }
            for topic, partition_offsets in topics.items()
        }
    except (AttributeError, ValueError) as error:
        raise ValueError(
            "starting_offsets must be earliest, latest or offsets by topic and partition"
        ) from error
    for partition_offsets in parsed.values():
        for offset in partition_offsets.values():
            require_integer("each of starting_offsets", offset, minimum=EARLIEST)
    return parsed
