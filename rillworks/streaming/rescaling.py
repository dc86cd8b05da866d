"""A word count over topics that can migrate to a new checkpoint with a different number of state partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rillworks.operators.groups import KeyedAggregator, unit_count
from rillworks.operators.messages import with_text
from rillworks.operators.offsets import (
    TOPIC_PARTITION_KEYS,
    START_OFFSET_COLUMNS,
    filter_from_start_offsets,
)
from rillworks.operators.small_tables import broadcast_if_small, create_empty_table
from rillworks.operators.words import tokenize
from rillworks.sinks import Sink
from rillworks.sinks.base import list_logged_batch_ids
from rillworks.sources import FileSource
from rillworks.storage import Folder
from rillworks.streaming.deliveries import UNLIMITED_FILES
from rillworks.streaming.job import StreamJob

_STATE_COLUMNS = f"word string, count bigint, {START_OFFSET_COLUMNS}"
_STATE_TOTALS = KeyedAggregator(
    ["word", *TOPIC_PARTITION_KEYS], sums=["count"], maxima=["start_offset"]
)


@dataclass(frozen=True)
class RescalableWordCount:
    """A word count that rescales by migrating its state, since Spark cannot repartition an existing checkpoint.

    The state holds each topic partition's next offset alongside the counts, so both always reflect the same batch.
    Migration copies both to the new checkpoint, whose first batch loads them. The old one is then no longer needed.
    """

    spark: SparkSession
    checkpoint: str
    state_partitions: int

    def job(self, records_df: DataFrame, sink: Sink) -> StreamJob:
        """Build a job that emits each ``word`` whose ``count`` changed, skipping records counted before a migration."""
        start_offsets_df = broadcast_if_small(self.carried_offsets())
        unprocessed_df = with_text(
            filter_from_start_offsets(records_df, start_offsets_df)
        )
        initial_state_source = FileSource(
            self._carried().path,
            StructType.fromDDL(_STATE_COLUMNS),
            UNLIMITED_FILES,
            "parquet",
        )
        state_df = _STATE_TOTALS(
            initial_state_source.read(self.spark, self.checkpoint)
            .unionByName(
                tokenize(unprocessed_df, "text").withColumn("count", unit_count()),
                allowMissingColumns=True,
            )
            .unionByName(
                unprocessed_df.select(
                    *TOPIC_PARTITION_KEYS, (col("msg_offset") + 1).alias("start_offset")
                ),
                allowMissingColumns=True,
            )
        )
        counts_df = state_df.filter(col("start_offset").isNull()).select(
            "word", "count"
        )
        return StreamJob(
            counts_df,
            sink,
            self.checkpoint,
            "update",
            state_partitions=self.state_partitions,
        )

    def moved_to(self, checkpoint: str, state_partitions: int) -> RescalableWordCount:
        """Migrate the word count to a new checkpoint. Stop the job first, and give the migrated job a new output."""
        migrated = RescalableWordCount(self.spark, checkpoint, state_partitions)
        if migrated._has_logged("offsets") or Folder(self.spark, checkpoint).finished(
            "carried"
        ):
            raise ValueError("a count can move only to a checkpoint that is not in use")
        migrated._carried(self._state().drop("state_partition"))
        return migrated

    def counts(self) -> DataFrame:
        """Return each ``word`` with its ``count`` and ``state_partition`` (null until a batch has committed)."""
        return (
            self._state()
            .filter(col("word").isNotNull())
            .select("word", "count", "state_partition")
        )

    def carried_offsets(self) -> DataFrame:
        """Return each topic partition's next offset at migration. Start a source there to avoid rereading records."""
        return (
            self._read_carried()
            .filter(col("start_offset").isNotNull())
            .select(*TOPIC_PARTITION_KEYS, "start_offset")
        )

    def _state(self) -> DataFrame:
        if not self._has_logged("commits"):
            return self._read_carried().withColumn(
                "state_partition", lit(None).cast("int")
            )
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        columns = (
            "key.word",
            "value.sum",
            "key.topic",
            "key.partition_no",
            "value.max",
            "partition_id",
        )
        return state_df.select(*columns).toDF(
            "word", "count", *TOPIC_PARTITION_KEYS, "start_offset", "state_partition"
        )

    def _has_logged(self, log_name: str) -> bool:
        return bool(
            list_logged_batch_ids(Folder(self.spark, self.checkpoint) / log_name)
        )

    def _carried(self, state_df: DataFrame | None = None) -> Folder:
        state_df = (
            create_empty_table(self.spark, _STATE_COLUMNS)
            if state_df is None
            else state_df
        )
        return (Folder(self.spark, self.checkpoint) / "carried").write_once(
            state_df.write.parquet
        )

    def _read_carried(self) -> DataFrame:
        return self.spark.read.schema(_STATE_COLUMNS).parquet(self._carried().path)
