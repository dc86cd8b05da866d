"""Sources that replay recorded Parquet data as streams, for reproducible test runs and backfills."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from rillworks.arguments import parse_name_list, require_arguments, require_integer
from rillworks.operators import offsets
from rillworks.operators.messages import ARCHIVE_COLUMNS, to_kafka_schema
from rillworks.operators.small_tables import broadcast_if_small, create_small_table
from rillworks.sources.base import Source
from rillworks.sources.kafka import PartitionOffsets, parse_starting_offsets
from rillworks.storage import Folder

TICK_COLUMNS = "tick bigint, tick_ts timestamp"

_BATCH_BYTES_PER_CORE = 512 * 2**20
_MIN_ROWS_PER_SLICE = 20_000
_MIN_BYTES_PER_REPARTITION_TASK = 128 * 2**10
_LARGE_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class RecordedTable(Source):
    """Streams a Parquet file or directory, optionally filtered by ``where``, in about ``batches`` or more batches.

    ``columns`` declares the schema in DDL; if omitted, the schema is read from the files. The table is read in
    place, in micro-batches sized to give each core a few tasks. Only a table with fewer files than ``batches`` is
    first split into smaller files, which are stored in the checkpoint directory.

    ``spread`` is intended for jobs with expensive per-row processing. It repartitions a table that has too few row
    groups to use the available cores, and has no effect otherwise.
    """

    path: str
    batches: int = 1
    where: Column | str | None = None
    columns: str | None = None
    spread: bool = False

    def __post_init__(self) -> None:
        require_arguments(path=self.path)
        require_integer("batches", self.batches, minimum=1)

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        table_df = self._whole(spark)
        input_path = self._files_to_stream(table_df, checkpoint)
        total_bytes = input_path.total_bytes()
        # Files are not split across batches; half a batch of headroom keeps the remainders from adding an extra batch.
        bytes_per_batch = (
            math.ceil(total_bytes / (self.batches - 0.5))
            if self.batches > 1
            else math.inf
        )
        reader = spark.readStream.schema(table_df.schema).option(
            "maxBytesPerTrigger", min(bytes_per_batch, _batch_bytes(spark))
        )
        # Spark can stream a single file only if its path is a glob pattern.
        pattern = (
            input_path.parent / f"{{{input_path.name}}}"
            if input_path.is_file()
            else input_path
        )
        stream_df = self._selected(reader.parquet(pattern.path))
        return (
            _repartition_if_needed(stream_df, table_df, total_bytes)
            if self.spread
            else stream_df
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the same rows as :meth:`read`, as a batch DataFrame."""
        return self._selected(self._whole(spark))

    def batch_count(self, spark: SparkSession) -> int:
        """Estimate the number of micro-batches needed to stream the table on this cluster."""
        return max(
            self.batches,
            math.ceil(Folder(spark, self.path).total_bytes() / _batch_bytes(spark)),
        )

    def _whole(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.columns) if self.columns else spark.read
        ).parquet(self.path)

    def _selected(self, df: DataFrame) -> DataFrame:
        return df if self.where is None else df.filter(self.where)

    def _files_to_stream(self, table_df: DataFrame, checkpoint: str) -> Folder:
        slices_dir = (
            _recording_checkpoint_folder(
                table_df.sparkSession, checkpoint, self.path, self.where
            )
            / "slices"
        )
        if slices_dir.exists() or (
            self.batches > 1 and len(table_df.inputFiles()) < self.batches
        ):
            return slices_dir.write_once(
                lambda path: self._write_slices(self._selected(table_df), path)
            )
        return Folder(table_df.sparkSession, self.path)

    def _write_slices(self, df: DataFrame, path: str) -> None:
        rows_per_batch = max(math.ceil(df.count() / self.batches), 1)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        files_per_batch = min(
            num_cores, math.ceil(rows_per_batch / _MIN_ROWS_PER_SLICE)
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)


@dataclass(frozen=True)
class RecordedRate(Source):
    """Emulates a rate source by replaying a table with ``tick`` and ``tick_ts`` columns."""

    path: str
    batches: int = 1
    spread: bool = False

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self._renamed(self._table.read(spark, checkpoint))

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the same rows as :meth:`read`, as a batch DataFrame."""
        return self._renamed(self._table.snapshot(spark))

    @property
    def _table(self) -> RecordedTable:
        return RecordedTable(
            self.path, self.batches, columns=TICK_COLUMNS, spread=self.spread
        )

    @staticmethod
    def _renamed(ticks_df: DataFrame) -> DataFrame:
        return ticks_df.select("tick_ts", "tick").toDF("timestamp", "value")


@dataclass(frozen=True)
class RecordedTopics(Source):
    """Emulates a Kafka source by replaying archived records with the Kafka source schema.

    ``subscribe`` lists exact topic names; None subscribes to all topics. ``starting_offsets`` and
    ``fail_on_data_loss`` behave as they do for Kafka, and the offsets may also be a DataFrame of ``topic``,
    ``partition_no`` and ``start_offset``. A partition without an entry is read from its earliest offset. The first
    run resolves the starting offsets and persists them in the checkpoint directory, and restarts reuse them.
    """

    path: str
    subscribe: str | Sequence[str] | None
    starting_offsets: str | PartitionOffsets | DataFrame
    fail_on_data_loss: bool = True
    batches: int = 1

    def __post_init__(self) -> None:
        require_arguments(path=self.path)
        if self.subscribe is not None:
            require_arguments(subscribe=parse_name_list(self.subscribe))
        if not isinstance(self.starting_offsets, DataFrame):
            parse_starting_offsets(self.starting_offsets)

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        offsets_df = self._start_positions(spark, checkpoint)
        df = self._table.read(spark, checkpoint)
        return to_kafka_schema(
            df
            if offsets_df is None
            else offsets.filter_from_start_offsets(df, offsets_df)
        )

    def skipped(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the subscribed records before the starting offsets, which :meth:`read` skips, as a batch DataFrame."""
        offsets_df = self._start_positions(spark, checkpoint)
        df = self._table.snapshot(spark)
        return to_kafka_schema(
            df.limit(0)
            if offsets_df is None
            else offsets.filter_before_start_offsets(df, offsets_df)
        )

    @property
    def _subscribed(self) -> Column:
        return (
            lit(True)
            if self.subscribe is None
            else col("topic").isin(parse_name_list(self.subscribe))
        )

    @property
    def _table(self) -> RecordedTable:
        return RecordedTable(self.path, self.batches, self._subscribed, ARCHIVE_COLUMNS)

    def _start_positions(
        self, spark: SparkSession, checkpoint: str
    ) -> DataFrame | None:
        """Return the first run's starting offset for each partition, or None if it read from the beginning."""
        offsets_dir = (
            _recording_checkpoint_folder(spark, checkpoint, self.path, self._subscribed)
            / "start"
        )
        committed_dir = offsets_dir.write_once(
            lambda path: self._write_start_positions(spark, path)
        )
        if not committed_dir.glob("part-*"):
            return None
        return broadcast_if_small(
            spark.read.schema(offsets.START_OFFSET_COLUMNS).parquet(committed_dir.path)
        )

    def _write_start_positions(self, spark: SparkSession, path: str) -> None:
        start_offsets = self.starting_offsets
        if not isinstance(start_offsets, DataFrame):
            start_offsets = parse_starting_offsets(start_offsets)
        if start_offsets == "earliest":
            return
        ranges_df = offsets.get_offset_ranges(self._table.snapshot(spark))
        if start_offsets == "latest":
            start_offsets = ranges_df.select(
                *offsets.TOPIC_PARTITION_KEYS, lit(offsets.LATEST).alias("start_offset")
            )
        elif isinstance(start_offsets, dict):
            rows = [
                (topic, partition_no, offset)
                for topic, partition_offsets in start_offsets.items()
                for partition_no, offset in partition_offsets.items()
            ]
            start_offsets = create_small_table(
                spark, rows, offsets.START_OFFSET_COLUMNS
            )
        report_df = offsets.check_start_offsets(
            ranges_df, start_offsets.filter(self._subscribed), self.fail_on_data_loss
        )
        offsets.resolve_start_offsets(report_df).write.parquet(path)


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _repartition_if_needed(
    stream_df: DataFrame, table_df: DataFrame, total_bytes: int
) -> DataFrame:
    num_cores = table_df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_REPARTITION_TASK)
    if target_partitions < 2 or total_bytes > num_cores * _LARGE_ROW_GROUP_BYTES:
        return stream_df
    non_empty_partitions = table_df.select(spark_partition_id()).distinct().count()
    return (
        stream_df.repartition(target_partitions)
        if target_partitions >= 2 * non_empty_partitions
        else stream_df
    )


def _recording_checkpoint_folder(
    spark: SparkSession, checkpoint: str, path: str, predicate: Column | str | None
) -> Folder:
    """Return the checkpoint subdirectory for a given recording path and filter predicate."""
    return (
        Folder(spark, checkpoint)
        / "recordings"
        / uuid5(NAMESPACE_URL, f"{path} {predicate}").hex
    )
