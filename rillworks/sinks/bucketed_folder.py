"""A merged folder that preserves the partitioning of a streaming aggregation to avoid a shuffle on merge."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillworks.sinks.catalog import quoted
from rillworks.sinks.merged_folder import MergeFunction, MergedFolder, MergedSegment
from rillworks.storage import Folder
from rillworks.streaming.settings import session_settings

_LAYOUT_FILE = "_BUCKETS"

# Spark uses two hash tables per task to merge a bucket, so each bucket is half the size of a shuffle partition.
_BUCKETS_PER_PARTITION = 2
# Per-bucket share of 128 MiB, Spark's default size for both a row group and an input partition.
_BUCKET_BYTES = 128 * 2**20 // _BUCKETS_PER_PARTITION
# Allow more concurrent file writers than buckets per task so that Spark skips the sort before writing.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_BUCKETS_PER_PARTITION + 1)
}


class BucketedFolder(MergedFolder):
    """Buckets each batch by ``keys`` so that a single task reads and merges all versions of a key.

    Intended for batches already partitioned by ``keys``, such as aggregation output. Other batches give the same
    result but produce many more files. Each segment records its bucket layout. Merging falls back to a shuffle if
    the layouts differ, or if the buckets are large and the reader's shuffle partitions would give smaller tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeFunction,
        keys: Sequence[str],
        **settings,
    ) -> None:
        super().__init__(spark, path, schema, merge, **settings)
        self._keys = list(keys)
        self._batch_partitions = 1

    def add(self, df: DataFrame, batch_id: int) -> None:
        self._batch_partitions = max(df.rdd.getNumPartitions(), 1)
        super().add(df, batch_id)

    def _write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        num_buckets = _BUCKETS_PER_PARTITION * self._batch_partitions
        data_dir = Folder(spark, path)
        writer = df.write.bucketBy(num_buckets, *self._keys).option(
            "parquet.block.size", _BUCKET_BYTES
        )
        with _temporary_table_name(spark) as table, session_settings(
            spark, _UNSORTED_WRITE_SETTINGS
        ):
            writer.options(**self._file_settings).saveAsTable(
                table, self._format, path=data_dir.qualified_path
            )
        (data_dir / _LAYOUT_FILE).write_bytes(
            json.dumps({"keys": self._keys, "buckets": num_buckets}).encode()
        )

    def _load(self, segments: Sequence[MergedSegment]) -> DataFrame:
        num_buckets = self._usable_buckets(segments) if len(segments) > 1 else None
        if not num_buckets:
            return super()._load(segments)
        spark = self._root.spark
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({self._schema.toNullable().toDDL()}) USING {self._format} "
                f"CLUSTERED BY ({', '.join(map(quoted, self._keys))}) INTO {num_buckets} BUCKETS LOCATION ?",
                [Folder(spark, self._pattern(segments)).qualified_path],
            )
            return spark.read.options(**self._file_settings).table(table)

    @property
    def _format(self) -> str:
        return self._file_settings["format"]

    def _usable_buckets(self, segments: Sequence[MergedSegment]) -> int | None:
        num_buckets, *other_counts = {
            self._recorded_buckets(segment) for segment in segments
        }
        if other_counts or not num_buckets:
            return None
        if num_buckets >= _BUCKETS_PER_PARTITION * int(
            self._root.spark.conf.get("spark.sql.shuffle.partitions")
        ):
            return num_buckets
        return (
            num_buckets
            if sum(s.files.total_bytes() for s in segments)
            <= num_buckets * _BUCKET_BYTES
            else None
        )

    def _recorded_buckets(self, segment: MergedSegment) -> int | None:
        layout_file = segment.files / _LAYOUT_FILE
        layout = json.loads(layout_file.read_bytes()) if layout_file.exists() else {}
        return int(layout["buckets"]) if layout.get("keys") == self._keys else None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files.

    Spark supports bucketing only for catalog tables.
    """
    table = f"spark_catalog.default.rillworks_buckets_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
