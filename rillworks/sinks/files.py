"""File-based sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rillworks.arguments import parse_name_list, require_arguments
from rillworks.operators.small_tables import create_empty_table
from rillworks.sinks.base import RunOptions, Sink, list_logged_batch_ids
from rillworks.storage import Folder

# Options for JSON and CSV, which truncate timestamps to milliseconds by default.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Options that round-trip strings through CSV unchanged. Empty strings are still read back as null.
LOSSLESS_CSV_OPTIONS = {
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_COMMIT_LOG = "_spark_metadata"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class FileSink(Sink):
    """Appends each row to a directory exactly once, in any file format that Spark supports.

    ``options`` are passed to both the writer and the reader. Files are immutable, so update and complete modes
    write one directory per batch using :class:`BatchFolderSink`.
    """

    path: str
    format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: str | Sequence[str] = ()

    def __post_init__(self) -> None:
        require_arguments(path=self.path, format=self.format)

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        partition_cols = parse_name_list(self.partition_by)
        if run_options.output_mode != "append":
            if partition_cols:
                raise ValueError(
                    "partition_by needs append mode; other modes write one folder per batch"
                )
            return self._by_batch().start(df, run_options)
        validate_writable_schema(df.drop(*partition_cols).schema, self.format)
        claim_file_sink_folder(Folder(df.sparkSession, self.path), run_options)
        writer = run_options.writer(df).format(self.format).options(**self.options)
        return writer.partitionBy(*partition_cols).start(self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not has_file_sink_log(Folder(spark, self.path)):
            return self._by_batch().read(spark, schema)
        return (
            spark.read.format(self.format)
            .schema(schema)
            .options(**self.options)
            .load(self.path)
        )

    def _by_batch(self) -> BatchFolderSink:
        return BatchFolderSink(self.path, self.format, self.options)


@dataclass(frozen=True)
class BatchFolderSink(Sink):
    """Writes each batch to ``path/batch_id=N``. A replayed batch overwrites its own directory."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_arguments(path=self.path, format=self.format)

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        validate_writable_schema(df.schema, self.format)
        self.claim(df.sparkSession, run_options)
        return run_options.writer(df).foreachBatch(self.write).start()

    def claim(self, spark: SparkSession, run_options: RunOptions) -> None:
        """Refuse to replace the batches of another checkpoint."""
        run_options.require_own_output(Folder(spark, self.path), self.batch_ids(spark))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = batch_df.write.format(self.format).options(
            **{**self.options, **_SUCCESS_MARKER_OPTIONS}
        )
        writer.mode("overwrite").save(self._folder(batch_id))

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = Folder(spark, self.path).glob("batch_id=*/_SUCCESS")
        return sorted(
            int(marker.parent.name.removeprefix("batch_id=")) for marker in markers
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed batches, with an additional ``batch_id`` column."""
        return self._read(spark, schema, self.batch_ids(spark))

    def read_last(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the latest batch, which holds the current result in complete mode."""
        return self._read(spark, schema, self.batch_ids(spark)[-1:]).drop("batch_id")

    def _read(
        self, spark: SparkSession, schema: StructType, batch_ids: Sequence[int]
    ) -> DataFrame:
        read_schema = StructType([*schema, StructField("batch_id", LongType())])
        if not batch_ids:
            return create_empty_table(spark, read_schema)
        reader = (
            spark.read.format(self.format).schema(read_schema).options(**self.options)
        )
        return reader.option("basePath", self.path).load(
            [self._folder(batch_id) for batch_id in batch_ids]
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


def has_file_sink_log(folder: Folder) -> bool:
    """Check whether the directory contains a Spark file sink commit log."""
    return (folder / _COMMIT_LOG).exists()


def claim_file_sink_folder(folder: Folder, run_options: RunOptions) -> None:
    """Refuse to append to a folder that was filled under another checkpoint, or by a batch job."""
    if not has_file_sink_log(folder) and folder.glob("{part-*,*=*}"):
        raise ValueError(
            f"{folder.path} already holds files, which a stream's commit log would hide from readers"
        )
    run_options.require_own_output(folder, list_logged_batch_ids(folder / _COMMIT_LOG))


def validate_writable_schema(schema: StructType, file_format: str) -> None:
    """Fail fast on columns the format does not support, which Spark would only detect in the first batch."""
    if file_format.lower() == "text":
        if len(schema) != 1 or not isinstance(schema[0].dataType, StringType):
            raise ValueError(
                f"text files hold exactly one string column, not {schema.simpleString()}"
            )
    elif file_format.lower() == "csv":
        unsupported = [
            f.name
            for f in schema
            if isinstance(f.dataType, (ArrayType, BinaryType, MapType, StructType))
        ]
        if unsupported:
            raise ValueError(
                f"CSV files cannot hold nested or binary columns: {', '.join(unsupported)}"
            )
