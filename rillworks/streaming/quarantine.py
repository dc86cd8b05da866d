"""Log event ingestion with a quarantine table for rejected lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillworks.operators.small_tables import create_empty_table
from rillworks.operators.validation import ACCEPTED, EVENT_FIELDS, classify_log_lines
from rillworks.sinks import BatchFolderSink, Sink
from rillworks.sinks.base import RunOptions
from rillworks.streaming.job import StreamJob
from rillworks.workspace import cached


def ingest_log_lines(
    lines_df: DataFrame, events_path: str, quarantine_path: str, *, checkpoint: str
) -> StreamJob:
    """Append valid events to one Parquet table and rejected lines, with their raw text and outcome, to another.

    Both tables are partitioned by batch. A replayed batch overwrites its partition in each, so every line ends up in
    exactly one table regardless of where the job was interrupted. The job's output is the union of the two tables.
    """
    sink = _QuarantiningSink(
        BatchFolderSink(events_path), BatchFolderSink(quarantine_path)
    )
    return StreamJob(classify_log_lines(lines_df), sink, checkpoint)


@dataclass(frozen=True)
class _QuarantiningSink(Sink):
    events: BatchFolderSink
    quarantine: BatchFolderSink

    def start(self, df: DataFrame, run: RunOptions) -> StreamingQuery:
        self.events.claim(df.sparkSession, run)
        self.quarantine.claim(df.sparkSession, run)
        return run.writer(df).foreachBatch(self._write).start()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        empty_df = create_empty_table(spark, schema)
        events_df = self.events.read(
            spark, _filter_accepted(empty_df).schema
        ).withColumn("outcome", lit(ACCEPTED))
        return events_df.unionByName(
            self.quarantine.read(spark, _filter_rejected(empty_df).schema),
            allowMissingColumns=True,
        )

    def _write(self, classified_df: DataFrame, batch_id: int) -> None:
        with cached(classified_df):
            self.events.write(_filter_accepted(classified_df), batch_id)
            self.quarantine.write(_filter_rejected(classified_df), batch_id)


def _filter_accepted(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(col("outcome") == ACCEPTED).drop("line_text", "outcome")


def _filter_rejected(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(col("outcome") != ACCEPTED).drop(*EVENT_FIELDS)
