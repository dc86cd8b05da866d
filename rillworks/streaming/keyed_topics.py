"""Jobs for changelog topics, where a record supersedes earlier ones with its key and a null value is a tombstone."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillworks.operators.key_filter import split_by_bloom_filter
from rillworks.operators.versions import (
    filter_keyed_records,
    get_latest_versions,
    total_word_changes,
    compute_word_count_deltas,
)
from rillworks.sinks import Sink, TableSink
from rillworks.sinks.base import RunOptions
from rillworks.sinks.merged_folder import MergedFolder
from rillworks.streaming.job import StreamJob
from rillworks.workspace import cached

_KEY_BUCKETS = 4096


def upsert_latest(
    records: DataFrame, table: TableSink, *, checkpoint: str
) -> StreamJob:
    """Upsert the latest record for each key into a table, ordering by timestamp, then partition, then offset.

    A tombstone deletes its key and stays in the job's state, so a late-arriving older record cannot restore the key.
    """
    sink = replace(table, keys=["msg_key"], delete_when="msg_value IS NULL")
    return StreamJob(
        get_latest_versions(filter_keyed_records(records)), sink, checkpoint, "update"
    )


def count_latest_words(records: DataFrame, path: str, *, checkpoint: str) -> StreamJob:
    """Maintain each ``word``'s ``count`` and document frequency (``notes``) over the latest text of every key."""
    return StreamJob(filter_keyed_records(records), _RetractingCounts(path), checkpoint)


def with_key_bucket(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "bucket", pmod(xxhash64("msg_key"), _KEY_BUCKETS).cast("int")
    )


def latest_by_bucket(records: DataFrame) -> DataFrame:
    """Return the latest record per key, clustered so that each ``bucket`` is contiguous within a single file."""
    return (
        with_key_bucket(get_latest_versions(records))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def lookup_stored_versions(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the records matching the batch's keys from files laid out by :func:`latest_by_bucket`.

    A Bloom filter is applied during the scan, so few unmatched texts are shuffled if the batch is too big to broadcast.
    """
    buckets = (
        with_key_bucket(batch_df)
        .agg(concat_ws(",", collect_set("bucket").cast("array<string>")))
        .first()[0]
    )
    pruned_df = stored_df.filter(f"bucket IN ({buckets or 'NULL'})").drop("bucket")
    candidates_df, _ = split_by_bloom_filter(
        pruned_df, "msg_key", batch_df.select("msg_key")
    )
    return candidates_df.join(
        batch_df.select("msg_key").distinct(), "msg_key", "left_semi"
    )


@dataclass(frozen=True)
class _RetractingCounts(Sink):
    """Sink for the latest texts and their word counts. Each batch tokenizes only the texts it adds or replaces.

    Texts are sorted by key hash bucket, so Parquet's indexes can skip the buckets that a batch does not affect.
    """

    path: str

    def start(self, df: DataFrame, run: RunOptions) -> StreamingQuery:
        schema = with_key_bucket(df).schema
        text_store = MergedFolder(
            df.sparkSession, f"{self.path}/texts", schema, latest_by_bucket
        ).claim(run)
        count_store = self._counts(df.sparkSession).claim(run)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                text_store.add(latest_by_bucket(batch_df), batch_id)
                stored_df = lookup_stored_versions(
                    batch_df, text_store.read_unmerged(before=batch_id)
                )
                count_store.add(
                    total_word_changes(compute_word_count_deltas(stored_df, batch_df)),
                    batch_id,
                )

        return run.writer(df).foreachBatch(write_batch).start()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self._counts(spark).read()

    def _counts(self, spark: SparkSession) -> MergedFolder:
        schema = StructType.fromDDL("word string, count bigint, notes bigint")
        return MergedFolder(spark, f"{self.path}/counts", schema, total_word_changes)
