"""Helpers for normalising input documents and checkpointing intermediate tables to shared storage."""

from __future__ import annotations

import string
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    translate,
    xxhash64,
)

from rillworks.streaming.settings import session_settings
from rillworks.workspace import Workspace

ROW_KEY_SCHEMA = "row_key struct<doc_id:bigint,text_hash:bigint>"

# Shuffle files are no longer needed once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitise_text(column: str = "text") -> Column:
    """Replace null with the empty string and each invalid UTF-8 sequence with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"), sanitise_text().alias("text"), *extra_cols
    )


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a join key that distinguishes rows with duplicate or null ids. It is never null, so joins drop no rows."""
    return struct(
        col(id_col).cast("bigint").alias("doc_id"),
        xxhash64(sanitise_text(text_col)).alias("text_hash"),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the value in ``count_col``, reversing a group-by count of identical rows."""
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def sample_rows(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Deterministically sample up to ``size`` rows, taking those with the smallest hashes of ``keys``.

    Rows are prefiltered by a hash threshold; otherwise every task would return its own top ``size`` rows.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(xxhash64(*keys) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(*keys))
        .limit(size)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class CheckpointStore(Workspace):
    """Checkpointed tables for a single operator run. Each is computed once and survives executor loss."""

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to a temporary table that is valid within the ``with`` block."""
        return _materialise(df, self.scratch(uuid4().hex))

    def keep(self, df: DataFrame, name: str = "") -> DataFrame:
        """Checkpoint ``df`` to an output table that remains valid after the ``with`` block exits."""
        return _materialise(df, self.output(name or uuid4().hex))


def _materialise(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Small row groups keep write buffers small and allow finer input splits on read.
        df.write.option("parquet.block.size", 16 * 2**20).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
