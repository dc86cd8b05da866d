"""Versioning of keyed records. Versions are ordered by timestamp, then partition, then offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, max_by, struct

from rillworks.functions.text import decode_utf8, words
from rillworks.operators.groups import KeyedAggregator, latest_per_key

_VERSION_COLUMNS = ("msg_ts", "partition_no", "msg_offset")


def filter_keyed_records(records_df: DataFrame) -> DataFrame:
    """Return the records with a non-null key. An empty key is valid."""
    return records_df.dropna(subset="msg_key").select(
        "msg_key", "msg_value", *_VERSION_COLUMNS
    )


def get_latest_versions(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each key, including tombstones (null values)."""
    return latest_per_key(records_df, ["msg_key"], _VERSION_COLUMNS)


def compute_word_count_deltas(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute deltas to each ``word``'s ``count`` and document frequency (``notes``) from the incoming versions.

    When a key's latest text changes, the words of the new text are added and those of the stored text are retracted.
    """
    version = struct(*_VERSION_COLUMNS)
    versions_df = stored_df.withColumn("stored_version", version).unionByName(
        incoming_df, allowMissingColumns=True
    )
    texts_df = versions_df.groupBy("msg_key").agg(
        max_by("msg_value", version).alias("new_text"),
        max_by("msg_value", "stored_version").alias("old_text"),
    )
    signed_df = texts_df.filter("new_text IS DISTINCT FROM old_text").selectExpr(
        "stack(2, new_text, 1L, old_text, -1L) AS (text, sign)"
    )
    deltas_df = signed_df.withColumn(
        "words", words(decode_utf8(col("text")))
    ).selectExpr(
        "stack(2, words, sign, 0L, array_distinct(words), 0L, sign) AS (words, count, notes)"
    )
    return deltas_df.select(explode("words").alias("word"), "count", "notes")


def total_word_changes(changes: DataFrame) -> DataFrame:
    """Sum the output of :func:`compute_word_count_deltas` by word, dropping words with no net change."""
    return KeyedAggregator(["word"], sums=["count", "notes"])(changes).filter(
        "count <> 0 OR notes <> 0"
    )
