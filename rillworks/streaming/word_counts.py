"""Variants of the running word count job. Each takes a streaming DataFrame with a ``text`` column."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rillworks.functions.times import HOUR, MINUTE
from rillworks.operators.groups import KeyedAggregator, unit_count, running_count
from rillworks.operators.messages import decode_json
from rillworks.operators.rankings import (
    LEADERBOARD_COLUMNS,
    count_topic_words,
    update_leaderboard,
)
from rillworks.operators.sketches import HeavyHittersSketch, WordCountMinSketch
from rillworks.operators.windows import (
    WORD_STATE_COLUMNS,
    count_words_with_watermark,
    update_remembered_words,
)
from rillworks.operators.words import tokenize, words_by_period
from rillworks.sinks import RollupSink, Sink, SummarySink, TableSink
from rillworks.streaming.job import StreamJob

_PERIOD_KEYS = ("window_start", "word")


def windowed_word_count(
    df: DataFrame,
    time: str,
    table: TableSink,
    *,
    checkpoint: str,
    window_seconds: int = HOUR,
) -> StreamJob:
    """Upsert ``count`` by ``window_start`` and ``word``. Late rows update their window, with no limit on lateness."""
    counts_df = running_count(
        words_by_period(df, "text", time, window_seconds), _PERIOD_KEYS
    )
    return StreamJob(counts_df, replace(table, keys=_PERIOD_KEYS), checkpoint, "update")


def period_word_totals(
    df: DataFrame, time: str, path: str, *, checkpoint: str, period_seconds: int = HOUR
) -> StreamJob:
    """Maintain the counts of :func:`windowed_word_count` as a file-based rollup, so past periods need no state."""
    words_df = words_by_period(df, "text", time, period_seconds)
    return StreamJob(
        words_df,
        RollupSink(path, KeyedAggregator(_PERIOD_KEYS, sums=["count"])),
        checkpoint,
    )


def watermarked_word_count(
    df: DataFrame,
    time: str,
    sink: Sink,
    *,
    checkpoint: str,
    window_seconds: int = HOUR,
    wait_seconds: int = 30 * MINUTE,
) -> StreamJob:
    """Append each window's final counts once the watermark passes its end. Open windows stay in the checkpoint."""
    counts_df = count_words_with_watermark(
        df, "text", time, window_seconds, wait_seconds
    )
    return StreamJob(counts_df, sink, checkpoint)


def expiring_word_count(
    df: DataFrame, time: str, *, checkpoint: str, idle_seconds: int
) -> StreamJob:
    """Count words that arrive in event-time order, evicting those idle for more than ``idle_seconds``.

    The unexpired words are stored in the checkpoint and serve as both the job's state and its output.
    """
    update_state = partial(
        update_remembered_words, time=time, idle_seconds=idle_seconds
    )
    sink = SummarySink(f"{checkpoint}/remembered", WORD_STATE_COLUMNS, update_state)
    return StreamJob(df.select("text", time), sink, checkpoint)


def backfilled_word_count(
    archive_df: DataFrame, stream_df: DataFrame, path: str, *, checkpoint: str
) -> StreamJob:
    """Backfill once from ``archive_df``, then add ``stream_df``, tracking ``archive_count`` and ``count`` per word."""

    def extract_occurrences(df: DataFrame, archive_flag: int) -> DataFrame:
        return tokenize(df, "text").withColumns(
            {"archive_count": unit_count() * archive_flag, "count": unit_count()}
        )

    sink = RollupSink(
        path,
        KeyedAggregator(["word"], sums=["archive_count", "count"]),
        initial=extract_occurrences(archive_df, 1),
    )
    return StreamJob(extract_occurrences(stream_df, 0), sink, checkpoint)


def leaderboard(
    messages_df: DataFrame, path: str, *, checkpoint: str, places: int = 100
) -> StreamJob:
    """Overwrite the stored ranking of each ``topic``'s most frequent non-empty words after every batch."""
    sink = SummarySink(
        path, LEADERBOARD_COLUMNS, partial(update_leaderboard, places=places)
    )
    return StreamJob(count_topic_words(messages_df, "text"), sink, checkpoint, "update")


def sketched_word_count(
    df: DataFrame,
    sketch: HeavyHittersSketch | WordCountMinSketch,
    path: str,
    *,
    checkpoint: str,
) -> StreamJob:
    """Update a stored ``sketch`` with every batch. No other state is kept between batches."""
    return StreamJob(
        df.select("text"), SummarySink(path, sketch.COLUMNS, sketch.update), checkpoint
    )


def last_published_counts(messages_df: DataFrame) -> DataFrame:
    """Return the current counts from the JSON messages published by a word count job.

    Counts increase monotonically, so a word's maximum is its latest count, even with duplicate or out-of-order reads.
    """
    counts_df = decode_json(
        messages_df, StructType.fromDDL("word string, count bigint")
    )
    return KeyedAggregator(["word"], maxima=["count"])(counts_df)
