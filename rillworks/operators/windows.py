"""Event-time word counts that evict expired state as the stream advances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros, window

from rillworks.functions.times import DAY, floor_time
from rillworks.operators.groups import unit_count
from rillworks.operators.sessions import Sessionizer
from rillworks.operators.words import tokenize

WORD_STATE_COLUMNS = (
    "word string, count bigint, counted_since timestamp, last_seen timestamp"
)

_EPOCH_SHIFT_SECONDS = 2000 * 365 * DAY


def count_words_with_watermark(
    df: DataFrame, text: str, time: str, window_seconds: int, delay_seconds: int
) -> DataFrame:
    """Compute ``count`` per ``window_start`` and ``word`` for append output mode.

    A window closes once the maximum event time is ``delay_seconds`` past its end. Its counts are then emitted and
    evicted from state, and late rows for that window are dropped.

    Spark's watermark starts at the Unix epoch and would drop pre-1970 rows. Event times are therefore shifted forward
    by about 2000 years, in a whole number of windows. The shift is visible only in progress reports and state.
    """
    shift_micros = (
        (_EPOCH_SHIFT_SECONDS // window_seconds + 1) * window_seconds * 1_000_000
    )
    shifted_df = df.withColumn(time, _shift_timestamp(time, shift_micros))
    watermarked_df = shifted_df.withWatermark(time, f"{delay_seconds} seconds")
    windowed_df = watermarked_df.withColumn(
        "window", window(time, f"{window_seconds} seconds")
    )
    counts_df = (
        tokenize(windowed_df, text, ["window"]).groupBy("window", "word").count()
    )
    return counts_df.select(
        _shift_timestamp("window.start", -shift_micros).alias("window_start"),
        "word",
        "count",
    )


def _shift_timestamp(time: str, micros: int) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def update_remembered_words(
    remembered: DataFrame, batch: DataFrame, time: str, idle_seconds: int
) -> DataFrame:
    """Merge a batch's ``text`` into the word state and return the updated :data:`WORD_STATE_COLUMNS`.

    Batches must arrive in event-time order: no row may be older than a row in an earlier batch. A word expires after
    more than ``idle_seconds`` of inactivity, and its next occurrence starts a new count.
    """
    sessionizer = Sessionizer("word", ["count"], idle_seconds)
    state_df = remembered.select(
        "word",
        floor_time("last_seen", idle_seconds),
        "counted_since",
        "last_seen",
        "count",
    )
    incoming_df = sessionizer.as_slots(
        tokenize(batch, "text", [time]).withColumn("count", unit_count()), time
    )
    sessions_df = sessionizer.join_slots(
        sessionizer.total_slots(incoming_df.union(state_df))
    )
    max_event_micros = (
        batch.select(time)
        .union(remembered.select("last_seen"))
        .agg(F.max(unix_micros(time)))
        .scalar()
    )
    active_df = sessions_df.filter(
        max_event_micros - unix_micros("last_ts") <= idle_seconds * 1_000_000
    )
    return active_df.select("word", "count", "first_ts", "last_ts").toDF(
        *remembered.columns
    )
