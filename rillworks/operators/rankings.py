"""Rankings of the most frequent and trending words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rillworks.functions.text import nonempty_words
from rillworks.operators.groups import KeyedAggregator, top_per_group
from rillworks.operators.words import tokenize_with_totals

LEADERBOARD_COLUMNS = "topic string, place int, word string, count bigint, share double, topic_words bigint"


def count_topic_words(messages: DataFrame, text: Column | str) -> DataFrame:
    """Return the ``count`` per ``topic`` and non-empty ``word``. The row with a null word holds the topic total."""
    return KeyedAggregator(["topic", "word"], sums=["count"])(
        tokenize_with_totals(messages, nonempty_words(text), ["topic"])
    )


def update_leaderboard(board: DataFrame, changed: DataFrame, places: int) -> DataFrame:
    """Update the leaderboard incrementally with the rows of :func:`count_topic_words` that a batch ``changed``.

    Counts only increase, so a word can be on the new leaderboard only if it was on the previous one or has changed.
    The rest of the vocabulary is never read. Ties are broken by word, in byte order.
    """
    # No word count exceeds the total and nulls sort first, so a topic's total row always ranks first.
    order = [desc("count"), asc_nulls_first("word")]
    old_words = board.select("topic", "word", "count")
    old_totals = board.filter(col("place") == 1).select(
        "topic", lit(None), "topic_words"
    )
    top_changed = top_per_group(changed, ["topic"], order, places + 1).select(
        "topic", "word", "count"
    )
    # Each topic has at most twice the leaderboard size left, so a single task can run its remaining steps.
    candidates = top_changed.union(old_words).union(old_totals).repartition("topic")
    ranked = top_per_group(
        KeyedAggregator(["topic", "word"], maxima=["count"])(candidates),
        ["topic"],
        order,
        places + 1,
    )
    with_total = ranked.withColumn(
        "topic_words", F.max("count").over(Window.partitionBy("topic"))
    )
    return with_total.filter(col("word").isNotNull()).select(
        "topic",
        (col("place") - 1).alias("place"),
        "word",
        "count",
        (col("count") / col("topic_words")).alias("share"),
        "topic_words",
    )


def find_trending_words(
    counts: DataFrame,
    slide_seconds: int,
    slides_per_window: int,
    least_count: int,
    places: int,
) -> DataFrame:
    """Return each sliding window's top words by ``lift`` over the preceding period of the same length.

    ``counts`` has a ``count`` per ``word`` and ``window_start``, in tumbling periods one slide long. Lift is
    (count + 1) / (previous_count + 1); ties are broken by descending count, then by word in byte order. Empty words
    and words with fewer than ``least_count`` occurrences in the window are not ranked.
    """
    # Each period adds to the count of the windows containing it and to the previous_count of those that follow.
    shift = explode(sequence(lit(1 - slides_per_window), lit(slides_per_window))).alias(
        "shift"
    )
    # A word has at most one row per period, so it is safe and cheaper to repartition before the explode.
    exploded = counts.filter(col("word") != "").repartition("word").select("*", shift)
    start = timestamp_seconds(
        unix_seconds("window_start") + col("shift") * slide_seconds
    )
    is_in_window = col("shift") <= 0
    window_counts = exploded.groupBy(start.alias("window_start"), "word").agg(
        F.sum(when(is_in_window, col("count")).otherwise(0)).alias("count"),
        F.sum(when(~is_in_window, col("count")).otherwise(0)).alias("previous_count"),
    )
    lift = (col("count") + 1) / (col("previous_count") + 1)
    candidates = window_counts.filter(col("count") >= least_count).withColumn(
        "lift", lift
    )
    ranked = top_per_group(
        candidates, ["window_start"], [desc("lift"), desc("count"), asc("word")], places
    )
    return ranked.select(
        "window_start", "place", "word", "count", "previous_count", "lift"
    )
