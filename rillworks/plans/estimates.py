"""Approximate aggregations using fixed-size sketches, for streams whose exact state would be too large."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillworks.functions.times import utc_day
from rillworks.operators.delivery import daily_latency
from rillworks.operators.sketches import (
    HeavyHittersSketch,
    WordCountMinSketch,
    estimate_vocabulary,
    sketch_vocabulary,
)
from rillworks.operators.words import tokenize
from rillworks.plans.recordings import REPLAY_BATCH_COUNT, Replay
from rillworks.streaming.word_counts import sketched_word_count


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts for each text topic, without storing the words."""
    with Replay(spark, data_dir) as replay:
        messages_df = replay.stream_messages().withColumn("msg_day", utc_day("msg_ts"))
        keys = ("topic", "msg_day")
        sketches_df = replay.final_result(
            sketch_vocabulary(messages_df, "text", keys), *keys
        )
        return estimate_vocabulary(sketches_df, ["topic"], "msg_day").withColumnRenamed(
            "period_words", "day_words"
        )


def approx_heavy_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters in the text topics: by default, words with a frequency above 0.1%, using 2,000 counters."""
    with Replay(spark, data_dir) as replay:
        sketch = HeavyHittersSketch(share)
        messages_df = replay.stream_messages(REPLAY_BATCH_COUNT)
        job = sketched_word_count(
            messages_df,
            sketch,
            replay.output("summary"),
            checkpoint=replay.checkpoint(),
        )
        return sketch.report(job.result())


def approx_word_lookup(
    spark: SparkSession, data_dir: str, error: float = 0.0001
) -> DataFrame:
    """Build a count-min sketch of the ingested lines, then query it for the estimated count of each corpus word."""
    with Replay(spark, data_dir) as replay:
        sketch = WordCountMinSketch(error)
        lines_df = replay.stream_lines()
        job = sketched_word_count(
            lines_df, sketch, replay.output("summary"), checkpoint=replay.checkpoint()
        )
        return sketch.look_up(
            job.result(), tokenize(replay.read("corpus_lines"), "line_text")
        )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delivery latency from a rate source to the ``ticks`` topic."""
    with Replay(spark, data_dir) as replay:
        return replay.final_result(
            daily_latency(replay.stream_records(["ticks"])), "msg_day"
        )
