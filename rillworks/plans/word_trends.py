"""Plans for windowed word counts, vocabulary growth and word rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from rillworks.functions.times import HOUR
from rillworks.operators.groups import running_count
from rillworks.operators.messages import with_text
from rillworks.operators.rankings import find_trending_words
from rillworks.operators.vocabulary import forecast_vocabulary, growth_by_period
from rillworks.operators.word_graph import rank_words, build_word_edges
from rillworks.operators.words import words_by_period
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import (
    REPLAY_BATCH_COUNT,
    TEXT_TOPICS,
    Replay,
    read_table,
)
from rillworks.sinks import FileSink
from rillworks.streaming import word_counts as jobs
from rillworks.streaming.deliveries import Deliveries

HOURLY_WORD_COUNTS_SQL = f"""
SELECT {sql.floor_time("msg_ts", HOUR)} AS window_start, word, count(*) AS count FROM {sql.MESSAGE_WORDS} GROUP BY ALL
"""


def word_count_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text topics per hourly event-time window, updating past windows as late data arrives."""
    with Replay(spark, data_dir) as replay:
        messages_df = replay.stream_messages(REPLAY_BATCH_COUNT)
        sink = replay.result_table()
        return jobs.windowed_word_count(
            messages_df, "msg_ts", sink, checkpoint=replay.checkpoint()
        ).result()


CLOSED_HOUR_WORD_COUNTS_SQL = f"""
SELECT {sql.floor_time("landed_at", HOUR)} AS window_start, word, count(*) AS count
FROM {sql.LINE_WORDS}
WHERE window_start + INTERVAL 90 MINUTES <= (SELECT max(landed_at) FROM file_lines)
GROUP BY ALL
"""


def word_count_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly word counts of landed lines to files, using a 30-minute watermark. Open windows emit no rows."""
    with Replay(spark, data_dir) as replay:
        deliveries = _lines_in_time_order(spark, replay)
        sink = FileSink(replay.output("closed"), "parquet")
        job = jobs.watermarked_word_count(
            replay.stream(deliveries), "landed_at", sink, checkpoint=replay.checkpoint()
        )
        deliveries.feed(job)
        return job.output()


UNEXPIRED_WORDS_SQL = f"""
WITH sightings AS (
    SELECT word, landed_at, count(*) AS occurrences,
           landed_at > lag(landed_at) OVER (PARTITION BY word ORDER BY landed_at) + INTERVAL 12 HOURS AS starts_anew
    FROM {sql.LINE_WORDS}
    GROUP BY word, landed_at
), spells AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY word ORDER BY landed_at) AS spell FROM sightings
)
SELECT word, sum(occurrences)::BIGINT AS count, min(landed_at) AS counted_since, max(landed_at) AS last_seen
FROM spells
GROUP BY word, spell
HAVING last_seen + INTERVAL 12 HOURS >= (SELECT max(landed_at) FROM file_lines)
"""


def word_count_idle_expiry(
    spark: SparkSession, data_dir: str, idle_seconds: int = 12 * HOUR
) -> DataFrame:
    """Count words in landed lines, bounding state with an idle TTL (default 12 hours). Return the unexpired counts."""
    with Replay(spark, data_dir) as replay:
        deliveries = _lines_in_time_order(spark, replay)
        lines_df = replay.stream(deliveries)
        job = jobs.expiring_word_count(
            lines_df,
            "landed_at",
            checkpoint=replay.checkpoint(),
            idle_seconds=idle_seconds,
        )
        deliveries.feed(job)
        return job.output()


def _lines_in_time_order(spark: SparkSession, replay: Replay) -> Deliveries:
    source = replay.table("file_lines", batches=2)
    lines_df = source.snapshot(spark).select(
        col("line_text").alias("text"), "landed_at"
    )
    weights = [1] * source.batch_count(spark)
    return Deliveries.by_share(
        lines_df, unix_micros("landed_at"), weights, replay.scratch("lines")
    )


TOP_WORDS_SQL = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word))::INT AS place, word,
       count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM {sql.MESSAGE_WORDS}
WHERE word <> ''
GROUP BY topic, word
QUALIFY place <= 100
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the 100 most frequent words per text topic, with their relative frequencies."""
    with Replay(spark, data_dir) as replay:
        job = jobs.leaderboard(
            replay.stream_messages(),
            replay.output("board"),
            checkpoint=replay.checkpoint(),
        )
        return job.result().drop("topic_words")


TRENDING_WORDS_SQL = f"""
WITH windows AS (
    SELECT to_timestamp(epoch({sql.floor_time("msg_ts", 3 * HOUR)}) - back) AS window_start, word, count(*) AS count
    FROM (SELECT msg_ts, word, unnest([0, {3 * HOUR}]) AS back FROM {sql.MESSAGE_WORDS} WHERE word <> '')
    GROUP BY ALL
), lifts AS (
    SELECT this.*, coalesce(past.count, 0) AS previous_count, (this.count + 1) / (previous_count + 1) AS lift
    FROM windows AS this
    LEFT JOIN windows AS past ON past.word = this.word AND past.window_start + INTERVAL 6 HOURS = this.window_start
    WHERE this.count >= 3
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, count DESC, word))::INT AS place,
       word, count, previous_count, lift
FROM lifts
QUALIFY place <= 10
"""


def trending_words(
    spark: SparkSession, data_dir: str, slide_seconds: int = 3 * HOUR
) -> DataFrame:
    """Return the top 10 words by lift for each sliding window over the text topics.

    Each window spans two slides (six hours by default) and is compared with the preceding period of the same length.
    """
    with Replay(spark, data_dir) as replay:
        counts_df = jobs.period_word_totals(
            replay.stream_messages(),
            "msg_ts",
            replay.output("counts"),
            checkpoint=replay.checkpoint(),
            period_seconds=slide_seconds,
        ).result()
        return find_trending_words(
            counts_df, slide_seconds, slides_per_window=2, least_count=3, places=10
        )


VOCABULARY_GROWTH_SQL = f"""
WITH counts AS (
    SELECT {sql.floor_time("landed_at", HOUR)} AS hour_start, word, count(*) AS count FROM {sql.LINE_WORDS} GROUP BY ALL
), hours AS (
    SELECT hour_start, sum(count)::BIGINT AS tokens, count(*) AS distinct_words,
           count(*) FILTER (hour_start = first_hour) AS new_words
    FROM counts JOIN (SELECT word, min(hour_start) AS first_hour FROM counts GROUP BY word) USING (word)
    GROUP BY hour_start
)
SELECT *, (sum(new_words) OVER (ORDER BY hour_start))::BIGINT AS vocabulary FROM hours
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of new words per hour in landed lines, which drives state growth in a word count job."""
    with Replay(spark, data_dir) as replay:
        lines_df = replay.stream_lines()
        output_path = replay.output("counts")
        counts_df = jobs.period_word_totals(
            lines_df, "landed_at", output_path, checkpoint=replay.checkpoint()
        ).result()
        return growth_by_period(counts_df).withColumnRenamed(
            "window_start", "hour_start"
        )


VOCABULARY_FORECAST_SQL = f"""
WITH occurrences AS (
    SELECT topic, {sql.floor_time("msg_ts", HOUR)} AS hour_start,
           row_number() OVER (PARTITION BY topic, word ORDER BY msg_ts) = 1 AS is_first
    FROM {sql.MESSAGE_WORDS}
), points AS (
    SELECT topic, sum(count(*)) OVER so_far AS n, sum(count(*) FILTER (is_first)) OVER so_far AS v
    FROM occurrences
    GROUP BY topic, hour_start
    WINDOW so_far AS (PARTITION BY topic ORDER BY hour_start)
)
SELECT topic, count(*) AS points, max(n)::BIGINT AS tokens, max(v)::BIGINT AS vocabulary,
       CASE WHEN count(*) > 1 THEN exp(regr_intercept(ln(v), ln(n))) END AS factor,
       CASE WHEN count(*) > 1 THEN regr_slope(ln(v), ln(n)) END AS exponent,
       factor * pow(10 * tokens, exponent) AS forecast
FROM points
GROUP BY topic
"""


def vocabulary_growth_forecast(
    spark: SparkSession, data_dir: str, volume_factor: float = 10
) -> DataFrame:
    """Fit vocabulary growth per text topic to estimate word count state size at ``volume_factor`` times the volume."""
    messages_df = with_text(
        read_table(spark, data_dir, "topic_records").filter(
            col("topic").isin(*TEXT_TOPICS)
        )
    )
    words_df = words_by_period(messages_df, "text", "msg_ts", HOUR, keep=["topic"])
    counts_df = running_count(words_df, ["topic", "window_start", "word"])
    return forecast_vocabulary(
        growth_by_period(counts_df, ["topic"]), ["topic"], volume_factor
    )


WORD_RANKS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT * FROM {sql.LINE_WORD_PAIRS} WHERE first_word <> second_word
), links AS (
    SELECT giver, taker, count(*) / sum(count(*)) OVER (PARTITION BY giver) AS share
    FROM (SELECT first_word, second_word FROM pairs UNION ALL SELECT second_word, first_word FROM pairs) t(giver, taker)
    GROUP BY giver, taker
), scores(step, word, neighbours, score) AS (
    SELECT 0, giver, count(*), 1::DOUBLE FROM links GROUP BY giver
    UNION ALL
    SELECT step + 1, taker, count(*), 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links ON giver = word
    WHERE step < 10
    GROUP BY step, taker
)
SELECT word, neighbours, score FROM scores WHERE step = 10
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the word adjacency graph of landed lines, giving keyword scores that complement raw counts."""
    return rank_words(
        build_word_edges(read_table(spark, data_dir, "file_lines"), "line_text")
    )
