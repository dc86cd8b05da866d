"""Plans for running counts over file, topic and rate sources, and for their individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, substring_index

from rillworks.operators import words
from rillworks.operators.groups import running_count
from rillworks.operators.messages import to_archive_schema, with_text
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import (
    REPLAY_BATCH_COUNT,
    TEXT_TOPICS,
    WEEK_SPLIT_POINTS,
    Replay,
)
from rillworks.sinks import BatchFolderSink, ConsoleSink, FileSink, MessageFolderSink
from rillworks.streaming.core import word_count
from rillworks.streaming.deliveries import Deliveries
from rillworks.streaming.job import StreamJob
from rillworks.streaming.keyed_topics import count_latest_words
from rillworks.streaming.word_counts import backfilled_word_count, last_published_counts

RECORD_TEXTS_SQL = """
SELECT record_id, CASE WHEN remark IS NOT NULL THEN
    array_to_string(list_concat([origin.host], tag_list, [due_date::VARCHAR, amount::VARCHAR, remark]), ' ')
END AS text
FROM typed_records
"""

_RECORD_TEXT = """
    CASE WHEN remark IS NOT NULL THEN
        concat_ws(' ', origin.host, tag_list, CAST(due_date AS STRING), CAST(amount AS STRING), remark)
    END"""


def project_text(
    spark: SparkSession, data_dir: str, text_expression: str = _RECORD_TEXT
) -> DataFrame:
    """Project typed, nested records to a text column, by default from host, tags, due date, amount and remark."""
    with Replay(spark, data_dir) as replay:
        text_df = words.project_text(
            replay.stream(replay.table("typed_records")),
            text_expression,
            keep=["record_id"],
        )
        return StreamJob(
            text_df, FileSink(replay.output("texts"), "parquet"), replay.checkpoint()
        ).result()


LINE_WORDS_SQL = f"SELECT word FROM {sql.LINE_WORDS}"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize landed lines and write one row per word. The job is stateless."""
    with Replay(spark, data_dir) as replay:
        tokens_df = words.tokenize(replay.stream_lines(), "text")
        return StreamJob(
            tokens_df, FileSink(replay.output("words"), "parquet"), replay.checkpoint()
        ).result()


RECORDS_PER_KEY_SQL = (
    "SELECT topic, msg_key, count(*) AS count FROM topic_records GROUP BY ALL"
)


def running_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running record count per topic and key over a stream with skewed keys."""
    with Replay(spark, data_dir) as replay:
        keys = ("topic", "msg_key")
        return replay.final_result(
            running_count(replay.stream_records(batches=REPLAY_BATCH_COUNT), keys),
            *keys,
        )


DOCUMENT_WORD_COUNTS_SQL = sql.word_counts("documents", "text")


def word_count_documents_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in long documents, writing the full result to a new directory after each batch."""
    with Replay(spark, data_dir) as replay:
        source = replay.table("documents", spread=True)
        sink = BatchFolderSink(replay.output("counts"))
        job = word_count(
            spark, source, sink, text_expression="text", checkpoint=replay.checkpoint()
        )
        job.drain()
        return sink.read_last(spark, job.rows.schema)


MESSAGE_WORD_COUNTS_SQL = sql.word_counts(sql.TEXT_MESSAGES, "text")


def word_count_topic_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text topics, publish every update, and return the latest published count per word."""
    with Replay(spark, data_dir) as replay:
        job = word_count(
            spark,
            replay.topics(TEXT_TOPICS, REPLAY_BATCH_COUNT),
            MessageFolderSink(replay.output("topic")),
            text_expression="make_valid_utf8(CAST(value AS STRING))",
            checkpoint=replay.checkpoint(),
            output_mode="update",
        )
        return last_published_counts(job.result())


_MESSAGES_WITH_STARTS = (
    f"{sql.TEXT_MESSAGES} LEFT JOIN start_offsets USING (topic, partition_no)"
)

WORD_COUNTS_FROM_START_SQL = sql.word_counts(
    f"{_MESSAGES_WITH_STARTS} WHERE {sql.IS_FROM_START}", "text"
)


def word_count_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text topics from the recorded starting offsets, upserting changed counts into a table."""
    with Replay(spark, data_dir) as replay:
        return word_count(
            spark,
            replay.topics_from_start_offsets(TEXT_TOPICS, REPLAY_BATCH_COUNT),
            replay.named_table("word_counts", "word"),
            text_expression="value",
            checkpoint=replay.checkpoint(),
            output_mode="update",
        ).result()


TICK_WORD_COUNTS_SQL = sql.word_counts(
    "rate_ticks", sql.format_utc("tick_ts", "%Y-%m-%d %H:%M")
)

_UTC_DATE_AND_MINUTE = "to_csv(struct(timestamp), map('timestampFormat', 'yyyy-MM-dd HH:mm', 'timeZone', 'UTC'))"


def word_count_rate_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print word counts for a rate source, using each tick's date and minute as words so no text input is needed.

    The console shows only a few rows, so the full result is read from the checkpointed state.
    """
    with Replay(spark, data_dir) as replay:
        job = word_count(
            spark,
            replay.rate(),
            ConsoleSink(),
            text_expression=_UTC_DATE_AND_MINUTE,
            checkpoint=replay.checkpoint(),
        )
        job.drain()
        return job.state().select("key.word", "value.count")


_NORMALIZED_TURN_TEXT = r"nullif(trim(regexp_replace(lower(concat_ws(' ', role, text)), r'[^\p{L}\p{M}\p{N}]+', ' ')), '')"

NORMALIZED_WORD_COUNTS_SQL = sql.word_counts(
    "conversations",
    r"nullif(trim(regexp_replace(lower(concat_ws(' ', role, text)), '[^\pL\pM\pN]+', ' ', 'g')), '')",
)


def word_count_text_expression(
    spark: SparkSession, data_dir: str, text_expression: str = _NORMALIZED_TURN_TEXT
) -> DataFrame:
    """Count words in conversations, by default from ``role`` and ``text``, ignoring case and punctuation."""
    with Replay(spark, data_dir) as replay:
        return word_count(
            spark,
            replay.table("conversations", spread=True),
            replay.result_table("word"),
            text_expression=text_expression,
            checkpoint=replay.checkpoint(),
            output_mode="update",
        ).result()


CHANGED_COUNTS_SQL = f"""
SELECT delivery, word, (sum(count(*)) OVER (PARTITION BY word ORDER BY delivery))::BIGINT AS count
FROM (SELECT word, {sql.week_delivery_number("landed_at")} AS delivery FROM {sql.LINE_WORDS})
GROUP BY delivery, word
"""


def word_count_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of the running word counts updated by each of three deliveries of lines."""
    with Replay(spark, data_dir) as replay:
        lines_df = replay.read("file_lines").select("line_text", "landed_at")
        return _counts_by_delivery(replay, lines_df, "line_text", "landed_at", "update")


COUNT_SNAPSHOTS_SQL = f"""
WITH messages AS (
    SELECT text, {sql.week_delivery_number("msg_ts")} AS arrival FROM {sql.TEXT_MESSAGES} WHERE topic = 'lines'
), shown AS (
    SELECT word, unnest(range(arrival, 4))::INT AS delivery FROM {sql.explode_words("messages", "text")}
)
SELECT delivery, word, count(*) AS count FROM shown WHERE delivery IN (SELECT arrival FROM messages) GROUP BY ALL
"""


def word_count_complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete snapshot of the ``lines`` topic's word counts after each of three deliveries."""
    with Replay(spark, data_dir) as replay:
        messages_df = (
            replay.read("topic_records")
            .filter(col("topic") == "lines")
            .select("msg_value", "msg_ts")
        )
        return _counts_by_delivery(
            replay, messages_df, "msg_value", "msg_ts", "complete"
        )


def _counts_by_delivery(
    replay: Replay, df: DataFrame, text: str, time: str, output_mode: str
) -> DataFrame:
    deliveries = Deliveries(
        df, col(time), WEEK_SPLIT_POINTS, replay.scratch("deliveries")
    )
    job = word_count(
        df.sparkSession,
        deliveries,
        BatchFolderSink(replay.output("batches")),
        text_expression=text,
        checkpoint=replay.checkpoint(),
        output_mode=output_mode,
    )
    deliveries.feed(job)
    return job.output().select(
        deliveries.number_of(col("batch_id")).alias("delivery"), "word", "count"
    )


FILE_AND_TOPIC_COUNTS_SQL = f"""
SELECT word, count(*) FILTER (by_file) AS file_count, count(*) FILTER (NOT by_file) AS topic_count, count(*) AS count
FROM (SELECT word, true AS by_file FROM {sql.LINE_WORDS} UNION ALL SELECT word, false FROM {sql.MESSAGE_WORDS})
GROUP BY word
"""


def word_count_files_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across landed lines and the text topics using one checkpoint, with a breakdown by source."""
    with Replay(spark, data_dir) as replay:
        counts_df = words.count_words_by_origin(
            {"file": replay.stream_lines(), "topic": replay.stream_messages()}
        )
        return replay.final_result(counts_df, "word")


ARCHIVE_AND_TOTAL_COUNTS_SQL = f"""
SELECT word, count(*) FILTER (NOT {sql.IS_FROM_START}) AS archive_count, count(*) AS count
FROM {sql.explode_words(_MESSAGES_WITH_STARTS, "text")}
GROUP BY word
"""


def word_count_backfill_then_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts for the text topics in one batch, then stream from the offsets where the backfill ends."""
    with Replay(spark, data_dir) as replay:
        source = replay.topics_from_start_offsets(TEXT_TOPICS)
        archive_df = with_text(
            to_archive_schema(source.skipped(spark, replay.checkpoint()))
        )
        live_df = with_text(to_archive_schema(replay.stream(source)))
        return backfilled_word_count(
            archive_df, live_df, replay.output("counts"), checkpoint=replay.checkpoint()
        ).result()


LATEST_NOTE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count, count(DISTINCT msg_key) AS notes
FROM {sql.explode_words(sql.LATEST_NOTES, sql.utf8_text("msg_value"))}
GROUP BY word
"""


def word_count_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the latest version of each note, retracting the counts of updated or deleted versions."""
    with Replay(spark, data_dir) as replay:
        notes_df = replay.stream_records(["notes"], REPLAY_BATCH_COUNT)
        return count_latest_words(
            notes_df, replay.output("notes"), checkpoint=replay.checkpoint()
        ).result()


WORD_PAIR_COUNTS_SQL = f"SELECT first_word, second_word, count(*) AS count FROM {sql.LINE_WORD_PAIRS} GROUP BY ALL"


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams of non-empty words in landed lines. This needs far more state than counting single words."""
    with Replay(spark, data_dir) as replay:
        bigrams_df = words.extract_bigrams(
            replay.stream_lines(REPLAY_BATCH_COUNT), "text"
        )
        # Words never contain spaces, so concatenate each pair into one key to reduce shuffle and state row size.
        bigram_keys_df = bigrams_df.select(
            concat_ws(" ", "first_word", "second_word").alias("pair")
        )
        return replay.final_result(
            running_count(bigram_keys_df, ["pair"]), "pair", bucketed=True
        ).select(
            substring_index("pair", " ", 1).alias("first_word"),
            substring_index("pair", " ", -1).alias("second_word"),
            "count",
        )
