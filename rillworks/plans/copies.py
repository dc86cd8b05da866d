"""Copy pipelines between files, topics, tables and the console.

Recorded topics and message directories simulate a broker here. ``KafkaSource`` and ``KafkaSink`` can replace them
with the same subscriptions and offsets, except that a broker requires starting offsets for all partitions or none.
An Iceberg ``TableSink`` can replace the Parquet tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from rillworks.operators.messages import to_archive_schema, decode_json
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import REPLAY_BATCH_COUNT, Replay
from rillworks.sinks import ConsoleSink, FileSink, MessageFolderSink, TableSink
from rillworks.sinks.files import LOSSLESS_CSV_OPTIONS, MICROSECOND_TIMESTAMP_OPTIONS
from rillworks.sources import FileSource, MessageFolderSource, RateSource
from rillworks.streaming.core import copy
from rillworks.streaming.job import StreamJob
from rillworks.streaming.progress import batch_table

TYPED_RECORDS_SQL = "SELECT * FROM typed_records"


def copy_parquet_through_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip Parquet through ORC to show that all data types are preserved, including nested types.

    The second job discovers its input from the first job's commit log, so it never reads files from failed tasks.
    """
    with Replay(spark, data_dir) as replay:
        orc_sink = FileSink(replay.scratch("orc"), "orc")
        orc_job = copy(
            spark,
            replay.table("typed_records"),
            orc_sink,
            checkpoint=replay.checkpoint("to-orc"),
        )
        orc_job.drain()
        source = FileSource(
            orc_sink.path,
            orc_job.rows.schema.json(),
            max_files_per_trigger=10_000,
            format="orc",
        )
        sink = FileSink(replay.output("records"), "parquet")
        return copy(
            spark, source, sink, checkpoint=replay.checkpoint("to-parquet")
        ).result()


EVENTS_SQL = "SELECT * FROM events"


def copy_events_to_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events as JSON Lines and read them back, preserving the microseconds Spark truncates by default."""
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("events"), "json", MICROSECOND_TIMESTAMP_OPTIONS)
        return copy(
            spark, replay.table("events"), sink, checkpoint=replay.checkpoint()
        ).result()


DOCUMENTS_WITH_EMPTY_AS_NULL_SQL = """
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source, n_chars
FROM documents
"""


def copy_documents_to_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export long multiline documents as CSV and read them back unchanged, except that empty strings become null."""
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("documents"), "csv", LOSSLESS_CSV_OPTIONS)
        return copy(
            spark, replay.table("documents"), sink, checkpoint=replay.checkpoint()
        ).result()


TYPED_RECORDS_AS_JSON_SQL = f"""
WITH digits AS (
    SELECT *, trim(regexp_replace(split_part(score::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0') AS digits
    FROM typed_records
), written AS (
    SELECT *, CASE
        WHEN isnan(score) THEN '"NaN"'
        WHEN isinf(score) THEN if(score > 0, '"Infinity"', '"-Infinity"')
        WHEN score = 0 OR (abs(score) >= 0.001 AND abs(score) < 1e7) THEN score::VARCHAR
        ELSE if(score < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
             || 'E' || split_part(format('{{:.14e}}', score), 'e', 2)::INT
    END AS score_json
    FROM digits
)
SELECT '{{' || concat_ws(',',
    '"record_id":' || record_id,
    '"created_at":"' || {sql.json_time("created_at")} || '"',
    '"due_date":"' || due_date || '"',
    '"amount":' || amount,
    '"score":' || score_json,
    '"is_urgent":' || is_urgent,
    '"digest":"' || to_base64(digest) || '"',
    '"remark":' || to_json(remark),
    '"tag_list":' || to_json(tag_list),
    CASE WHEN origin IS NOT NULL THEN
        '"origin":{{' || concat_ws(',', '"host":' || to_json(origin.host), '"rack":' || origin.rack) || '}}' END
) || '}}' AS value
FROM written
"""


def copy_files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each typed record as one JSON message, and return the messages."""
    with Replay(spark, data_dir) as replay:
        topic_sink = MessageFolderSink(replay.output("topic"))
        return copy(
            spark,
            replay.table("typed_records"),
            topic_sink,
            checkpoint=replay.checkpoint(),
        ).result()


TYPED_RECORDS_IN_MILLISECONDS_SQL = """
SELECT * REPLACE (date_trunc('millisecond', created_at) AS created_at) FROM typed_records
"""


def files_through_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records into a catalog table through a JSON topic. Timestamps are truncated to milliseconds."""
    with Replay(spark, data_dir) as replay:
        topic_sink = MessageFolderSink(replay.scratch("topic"))
        publisher = copy(
            spark,
            replay.table("typed_records"),
            topic_sink,
            checkpoint=replay.checkpoint("publisher"),
        )
        publisher.drain()
        records_df = decode_json(
            replay.stream(MessageFolderSource(topic_sink.path)), publisher.rows.schema
        )
        table_sink = TableSink(
            replay.table_name("carried_records"),
            "parquet",
            location=replay.output("table"),
        )
        return StreamJob(records_df, table_sink, replay.checkpoint()).result()


TOPIC_RECORDS_SQL = "SELECT * FROM topic_records"


def copy_topic_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw records from all topics as Parquet files."""
    with Replay(spark, data_dir) as replay:
        archive_sink = FileSink(replay.output("archive"), "parquet")
        return StreamJob(
            replay.stream_records(), archive_sink, replay.checkpoint()
        ).result()


WRAPPED_RECORDS_SQL = f"""
SELECT '{{' || concat_ws(',',
    '"key":"' || to_base64(msg_key) || '"',
    '"value":"' || to_base64(msg_value) || '"',
    '"topic":' || to_json(topic),
    '"partition":' || partition_no,
    '"offset":' || msg_offset,
    '"timestamp":"' || {sql.json_time("msg_ts")} || '"',
    '"timestampType":' || ts_type
) || '}}' AS value
FROM topic_records
WHERE topic IN ('chat', 'notes')
"""


def copy_topic_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward full ``chat`` and ``notes`` records to another topic in JSON envelopes, base64-encoding binary fields."""
    with Replay(spark, data_dir) as replay:
        topic_sink = MessageFolderSink(replay.output("topic"))
        return copy(
            spark,
            replay.topics(["chat", "notes"]),
            topic_sink,
            checkpoint=replay.checkpoint(),
        ).result()


RECORDS_FROM_START_SQL = f"""
SELECT topic_records.* FROM topic_records LEFT JOIN start_offsets USING (topic, partition_no) WHERE {sql.IS_FROM_START}
"""


def copy_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all topics into a catalog table, reading each partition from its configured starting offset."""
    with Replay(spark, data_dir) as replay:
        records_df = to_archive_schema(
            replay.stream(replay.topics_from_start_offsets())
        )
        table_sink = TableSink(
            replay.table_name("loaded_records"),
            "parquet",
            location=replay.output("table"),
        )
        return StreamJob(records_df, table_sink, replay.checkpoint()).result()


TICKS_AS_JSON_SQL = f"""
SELECT '{{"timestamp":"' || {sql.json_time("tick_ts")} || '","value":' || tick || '}}' AS value FROM rate_ticks
"""


def copy_rate_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a topic sink by publishing each tick of a rate source as a JSON message."""
    with Replay(spark, data_dir) as replay:
        topic_sink = MessageFolderSink(replay.output("topic"))
        return copy(
            spark, replay.rate(), topic_sink, checkpoint=replay.checkpoint()
        ).result()


TICKS_SQL = "SELECT tick_ts AS timestamp, tick AS value FROM rate_ticks"


def copy_rate_to_table(
    spark: SparkSession, data_dir: str, commits: int = 5, table_format: str = "parquet"
) -> DataFrame:
    """Smoke-test a path-based table with a series of small commits from a rate source."""
    with Replay(spark, data_dir) as replay:
        table_sink = TableSink(replay.output("table"), table_format)
        return copy(
            spark, replay.rate(commits), table_sink, checkpoint=replay.checkpoint()
        ).result()


def copy_live_rate_to_files(
    spark: SparkSession, data_dir: str, seconds: int = 3, least_rate: int = 100
) -> DataFrame:
    """Write the recorded number of rows from a live rate source, throttled to take about ``seconds``.

    The source cannot stop at an exact row count, so any extra rows are filtered out of the result.
    """
    with Replay(spark, data_dir) as replay:
        target_rows = replay.read("rate_ticks").count()
        source = RateSource(max(math.ceil(target_rows / seconds), least_rate))
        job = copy(
            spark,
            source,
            FileSink(replay.output("ticks"), "parquet"),
            checkpoint=replay.checkpoint(),
        )
        job.run_until(lambda progress: progress.input_rows >= target_rows)
        return job.output().filter(col("value") < target_rows)


def copy_stream_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first rows of each batch from all topics, and return per-batch ``records`` and ``shown`` counts."""
    with Replay(spark, data_dir) as replay:
        sink = ConsoleSink()
        progress = copy(
            spark,
            replay.topics(batches=REPLAY_BATCH_COUNT),
            sink,
            checkpoint=replay.checkpoint(),
        ).drain()
        rows_shown = least("input_rows", lit(sink.rows_shown)).alias("shown")
        return batch_table(spark, progress).select(
            "batch_id", col("input_rows").alias("records"), rows_shown
        )
