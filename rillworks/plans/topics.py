"""Plans for archiving, cleaning and routing topics."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillworks.functions.times import MINUTE, utc_midnight
from rillworks.operators.envelopes import unwrap_records
from rillworks.operators.messages import RECORD_KEYS, with_text
from rillworks.operators.routing import train_router
from rillworks.operators.sessions import make_sender_sessionizer
from rillworks.operators.traffic import daily_manifest
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import REPLAY_BATCH_COUNT, Replay, read_table
from rillworks.sinks import BatchFolderSink, FileSink
from rillworks.streaming import topics as jobs
from rillworks.streaming.keyed_topics import upsert_latest

DAILY_MANIFEST_SQL = f"""
SELECT topic, {sql.utc_day("msg_ts")} AS msg_day, count(*) AS records, count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM topic_records
GROUP BY ALL
"""


def topic_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one subscription partitioned by topic and day, and return a manifest of the partitions."""
    with Replay(spark, data_dir) as replay:
        job = jobs.fan_out(
            replay.stream_records(),
            replay.output("archive"),
            checkpoint=replay.checkpoint(),
        )
        return daily_manifest(job.result())


DISTINCT_MESSAGES_SQL = (
    "SELECT DISTINCT topic, msg_key, msg_value, msg_ts FROM topic_records"
)


def topic_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topics with at-least-once delivery, writing each message to files exactly once."""
    with Replay(spark, data_dir) as replay:
        records_df = replay.stream_records(batches=REPLAY_BATCH_COUNT)
        sink = FileSink(replay.output("messages"), "parquet")
        return jobs.deduplicate_messages(
            records_df, sink, checkpoint=replay.checkpoint()
        ).result()


LIVE_NOTES_SQL = f"""
SELECT msg_key, msg_value, msg_ts, partition_no, msg_offset FROM {sql.LATEST_NOTES} WHERE msg_value IS NOT NULL
"""


def topic_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest text of each note into a table, handling out-of-order updates and deletes."""
    with Replay(spark, data_dir) as replay:
        notes_df = replay.stream_records(["notes"], REPLAY_BATCH_COUNT)
        return upsert_latest(
            notes_df, replay.named_table("notes"), checkpoint=replay.checkpoint()
        ).result()


SENDER_SESSIONS_SQL = f"""
WITH records AS (
    SELECT msg_key, msg_ts, coalesce(len(string_split({sql.utf8_text("msg_value")}, ' ')), 0) AS words,
           msg_ts > lag(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) + INTERVAL 30 MINUTES AS starts_anew
    FROM {sql.DISTINCT_RECORDS}
    WHERE topic IN ('chat', 'reviews') AND msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS session FROM records
)
SELECT msg_key, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS messages, sum(words)::BIGINT AS words
FROM numbered
GROUP BY msg_key, session
"""


def sender_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize chat messages and reviews by sender, and return message and word counts per session."""
    with Replay(spark, data_dir) as replay:
        records_df = replay.stream_records(["chat", "reviews"])
        sessionizer = make_sender_sessionizer(gap_seconds)
        job = jobs.track_senders(
            records_df,
            sessionizer,
            replay.output("slots"),
            checkpoint=replay.checkpoint(),
        )
        return sessionizer.join_slots(job.result())


UNWRAPPED_RECORDS_SQL = f"""
WITH RECURSIVE steps(partition_no, msg_offset, hops, origin_topic, payload) AS (
    SELECT partition_no, msg_offset, 0, NULL::VARCHAR, msg_value FROM {sql.DISTINCT_RECORDS} WHERE topic = 'relay'
    UNION ALL
    SELECT partition_no, msg_offset, hops + 1, topic, try(from_base64(encoded))
    FROM (
        SELECT *, {sql.json_string("document", "topic")} AS topic, {sql.json_string("document", "value")} AS encoded
        FROM (SELECT *, {sql.json_object("try(decode(payload))")} AS document FROM steps)
    )
    WHERE topic IS NOT NULL AND (
        coalesce(json_type(document, '$.value'), 'NULL') = 'NULL'
        OR regexp_full_match(encoded, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
    )
)
SELECT * FROM steps QUALIFY hops = max(hops) OVER (PARTITION BY partition_no, msg_offset)
"""


def unwrap_relayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the original payloads from the ``relay`` topic, unwrapping any number of topic-copy envelopes."""
    relayed_df = read_table(spark, data_dir, "topic_records").filter(
        col("topic") == "relay"
    )
    return unwrap_records(relayed_df).drop("topic")


def topic_routing_model(
    spark: SparkSession, data_dir: str, first_routed_day: date = date(2025, 3, 8)
) -> DataFrame:
    """Train a classifier on earlier messages to label text as chat, review or alert, then route later messages.

    The stream is scored with the saved model and is never used for training. Returns each record with its actual
    and predicted topic.
    """
    with Replay(spark, data_dir) as replay:
        is_routable = (
            col("topic").isin("chat", "reviews", "alerts")
            & col("msg_value").isNotNull()
        )
        is_before_cutoff = col("msg_ts") < utc_midnight(first_routed_day)
        training_df = (
            replay.read("topic_records")
            .filter(is_routable & is_before_cutoff)
            .select(*RECORD_KEYS, "msg_value")
            .distinct()
        )
        model_path = None
        if model := train_router(with_text(training_df)):
            model_path = replay.output("model")
            model.save(model_path)
        records_df = replay.stream(
            replace(
                replay.table("topic_records"), where=is_routable & ~is_before_cutoff
            )
        )
        sink = BatchFolderSink(replay.output("routed"))
        return (
            jobs.route_messages(
                records_df, model_path, sink, checkpoint=replay.checkpoint()
            )
            .result()
            .drop("batch_id")
        )
