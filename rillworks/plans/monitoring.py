"""Monitoring reports for topic traffic and data loss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillworks.functions.times import HOUR, MINUTE, SECOND
from rillworks.operators.delivery import audit_counters, reconcile_events
from rillworks.operators.offsets import (
    TOPIC_PARTITION_KEYS,
    check_start_offsets,
    count_records,
)
from rillworks.operators.traffic import (
    backlog_by_log,
    lateness_by_log,
    score_hourly_traffic,
    throughput_by_minute,
)
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import Replay, read_table
from rillworks.streaming.topics import track_events, track_throughput

START_OFFSET_CHECK_SQL = """
WITH logs AS (
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(DISTINCT msg_offset) AS offsets
    FROM topic_records
    GROUP BY ALL
)
SELECT topic, partition_no, start_offset, first_offset, last_offset, coalesce(offsets, 0) AS records,
       CASE WHEN start_offset >= 0 AND start_offset < first_offset THEN first_offset - start_offset ELSE 0 END AS lost,
       CASE WHEN records = 0 THEN 'empty'
            WHEN lost > 0 THEN 'expired'
            WHEN start_offset >= 0 AND start_offset - 1 > last_offset THEN 'ahead'
            ELSE 'ok' END AS status
FROM logs FULL JOIN start_offsets USING (topic, partition_no)
"""


def topic_data_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partitions whose starting offsets have expired or are past the log end, before they fail a job."""
    start_offsets_df = read_table(spark, data_dir, "start_offsets")
    partition_stats_df = count_records(
        read_table(spark, data_dir, "topic_records"), TOPIC_PARTITION_KEYS
    )
    return check_start_offsets(
        partition_stats_df, start_offsets_df, fail_on_data_loss=False
    ).fillna({"records": 0})


BACKLOG_SQL = f"""
SELECT topic, partition_no, count(*) AS records,
       sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
       min(msg_ts) AS oldest_ts
FROM {sql.DISTINCT_RECORDS} LEFT JOIN start_offsets USING (topic, partition_no)
WHERE {sql.IS_FROM_START}
GROUP BY ALL
"""


def topic_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the backlog from a job's starting offsets, to help choose its batch size limit."""
    start_offsets_df = read_table(spark, data_dir, "start_offsets")
    return backlog_by_log(
        read_table(spark, data_dir, "topic_records"), start_offsets_df
    )


LATENESS_SQL = f"""
WITH lags AS (
    SELECT topic, partition_no,
           greatest(max({sql.epoch_millis("msg_ts")}) OVER earlier - {sql.epoch_millis("msg_ts")}, 0) AS late_ms
    FROM {sql.DISTINCT_RECORDS}
    WINDOW earlier AS (
        PARTITION BY topic, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (late_ms > 0) AS late_records,
       count(*) FILTER (late_ms > 60000) AS over_minute, count(*) FILTER (late_ms > 3600000) AS over_hour,
       max(late_ms) AS max_late_ms
FROM lags
GROUP BY ALL
"""


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order records in each partition, to help choose a watermark delay."""
    return lateness_by_log(read_table(spark, data_dir, "topic_records"))


THROUGHPUT_SQL = f"""
WITH timed AS (
    SELECT *, {sql.floor_time("msg_ts", MINUTE)} AS minute_start, {sql.floor_time("msg_ts", SECOND)} AS second_start
    FROM topic_records
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic, second_start) AS in_second,
           count(*) OVER (PARTITION BY topic, minute_start, partition_no) AS in_partition
    FROM timed
)
SELECT topic, minute_start, count(*) AS records,
       sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
       max(in_second) AS peak_per_second, max(in_partition) AS largest_partition
FROM counted
GROUP BY ALL
"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's throughput per minute, including peak rate and partition skew."""
    with Replay(spark, data_dir) as replay:
        job = track_throughput(
            replay.stream_records(),
            replay.output("seconds"),
            checkpoint=replay.checkpoint(),
        )
        return throughput_by_minute(job.result())


SCORED_HOURS_SQL = f"""
WITH counts AS (
    SELECT topic, {sql.floor_time("msg_ts", HOUR)} AS hour_start, count(*) AS count
    FROM {sql.DISTINCT_RECORDS}
    GROUP BY ALL
), calendar AS (
    SELECT topic, hour, TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_hours(hour) AS hour_start
    FROM (SELECT topic, unnest(range(168)) AS hour FROM (SELECT DISTINCT topic FROM counts))
), hours AS (
    SELECT topic, hour, hour_start, coalesce(count, 0) AS records
    FROM calendar LEFT JOIN counts USING (topic, hour_start)
), baseline AS (
    SELECT topic, hour % 24 AS hour_of_day, median(records)::BIGINT AS expected
    FROM hours
    WHERE hour < 120
    GROUP BY topic, hour_of_day
    QUALIFY sum(sum(records)) OVER (PARTITION BY topic) > 0
)
SELECT hours.topic, hour_start, records, expected, (records + 1) / (expected + 1) AS ratio,
       CASE WHEN ratio >= 2 THEN 'surge' WHEN ratio <= 0.5 THEN 'stall' ELSE 'normal' END AS status
FROM hours JOIN baseline ON baseline.topic = hours.topic AND hour_of_day = hour % 24
WHERE hour >= 120
"""


def throughput_anomalies(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 3)
) -> DataFrame:
    """Build each topic's hour-of-day baseline from five days of traffic, and flag stalls and surges in the next two."""
    return score_hourly_traffic(
        read_table(spark, data_dir, "topic_records"),
        first_day,
        history_days=5,
        scored_days=2,
    )


_PAYLOAD_OBJECT = sql.json_object("try(decode(msg_value))")

COUNTER_RUNS_SQL = f"""
WITH counters AS (
    SELECT {sql.json_integer("document", "value")}::HUGEINT AS counter, count(*) AS records,
           if(count(*) = 1, 'once', 'repeated') AS status
    FROM (SELECT {_PAYLOAD_OBJECT} AS document FROM {sql.DISTINCT_RECORDS} WHERE topic = 'ticks')
    WHERE counter IS NOT NULL
    GROUP BY counter
), placed AS (
    SELECT *, counter - row_number() OVER (PARTITION BY status ORDER BY counter) AS run,
           lead(counter) OVER (ORDER BY counter) AS next_counter
    FROM counters
)
SELECT min(counter)::BIGINT AS first_counter, max(counter)::BIGINT AS last_counter, status,
       sum(records)::BIGINT AS records
FROM placed
GROUP BY status, run
UNION ALL
SELECT (counter + 1)::BIGINT, (next_counter - 1)::BIGINT, 'missing', 0 FROM placed WHERE next_counter > counter + 1
"""


def sink_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a rate-to-topic test, reporting the counter ranges that were delivered once, duplicated or missing."""
    return audit_counters(
        read_table(spark, data_dir, "topic_records").filter(col("topic") == "ticks")
    )


RECONCILED_EVENTS_SQL = f"""
WITH by_file AS (
    SELECT {sql.json_integer("document", "event_id")} AS event_id, count(*) AS lines, min(landed_at) AS first_landed
    FROM (SELECT *, {sql.json_object("line_text")} AS document FROM json_lines)
    GROUP BY ALL
), by_topic AS (
    SELECT {sql.json_integer("document", "event_id")} AS event_id, count(*) AS records, min(msg_ts) AS first_sent
    FROM (SELECT *, {_PAYLOAD_OBJECT} AS document FROM {sql.DISTINCT_RECORDS} WHERE topic = 'applog')
    GROUP BY ALL
)
SELECT event_id, coalesce(lines, 0) AS in_files, coalesce(records, 0) AS in_topic, first_landed, first_sent,
       {sql.epoch_millis("first_landed")} - {sql.epoch_millis("first_sent")} AS lag_ms
FROM by_file FULL JOIN by_topic USING (event_id)
WHERE event_id IS NOT NULL
"""


def log_paths_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log events from the file and topic sources to detect missing events, duplicates and lag."""
    with Replay(spark, data_dir) as replay:
        lines_df = replay.stream(replay.table("json_lines"))
        records_df = replay.stream_records(["applog"])
        job = track_events(
            lines_df,
            records_df,
            replay.output("sightings"),
            checkpoint=replay.checkpoint(),
        )
        return reconcile_events(job.result())
