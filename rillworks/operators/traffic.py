"""Topic traffic metrics: throughput, volume anomalies, lateness and backlog."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_millis,
    unix_seconds,
    when,
)

from rillworks.functions.times import HOUR, MINUTE, SECOND, floor_time, utc_midnight
from rillworks.operators.groups import KeyedAggregator, unit_count
from rillworks.operators.messages import RECORD_KEYS
from rillworks.operators.offsets import (
    EARLIEST,
    LATEST,
    TOPIC_PARTITION_KEYS,
    count_records,
)
from rillworks.operators.sequences import with_preceding_aggregates
from rillworks.operators.small_tables import broadcast_if_small

SECOND_TOTALS = KeyedAggregator(
    [*TOPIC_PARTITION_KEYS, "second"], sums=["records", "payload_bytes"]
)


def traffic_by_second(records: DataFrame) -> DataFrame:
    """Select each record's topic partition, timestamp ``second`` and size as input for :data:`SECOND_TOTALS`."""
    return records.select(
        *TOPIC_PARTITION_KEYS,
        floor_time("msg_ts", SECOND).alias("second"),
        unit_count().alias("records"),
        _payload_bytes().alias("payload_bytes"),
    )


def throughput_by_minute(second_totals: DataFrame) -> DataFrame:
    """Roll up per-second partition totals by topic and minute, with the peak count per second and per partition."""
    keys = ["topic", "minute_start"]
    subtotals = (
        second_totals.withColumn("minute_start", floor_time("second", MINUTE))
        .groupingSets(
            [[*keys, "second"], [*keys, "partition_no"]],
            *keys,
            "second",
            "partition_no",
        )
        .agg(F.sum("records").alias("rows"), F.sum("payload_bytes").alias("bytes"))
    )
    is_per_second = col("second").isNotNull()
    return subtotals.groupBy(*keys).agg(
        F.sum(when(is_per_second, col("rows"))).alias("records"),
        F.sum(when(is_per_second, col("bytes"))).alias("payload_bytes"),
        F.max(when(is_per_second, col("rows"))).alias("peak_per_second"),
        F.max(when(~is_per_second, col("rows"))).alias("largest_partition"),
    )


def score_hourly_traffic(
    records: DataFrame,
    first_day: date,
    history_days: int,
    scored_days: int,
    threshold: float = 2.0,
) -> DataFrame:
    """Compare each hour of the scored days with a baseline for the same hour of day in the preceding history days.

    ``expected`` is the median historical count (the upper median for an even number of days). ``ratio`` is
    (records + 1) / (expected + 1); at or above ``threshold`` it is a surge, and at or below 1 / ``threshold`` a stall.
    Hours without records count as 0 in both periods, redelivered records count once, and topics without any history
    are not scored.
    """
    start = utc_midnight(first_day)
    end = utc_midnight(first_day + timedelta(history_days + scored_days))
    start_seconds = int(start.timestamp())
    history_hours = 24 * history_days
    hour = floor((unix_seconds("msg_ts") - start_seconds) / HOUR).cast("int")
    in_range = records.filter(
        (col("msg_ts") >= start) & (col("msg_ts") < end)
    ).withColumn("hour", hour)
    # Each topic's map is bounded: at most one entry per hour in the date range.
    topic_counts = (
        count_records(in_range, ["topic", "hour"])
        .groupBy("topic")
        .agg(
            map_from_entries(collect_list(struct("hour", "records"))).alias("counts"),
            F.min("hour").alias("first"),
        )
    )

    def get_count(hour_index: Column) -> Column:
        return coalesce(try_element_at("counts", hour_index), lit(0))

    scored_hours = sequence(
        lit(history_hours), lit(history_hours + 24 * scored_days - 1)
    )
    topic_hours = topic_counts.filter(col("first") < history_hours).withColumn(
        "hour", explode(scored_hours)
    )
    history = array(
        *(get_count(col("hour") % 24 + 24 * day) for day in range(history_days))
    )
    scored = topic_hours.select(
        "topic",
        timestamp_seconds(col("hour").cast("bigint") * HOUR + start_seconds).alias(
            "hour_start"
        ),
        get_count(col("hour")).alias("records"),
        sort_array(history)[history_days // 2].alias("expected"),
    ).withColumn("ratio", (col("records") + 1) / (col("expected") + 1))
    status = (
        when(col("ratio") >= threshold, "surge")
        .when(col("ratio") <= 1 / threshold, "stall")
        .otherwise("normal")
    )
    return scored.withColumn("status", status)


def lateness_by_log(records: DataFrame) -> DataFrame:
    """Summarize event-time lateness per topic partition, in whole milliseconds.

    Lateness is how far a record lags the maximum timestamp at any lower offset, which is how long a window would
    have had to wait for it. Redelivered records count once.
    """
    event_times = records.select(
        *RECORD_KEYS, unix_millis("msg_ts").alias("millis")
    ).distinct()
    with_running_max = with_preceding_aggregates(
        event_times, TOPIC_PARTITION_KEYS, "msg_offset", {"millis": F.max}
    )
    late_ms = greatest(col("millis_before") - col("millis"), lit(0))
    return with_running_max.groupBy(*TOPIC_PARTITION_KEYS).agg(
        count("*").alias("records"),
        count_if(late_ms > 0).alias("late_records"),
        count_if(late_ms > MINUTE * 1000).alias("over_minute"),
        count_if(late_ms > HOUR * 1000).alias("over_hour"),
        F.max(late_ms).alias("max_late_ms"),
    )


def backlog_by_log(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return a subscriber's backlog for each topic partition with unread records, given its starting offsets.

    ``records`` and ``payload_bytes`` count a redelivered record once; ``oldest_ts`` is the earliest unread timestamp.
    """
    record_sizes = records.select(
        *RECORD_KEYS, "msg_ts", _payload_bytes().alias("bytes")
    )
    start = coalesce("start_offset", lit(EARLIEST))
    is_unread = (start == EARLIEST) | ((start != LATEST) & (col("msg_offset") >= start))
    unread = (
        record_sizes.join(
            broadcast_if_small(start_offsets), list(TOPIC_PARTITION_KEYS), "left"
        )
        .filter(is_unread)
        .select(*record_sizes.columns)
    )
    metrics = (
        count("*").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        F.min("msg_ts").alias("oldest_ts"),
    )
    return unread.distinct().groupBy(*TOPIC_PARTITION_KEYS).agg(*metrics)


def daily_manifest(records: DataFrame) -> DataFrame:
    """Summarize an archive's contents per ``topic`` and ``msg_day``."""
    return records.groupBy("topic", "msg_day").agg(
        count("*").alias("records"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        F.sum(_byte_count("msg_value")).alias("value_bytes"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )


def _payload_bytes() -> Column:
    return _byte_count("msg_key") + _byte_count("msg_value")


def _byte_count(column: str) -> Column:
    return coalesce(octet_length(column), lit(0)).cast("bigint")
