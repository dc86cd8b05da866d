"""Audit message delivery for loss, duplicates and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_add,
    unix_millis,
    when,
)

from rillworks.functions.binding import evaluate_once, let
from rillworks.functions.json_values import json_integer, parse_json_object, json_string
from rillworks.functions.text import try_decode_utf8
from rillworks.functions.times import utc_day, zoned_time
from rillworks.operators.groups import KeyedAggregator, unit_count
from rillworks.operators.messages import RECORD_KEYS
from rillworks.operators.sequences import with_preceding_aggregates

OBSERVATION_AGGREGATOR = KeyedAggregator(
    ["event_id", *RECORD_KEYS], sums=["lines"], minima=["first_landed", "first_sent"]
)

_PERCENTILES = (50, 90, 99)
_PERCENTILE_ACCURACY = 10_000


def audit_counters(records: DataFrame, field: str = "value") -> DataFrame:
    """Return the maximal ranges of consecutive counters that were received once, duplicated or missing.

    The counter is the JSON integer ``field`` in a record's payload. Records without one are ignored, and
    redeliveries are deduplicated. The ranges span the minimum to the maximum counter. Missing counters are derived
    from the gaps between received ranges, so the cost does not depend on how many are missing.
    """
    counter = evaluate_once(
        _integer_field(try_decode_utf8(col("msg_value")), field)
    ).alias("counter")
    received_counts = (
        records.select(*RECORD_KEYS, counter)
        .dropna()
        .distinct()
        .groupBy("counter")
        .count()
    )

    def build_range(
        first: Column, last: Column, status: Column, count: Column
    ) -> Column:
        return struct(
            first.alias("first_counter"),
            last.alias("last_counter"),
            status.alias("status"),
            count.alias("records"),
        )

    first = col("first")
    gap_start = try_add("previous", lit(1))
    gap = when(
        gap_start < first,
        build_range(gap_start, first - 1, lit("missing"), lit(0).cast("bigint")),
    )
    received_range = build_range(first, col("last"), col("status"), col("records"))
    return _received_counter_ranges(received_counts).select(
        inline(array_compact(array(gap, received_range)))
    )


def _received_counter_ranges(received_counts: DataFrame) -> DataFrame:
    """Group received counters into consecutive ranges by status, each with the ``previous`` received counter."""
    is_once = col("count") == 1
    agg_inputs = {
        "once": is_once.cast("bigint"),
        "repeated": (~is_once).cast("bigint"),
        "arrived": col("counter"),
    }
    running_aggs = {"once": F.sum, "repeated": F.sum, "arrived": F.max}
    ordered = with_preceding_aggregates(
        received_counts.withColumns(agg_inputs), [], "counter", running_aggs
    )
    # Gaps and islands: a counter minus its rank within its status is constant across a range, so it is the group key.
    rank = coalesce(
        when(is_once, col("once_before")).otherwise(col("repeated_before")), lit(0)
    )
    status = when(is_once, "once").otherwise("repeated")
    return ordered.groupBy(status.alias("status"), col("counter") - rank).agg(
        F.min("counter").alias("first"),
        F.max("counter").alias("last"),
        F.sum("count").alias("records"),
        min_by("arrived_before", "counter").alias("previous"),
    )


def daily_latency(records: DataFrame, field: str = "timestamp") -> DataFrame:
    """Aggregate latency by ``msg_day``, in milliseconds from the JSON payload's ``field`` to the record timestamp.

    ``records`` and ``max_ms`` are exact. ``p50_ms``, ``p90_ms`` and ``p99_ms`` are approximate percentiles with a
    rank error of at most 0.01% of the day's records. Payloads without a valid timestamp in ``field`` are ignored.
    """
    payload = parse_json_object(try_decode_utf8(col("msg_value")), [field])
    event_time = let(payload, lambda fields: zoned_time(json_string(fields[field])))
    latency = evaluate_once(unix_millis("msg_ts") - unix_millis(event_time)).alias(
        "latency"
    )
    daily_stats = (
        records.select(utc_day("msg_ts").alias("msg_day"), latency)
        .dropna()
        .groupBy("msg_day")
        .agg(
            F.count("*").alias("records"),
            percentile_approx(
                "latency", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
            ).alias("percentiles"),
            F.max("latency").alias("max_ms"),
        )
    )
    percentiles = [
        col("percentiles")[index].alias(f"p{p}_ms")
        for index, p in enumerate(_PERCENTILES)
    ]
    return daily_stats.select("msg_day", "records", *percentiles, "max_ms")


def extract_event_observations(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Union the file lines and topic records that have a JSON ``event_id``, for :data:`OBSERVATION_AGGREGATOR`.

    Records keep their topic position so that redeliveries are deduplicated regardless of when they arrive.
    """
    file_events = lines.select(
        evaluate_once(_integer_field(col("line_text"), "event_id")).alias("event_id"),
        unit_count().alias("lines"),
        col("landed_at").alias("first_landed"),
    )
    topic_events = records.select(
        evaluate_once(
            _integer_field(try_decode_utf8(col("msg_value")), "event_id")
        ).alias("event_id"),
        lit(0).cast("bigint").alias("lines"),
        col("msg_ts").alias("first_sent"),
        *RECORD_KEYS,
    )
    return file_events.unionByName(topic_events, allowMissingColumns=True).filter(
        col("event_id").isNotNull()
    )


def reconcile_events(observations: DataFrame) -> DataFrame:
    """Return each event's count and earliest timestamp per source, and the ``lag_ms`` of the files behind the topic."""
    events = observations.groupBy("event_id").agg(
        F.sum("lines").alias("in_files"),
        F.count("msg_offset").alias("in_topic"),
        F.min("first_landed").alias("first_landed"),
        F.min("first_sent").alias("first_sent"),
    )
    return events.withColumn(
        "lag_ms", unix_millis("first_landed") - unix_millis("first_sent")
    )


def _integer_field(text: Column, field: str) -> Column:
    return let(
        parse_json_object(text, [field]), lambda fields: json_integer(fields[field])
    )
