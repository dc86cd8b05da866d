"""Validate, resolve and apply a subscriber's starting offsets for each topic partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    try_add,
    when,
)

EARLIEST = -2
LATEST = -1
TOPIC_PARTITION_KEYS = ("topic", "partition_no")
START_OFFSET_COLUMNS = "topic string, partition_no int, start_offset bigint"

_MAX_REPORTED_PARTITIONS = 10


class DataLossError(RuntimeError):
    """Raised when a subscriber's starting offset is outside the partition's available range."""


def count_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``first_offset``, ``last_offset`` and the number of ``records`` per group, ignoring redeliveries.

    Offsets are mostly contiguous, so they are shuffled as bitmaps of 64 offsets each.
    """
    offset = col("msg_offset")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = records.groupBy(
        *dict.fromkeys([*keys, *TOPIC_PARTITION_KEYS]), shiftright(offset, 6)
    ).agg(
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        bit_or(bit).alias("seen"),
    )
    return bitmaps.groupBy(*keys).agg(
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum(bit_count("seen")).alias("records"),
    )


def get_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and ``last_offset`` of each topic partition."""
    bounds = F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias(
        "last_offset"
    )
    return records.groupBy(*TOPIC_PARTITION_KEYS).agg(*bounds)


def check_start_offsets(
    offset_ranges: DataFrame, start_offsets: DataFrame, fail_on_data_loss: bool = True
) -> DataFrame:
    """Validate ``start_offsets`` against ``offset_ranges``, returning one row per partition in either input.

    ``lost`` is the number of offsets between the start and the earliest retained record. ``status`` is ``empty`` if
    the partition has no records, ``expired`` if offsets were lost, ``ahead`` if the start is past the log end offset,
    and ``ok`` otherwise. Expired and ahead partitions raise :class:`DataLossError` if ``fail_on_data_loss`` is true.
    """
    start = col("start_offset")
    first = col("first_offset")
    last = col("last_offset")
    is_expired = (start >= 0) & (start < first)
    status = (
        when(first.isNull(), "empty")
        .when(is_expired, "expired")
        .when((start >= 0) & (start > try_add(last, lit(1))), "ahead")
        .otherwise("ok")
    )
    lost = when(is_expired, first - start).otherwise(0)
    report = start_offsets.join(
        offset_ranges, list(TOPIC_PARTITION_KEYS), "full"
    ).withColumns({"lost": lost, "status": status})
    if fail_on_data_loss:
        out_of_range = (
            report.filter(col("status").isin("expired", "ahead"))
            .orderBy(*TOPIC_PARTITION_KEYS)
            .take(_MAX_REPORTED_PARTITIONS)
        )
        if out_of_range:
            details = ", ".join(
                f"{row.topic}/{row.partition_no} ({row.status})" for row in out_of_range
            )
            raise DataLossError(
                f"starting offsets lie outside their logs, among them {details}"
            )
    return report


def resolve_start_offsets(report: DataFrame) -> DataFrame:
    """Resolve a :func:`check_start_offsets` report to absolute offsets, omitting partitions with no lower bound."""
    start = col("start_offset")
    resolved = when(start == LATEST, col("last_offset") + 1).when(
        start != EARLIEST, start
    )
    return report.select(
        *TOPIC_PARTITION_KEYS, resolved.cast("bigint").alias("start_offset")
    ).dropna()


def filter_from_start_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Return the records at or after the offsets from :func:`resolve_start_offsets`."""
    return _filter_by_start_offsets(records, start_offsets, ~_is_before_start())


def filter_before_start_offsets(
    records: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Return the records that :func:`filter_from_start_offsets` excludes."""
    return _filter_by_start_offsets(records, start_offsets, _is_before_start())


def _is_before_start() -> Column:
    return (col("msg_offset") < col("start_offset")).eqNullSafe(True)


def _filter_by_start_offsets(
    records: DataFrame, start_offsets: DataFrame, condition: Column
) -> DataFrame:
    return (
        records.join(start_offsets, list(TOPIC_PARTITION_KEYS), "left")
        .filter(condition)
        .select(*records.columns)
    )
