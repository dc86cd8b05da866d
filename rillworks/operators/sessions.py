"""Sessionization that lets a late-arriving row extend a session or merge two sessions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, unix_micros

from rillworks.functions.text import decode_utf8, count_words
from rillworks.functions.times import floor_time
from rillworks.operators.groups import KeyedAggregator, unit_count
from rillworks.operators.messages import RECORD_KEYS


@dataclass(frozen=True)
class Sessionizer:
    """Groups rows by ``key`` into sessions separated by more than ``gap_seconds`` of inactivity.

    Each session has ``first_ts``, ``last_ts`` and the ``sums`` columns. Rows are pre-aggregated into time slots as
    long as the gap. Rows in one slot are less than a gap apart, so they share a session regardless of later data.
    Each key has at most one row per slot, which keeps the sort small even for hot keys.
    """

    key: str
    sums: Sequence[str]
    gap_seconds: int

    def as_slots(self, df: DataFrame, time: str) -> DataFrame:
        """Assign each row to a time slot, in the schema that :meth:`total_slots` expects."""
        slot = floor_time(time, self.gap_seconds).alias("slot")
        return df.select(
            self.key,
            slot,
            col(time).alias("first_ts"),
            col(time).alias("last_ts"),
            *self.sums,
        )

    def total_slots(self, slots: DataFrame) -> DataFrame:
        return KeyedAggregator(
            [self.key, "slot"], self.sums, minima=["first_ts"], maxima=["last_ts"]
        )(slots)

    def join_slots(self, slot_totals: DataFrame) -> DataFrame:
        """Merge the output of :meth:`total_slots` into sessions."""
        window = Window.partitionBy(self.key).orderBy("slot")
        gap_micros = unix_micros("first_ts") - unix_micros(lag("last_ts").over(window))
        flagged = slot_totals.withColumn(
            "starts_session", gap_micros > self.gap_seconds * 1_000_000
        )
        with_session_ids = flagged.withColumn(
            "slot", count_if("starts_session").over(window)
        )
        return self.total_slots(with_session_ids.drop("starts_session")).drop("slot")


def make_sender_sessionizer(gap_seconds: int) -> Sessionizer:
    """Create a sessionizer for the output of :func:`sender_activity`."""
    return Sessionizer("msg_key", ["messages", "words"], gap_seconds)


def sender_activity(records: DataFrame) -> DataFrame:
    """Return the records with a non-null key, with ``messages`` set to 1 and the payload's word count in ``words``."""
    word_count = count_words(decode_utf8(col("msg_value"))).alias("words")
    keyed = records.filter(col("msg_key").isNotNull())
    return keyed.select(
        *RECORD_KEYS, "msg_key", "msg_ts", unit_count().alias("messages"), word_count
    )
