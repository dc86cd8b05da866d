"""Input row counts and durations for the micro-batches of a run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rillworks.operators.small_tables import create_small_table


class Batch(NamedTuple):
    batch_id: int
    input_rows: int
    seconds: float


class BatchHistory:
    """The batches that one run has committed so far.

    Spark retains only the last 100 progress updates by default, so longer runs must call :meth:`refresh` periodically.
    """

    def __init__(self, query: StreamingQuery) -> None:
        self._query = query
        self._batches: dict[int, Batch] = {}

    def __iter__(self) -> Iterator[Batch]:
        self.refresh()
        return iter(list(self._batches.values()))

    def __len__(self) -> int:
        self.refresh()
        return len(self._batches)

    @property
    def input_rows(self) -> int:
        return sum(batch.input_rows for batch in self)

    def refresh(self) -> None:
        last_progress = self._query.lastProgress
        if last_progress is None or last_progress.batchId in self._batches:
            return
        has_gap = last_progress.batchId - 1 not in self._batches
        for progress in self._query.recentProgress if has_gap else [last_progress]:
            if ran_batch(progress):
                seconds = progress.durationMs["triggerExecution"] / 1000
                self._batches[progress.batchId] = Batch(
                    progress.batchId, progress.numInputRows, seconds
                )


def ran_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether the trigger added a batch to the sink. Idle streams also report progress."""
    return "addBatch" in progress.durationMs


def batch_table(spark: SparkSession, batches: Iterable[Batch]) -> DataFrame:
    return create_small_table(
        spark, batches, "batch_id bigint, input_rows bigint, seconds double"
    )
