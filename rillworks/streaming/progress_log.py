"""A table of per-batch metrics for monitoring and comparing long-running experiments."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rillworks.operators.small_tables import create_small_table
from rillworks.storage import Folder
from rillworks.streaming.progress import ran_batch

COLUMNS = (
    "batch_no bigint, run_no int, input_rows bigint, updated_keys bigint, state_keys bigint, state_bytes bigint, "
    "duration_ms bigint, batch_id bigint, started_at timestamp"
)

_POLL_INTERVAL_SECONDS = 2


class ProgressLog:
    """A plain Parquet directory with one row of query progress metrics per non-empty batch.

    ``batch_no`` numbers those batches from 1 across all runs, and ``run_no`` numbers the runs. Rows are appended every
    few seconds while the job runs. Each batch is logged at most once; a killed process loses any unwritten entries.
    Use each log with only one checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(COLUMNS).parquet(self._folder.path)

    @contextmanager
    def following(self, query: StreamingQuery) -> Iterator[None]:
        """Log the query's batches during the block. Logging errors do not stop the job and are raised on exit."""
        stop_event = Event()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(self._follow, query, stop_event)
            try:
                yield
            finally:
                stop_event.set()
            future.result()

    def _follow(self, query: StreamingQuery, stop_event: Event) -> None:
        run_no = len(
            (self._folder / "_runs" / str(query.runId)).create().parent.glob("*")
        )
        max_exprs = coalesce(F.max("batch_no"), lit(0)), coalesce(
            F.max("batch_id"), lit(-1)
        )
        last_batch_no, last_batch_id = self.read().agg(*max_exprs).first()
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = stop_event.wait(_POLL_INTERVAL_SECONDS)
            recent_batches = filter(ran_batch, query.recentProgress)
            if new_batches := [
                progress
                for progress in recent_batches
                if progress.numInputRows and progress.batchId > last_batch_id
            ]:
                rows = [
                    (batch_no, run_no, *_extract_metrics(progress))
                    for batch_no, progress in enumerate(new_batches, last_batch_no + 1)
                ]
                create_small_table(self._folder.spark, rows, COLUMNS).write.mode(
                    "append"
                ).parquet(self._folder.path)
                last_batch_no, last_batch_id = (
                    last_batch_no + len(new_batches),
                    new_batches[-1].batchId,
                )


def _extract_metrics(progress: StreamingQueryProgress) -> tuple:
    state_operators = progress.stateOperators
    return (
        progress.numInputRows,
        sum(operator.numRowsUpdated for operator in state_operators),
        sum(operator.numRowsTotal for operator in state_operators),
        sum(operator.memoryUsedBytes for operator in state_operators),
        progress.durationMs["triggerExecution"],
        progress.batchId,
        progress.timestamp,
    )
