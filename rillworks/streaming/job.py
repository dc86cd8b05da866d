"""Streaming job definition and query lifecycle management."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillworks.arguments import validate_choice, require_arguments, require_integer
from rillworks.sinks.base import OUTPUT_MODES, RunOptions, Sink
from rillworks.streaming.progress import BatchHistory
from rillworks.streaming.progress_log import ProgressLog
from rillworks.streaming.settings import (
    TRACK_STATE_ROWS_SETTING,
    STATE_PARTITIONS_SETTING,
    stream_defaults,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. It can be run any number of times; each run resumes from the checkpoint.

    ``output_mode`` controls what each micro-batch writes to the sink: new rows (append), changed rows (update) or
    the full result (complete). ``trigger_seconds`` is the trigger interval; 0 means as soon as possible.
    Query failures propagate to the caller regardless of how the job is run.

    ``state_partitions`` applies only to the first run; after that, the checkpoint fixes the partition count.
    ``progress_log`` is the directory of a :class:`~rillworks.streaming.progress_log.ProgressLog`, which is written
    by every run method except :meth:`start`.
    """

    rows: DataFrame
    sink: Sink
    checkpoint: str
    output_mode: str = "append"
    trigger_seconds: int = 0
    state_partitions: int | None = None
    progress_log: str | None = None

    def __post_init__(self) -> None:
        require_arguments(checkpoint=self.checkpoint)
        validate_choice("output_mode", self.output_mode, OUTPUT_MODES)
        require_integer("trigger_seconds", self.trigger_seconds, minimum=0)
        if self.state_partitions is not None:
            require_integer("state_partitions", self.state_partitions, minimum=1)

    def start(self) -> StreamingQuery:
        """Start the query in the background and return it."""
        with self._settings():
            return self._start(processingTime=f"{self.trigger_seconds} seconds")

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        """Run in the background during a ``with`` block. A batch interrupted on exit is reprocessed by the next run."""
        with self._supervised(self.start()) as query:
            yield query
            if error := query.exception():
                raise error

    def run(self) -> None:
        """Run until the query is stopped externally."""
        with self.running() as query:
            query.awaitTermination()

    def run_until(self, should_stop: Callable[[BatchHistory], bool]) -> BatchHistory:
        """Run until ``should_stop`` returns True for the batches that this run has committed."""
        with self.running() as query:
            return _follow(query, should_stop, poll_seconds=0.1)

    def run_for(self, seconds: float) -> BatchHistory:
        deadline = time.monotonic() + seconds
        return self.run_until(lambda _: time.monotonic() >= deadline)

    def drain(self) -> BatchHistory:
        """Process all currently available data, respecting the source's per-batch limits, then stop."""
        with self._settings(), self._supervised(
            self._start(availableNow=True)
        ) as query:
            return _follow(query, lambda _: False, poll_seconds=5)

    def output(self) -> DataFrame:
        """Return the current contents of the sink."""
        return self.sink.read(self.rows.sparkSession, self.rows.schema)

    def result(self) -> DataFrame:
        """Run :meth:`drain` and return the contents of the sink."""
        self.drain()
        return self.output()

    def state(self) -> DataFrame:
        """Read the job's aggregation state from the checkpoint, as the struct columns ``key`` and ``value``."""
        spark = self.rows.sparkSession
        return (
            spark.read.format("statestore").load(self.checkpoint).select("key", "value")
        )

    def _settings(self) -> AbstractContextManager[None]:
        required_settings = (
            {TRACK_STATE_ROWS_SETTING: "true"} if self.progress_log else {}
        )
        if self.state_partitions:
            required_settings[STATE_PARTITIONS_SETTING] = str(self.state_partitions)
        return stream_defaults(
            self.rows.sparkSession, self.checkpoint, required_settings
        )

    @contextmanager
    def _supervised(self, query: StreamingQuery) -> Iterator[StreamingQuery]:
        """Stop the query on exit, before closing its progress log, so that the final batch is logged."""
        progress_log = (
            ProgressLog(self.rows.sparkSession, self.progress_log)
            if self.progress_log
            else None
        )
        with progress_log.following(query) if progress_log else nullcontext():
            try:
                yield query
            finally:
                query.stop()

    def _start(self, **trigger: object) -> StreamingQuery:
        return self.sink.start(
            self.rows, RunOptions(self.checkpoint, self.output_mode.lower(), trigger)
        )


def _follow(
    query: StreamingQuery,
    should_stop: Callable[[BatchHistory], bool],
    poll_seconds: float,
) -> BatchHistory:
    history = BatchHistory(query)
    while not query.awaitTermination(poll_seconds) and not should_stop(history):
        history.refresh()
    return history
