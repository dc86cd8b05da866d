"""A sink that previews a stream on standard output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from rillworks.arguments import require_integer
from rillworks.sinks.base import RunOptions, Sink


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints the first rows of each batch, truncating long values unless ``truncate`` is false.

    Spark's built-in console sink collects the whole batch to the driver just to print a few rows. Here each task
    consumes its entire partition, as stateful streams require, but returns at most ``rows_shown`` rows for display.
    """

    rows_shown: int = 20
    truncate: bool = True

    def __post_init__(self) -> None:
        require_integer("rows_shown", self.rows_shown, minimum=1)

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        return run_options.writer(df).foreachBatch(self._show).start()

    def _show(self, batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}", flush=True)
        batch_df.orderBy(monotonically_increasing_id()).show(
            self.rows_shown, self.truncate
        )
