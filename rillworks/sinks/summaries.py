"""Sinks that maintain stream aggregates in files instead of the executors' state store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillworks.sinks.base import RunOptions, Sink
from rillworks.sinks.merged_folder import (
    BEFORE_FIRST_BATCH,
    MergeFunction,
    MergedFolder,
)


@dataclass(frozen=True)
class RollupSink(Sink):
    """Maintains associative, commutative aggregates, such as the sum, minimum and maximum per key.

    ``merge`` aggregates rows while preserving their schema. This sink suits keys with a time component: the result
    grows without bound and must keep accepting late data, but old periods incur only storage cost.
    ``initial`` rows, such as historical aggregates, are written once before the first batch.
    """

    path: str
    merge: MergeFunction
    initial: DataFrame | None = None

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        store = MergedFolder(df.sparkSession, self.path, df.schema, self.merge).claim(
            run_options
        )
        if self.initial is not None and store.is_empty():
            store.add(self.merge(self.initial), BEFORE_FIRST_BATCH)
        return (
            run_options.writer(df)
            .foreachBatch(
                lambda batch_df, batch_id: store.add(self.merge(batch_df), batch_id)
            )
            .start()
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return MergedFolder(spark, self.path, schema, self.merge).read()


@dataclass(frozen=True)
class SummarySink(Sink):
    """Maintains a bounded-size summary, replacing it with ``update(summary_df, batch_df)`` after each batch.

    ``columns`` is the summary schema as a DDL string. The first batch receives an empty summary.
    """

    path: str
    columns: str
    update: Callable[[DataFrame, DataFrame], DataFrame]

    def start(self, df: DataFrame, run_options: RunOptions) -> StreamingQuery:
        store = self._folder(df.sparkSession).claim(run_options)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.replace(self.update(store.read(before=batch_id), batch_df), batch_id)

        return run_options.writer(df).foreachBatch(write_batch).start()

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return self._folder(spark).read()

    def _folder(self, spark: SparkSession) -> MergedFolder:
        return MergedFolder(spark, self.path, StructType.fromDDL(self.columns))
