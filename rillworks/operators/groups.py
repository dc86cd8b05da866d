"""Per-key aggregations. Each partially aggregates within tasks before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class KeyedAggregator:
    """Aggregates to one row per key while preserving the input columns, so the output can be re-aggregated."""

    keys: Sequence[str]
    sums: Sequence[str] = ()
    minima: Sequence[str] = ()
    maxima: Sequence[str] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        agg_specs = ((F.sum, self.sums), (F.min, self.minima), (F.max, self.maxima))
        agg_exprs = [
            agg_fn(name).alias(name) for agg_fn, names in agg_specs for name in names
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)


def unit_count() -> Column:
    """Return a literal 1, cast to bigint to match the type of its sum."""
    return lit(1).cast("bigint")


def running_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` per key. On a stream, counts cover its entire lifetime and state is never evicted."""
    return df.groupBy(*keys).count()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    # A plain column allows hash aggregation, whereas a struct forces sort-based aggregation.
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    value_aggs = [
        max_by(name, sort_key).alias(name)
        for name in df.columns
        if name not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(F.max(sort_key).alias("_rank"), *value_aggs)
    order_columns = (
        col("_rank").alias(order_by[0]) if len(order_by) == 1 else col("_rank.*")
    )
    return latest.select("*", order_columns).select(*df.columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines them
    before the shuffle. The aggregation emits the rows updated in each batch, and those seen in no other batch are
    new. State holds every distinct row; a watermark on one of the columns bounds it, at the cost of dropping late rows.
    """
    # In a streaming query this is the time the batch was planned, which is stable across retries and replays.
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    first_and_last = F.min("_batch_time").alias("_first"), F.max("_batch_time").alias(
        "_last"
    )
    seen = with_batch_time.groupBy(*stream.columns).agg(*first_and_last)
    return seen.filter(col("_first") == col("_last")).drop("_first", "_last")


def deduplicate_by_digest(stream: DataFrame, digest: Column) -> DataFrame:
    """Keep the first row of a stream for each ``digest``. State holds only digests, so rows may be of any size.

    Rows are first deduplicated with a salt derived from the input partition, so the task that handles a hot digest
    receives a bounded number of duplicates.
    """
    salt = spark_partition_id() % _SALT_BUCKETS
    salted = stream.withColumns({"_digest": digest, "_lane": salt})
    return (
        salted.dropDuplicates(["_digest", "_lane"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_lane")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the group limit within each task before the shuffle, but only up to ``windowGroupLimitThreshold``.
    """
    max_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > max_limit:
        raise ValueError(
            f"raise spark.sql.optimizer.windowGroupLimitThreshold to rank {limit} rows per group"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
