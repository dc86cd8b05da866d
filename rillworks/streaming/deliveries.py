"""Ordered replay of stored rows, one range partition (a delivery) per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, get, lit, percentile_approx, when

from rillworks.sources import FileSource, Source
from rillworks.storage import Folder
from rillworks.streaming.job import StreamJob
from rillworks.streaming.progress import BatchHistory

UNLIMITED_FILES = 2**31 - 1

_DELIVERY_NO_COLUMN = "delivery_no"
_FILES_PER_TASK = 4


class Deliveries(Source):
    """Range-partitions ``df`` by ``sort_key`` into deliveries that are moved to an input directory one at a time.

    ``boundaries`` must be ascending. Delivery 1 contains the rows below the first boundary; the last contains all
    remaining rows, including null keys. Watermarked jobs need historical data replayed in event-time order like
    this, or they would drop older rows as late data. A small number of deliveries is written without a shuffle;
    larger numbers are rebalanced first, so that tasks do not each write a file per delivery. Each delivery is
    published with a single rename, so ``path`` must be on a file system with atomic renames.
    """

    def __init__(
        self, df: DataFrame, sort_key: Column, boundaries: Sequence[object], path: str
    ) -> None:
        root_dir = Folder(df.sparkSession, path)
        self._waiting = root_dir / "waiting"
        self._inbox = (root_dir / "inbox").create()
        numbered_df = df.withColumn(
            _DELIVERY_NO_COLUMN, _range_partition_index(sort_key, boundaries) + 1
        )
        if len(boundaries) >= _FILES_PER_TASK:
            numbered_df = numbered_df.hint("rebalance", _DELIVERY_NO_COLUMN)
        numbered_df.write.partitionBy(_DELIVERY_NO_COLUMN).parquet(self._waiting.path)
        self.schema = df.schema
        self.numbers = sorted(
            int(partition_dir.name.partition("=")[2])
            for partition_dir in self._waiting.glob(f"{_DELIVERY_NO_COLUMN}=*")
        )

    @classmethod
    def by_share(
        cls, df: DataFrame, sort_key: Column, weights: Sequence[float], path: str
    ) -> Deliveries:
        """Create deliveries ordered by a numeric ``sort_key``, with sizes roughly proportional to ``weights``."""
        *cumulative_weights, total_weight = accumulate(weights)
        quantiles = [
            cumulative_weight / total_weight for cumulative_weight in cumulative_weights
        ]
        accuracy = max(1000, 20 * len(weights))
        boundaries = (
            df.agg(percentile_approx(sort_key, quantiles, accuracy)).first()[0]
            if quantiles
            else None
        )
        return cls(df, sort_key, boundaries or [], path)

    def inbox(self, max_files_per_trigger: int = UNLIMITED_FILES) -> FileSource:
        return FileSource(
            self._inbox.path,
            self.schema.json(),
            max_files_per_trigger,
            "parquet",
            recursive=True,
        )

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.inbox().read(spark, checkpoint)

    def land(self, delivery_no: int) -> None:
        """Move a delivery into the input directory. This is a no-op for an empty delivery."""
        if delivery_no in self.numbers:
            (self._waiting / f"{_DELIVERY_NO_COLUMN}={delivery_no}").move_to(
                self._inbox / f"delivery-{delivery_no}"
            )

    def feed(
        self, job: StreamJob, delivery_numbers: Sequence[int] | None = None
    ) -> BatchHistory:
        """Run a job that reads this source, publishing all or selected deliveries, each after the previous commits."""
        with job.running() as query:
            history = BatchHistory(query)
            for delivery_no in (
                self.numbers if delivery_numbers is None else delivery_numbers
            ):
                self.land(delivery_no)
                query.processAllAvailable()
                history.refresh()
        return history

    def number_of(self, batch_id: Column) -> Column:
        """Map a batch ID from :meth:`feed` to its delivery number. Assumes that the job runs no empty batches."""
        return get(lit(self.numbers).cast("array<int>"), batch_id.cast("int"))


def _range_partition_index(sort_key: Column, boundaries: Sequence[object]) -> Column:
    """Count the ascending ``boundaries`` at or below ``sort_key`` by binary search. Nulls go to the last partition."""
    if not boundaries:
        return lit(0)
    boundary_array = array(*map(lit, boundaries))

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            sort_key >= get(boundary_array, index + stride - 1), index + stride
        ).otherwise(index)

    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])
    return when(sort_key.isNull(), len(boundaries)).otherwise(
        aggregate(strides, lit(0), advance_index)
    )
