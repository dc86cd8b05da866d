"""Running aggregates over sequences too large for a single task, such as the log of a topic partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, shiftright

_BLOCK_BITS = (16, 24)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    block_bits: Sequence[int] = _BLOCK_BITS,
) -> DataFrame:
    """Add ``<column>_before`` for each of the ``aggregates``, over rows with the same key and a lower ``order_col``.

    Each aggregate must be able to merge its own partial results, like ``F.sum`` or ``F.max``. ``order_col`` must be
    a non-null bigint that is unique within each key; gaps are allowed.

    A window partitioned only by key would put a whole sequence into one task. Instead, rows are split into blocks by
    the high bits of ``order_col``, and each block is seeded with a carry row holding the aggregate of all preceding
    blocks. Carries are computed recursively on far fewer rows. With the default bits, a window partition holds at
    most 2^16 input rows or 2^24 block totals, regardless of how ``order_col`` is distributed.
    """

    def add_running_aggregates(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                f"{name}_before": agg(name).over(window)
                for name, agg in aggregates.items()
            }
        )

    if not block_bits:
        return add_running_aggregates(df, keys)
    block_col = f"_block_{len(block_bits)}"
    with_block = df.withColumn(block_col, shiftright(order_col, block_bits[0]))
    totals = with_block.groupBy(*keys, block_col).agg(
        *(agg(name).alias(name) for name, agg in aggregates.items())
    )
    carry_rows = with_preceding_aggregates(
        totals, keys, block_col, aggregates, block_bits[1:]
    ).select(
        *keys, block_col, *(col(f"{name}_before").alias(name) for name in aggregates)
    )
    # Carry rows have a null order_col, so they sort first in their block.
    seeded = with_block.unionByName(carry_rows, allowMissingColumns=True)
    return (
        add_running_aggregates(seeded, [*keys, block_col])
        .filter(col(order_col).isNotNull())
        .drop(block_col)
    )
