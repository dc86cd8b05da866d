"""Sketches for approximate word statistics over a stream. Their size is independent of the vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nth_value,
    pmod,
    when,
    xxhash64,
)

from rillworks.functions.text import words
from rillworks.operators.groups import KeyedAggregator
from rillworks.operators.small_tables import broadcast_if_small
from rillworks.operators.words import count_words, tokenize, tokenize_with_totals

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def sketch_vocabulary(
    df: DataFrame, text: Column | str, keys: Sequence[str]
) -> DataFrame:
    """Return the exact number of ``tokens`` and a HyperLogLog ``sketch`` of the words in each group."""
    # The sketch ignores empty strings, so hash first to make sure the empty word is counted.
    sketch = hll_sketch_agg(xxhash64("word"), _REGISTER_BITS)
    return (
        tokenize(df, text, keys)
        .groupBy(*keys)
        .agg(count("*").alias("tokens"), sketch.alias("sketch"))
    )


def estimate_vocabulary(
    sketches: DataFrame, series_keys: Sequence[str], period_col: str
) -> DataFrame:
    """Replace each ``sketch`` with distinct count estimates: ``period_words`` and, per series, ``words_so_far``."""
    cumulative = (
        Window.partitionBy(*series_keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates = {
        "period_words": hll_sketch_estimate("sketch"),
        "words_so_far": hll_sketch_estimate(hll_union_agg("sketch").over(cumulative)),
    }
    return sketches.withColumns(estimates).drop("sketch")


@dataclass(frozen=True)
class HeavyHittersSketch:
    """Finds the words that make up more than ``share`` of a stream, using a Misra-Gries summary.

    The summary holds at most 2 / ``share`` words, plus a null word with the total N. On overflow, all word counts are
    decremented by the same amount until enough reach zero. No count is underestimated by more than
    ``share`` * N / 2, regardless of input order (Agarwal et al., "Mergeable Summaries", 2012).
    """

    share: float = 0.001

    COLUMNS: ClassVar[str] = "word string, count bigint"

    def __post_init__(self) -> None:
        if not 1e-6 <= self.share <= 1:
            raise ValueError("share must lie between 0.000001 and 1")

    @property
    def counters(self) -> int:
        return math.ceil(2 / self.share)

    def update(self, summary: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the summary updated with the words in the batch's ``text`` column."""
        counts = KeyedAggregator(["word"], sums=["count"])(
            tokenize_with_totals(batch, words("text")).union(summary)
        )
        order = desc("count"), asc_nulls_first("word")
        # Take the total row, one word per counter, and one more word whose count sets the decrement.
        top_counts = counts.orderBy(*order).limit(self.counters + 2)
        global_window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = coalesce(
            nth_value("count", self.counters + 2).over(global_window), lit(0)
        )
        updated = top_counts.withColumn(
            "count", col("count") - when(col("word").isNull(), 0).otherwise(decrement)
        )
        return updated.filter(col("count") > 0)

    def report(self, summary: DataFrame) -> DataFrame:
        """Return all words above ``share`` and none below half of it, each with its ``estimate`` and the ``total``."""
        total = summary.filter(col("word").isNull()).agg(F.sum("count")).scalar()
        candidates = summary.dropna().select(
            "word", col("count").alias("estimate"), total.alias("total")
        )
        return candidates.filter(col("estimate") >= col("total") * self.share / 2)


@dataclass(frozen=True)
class WordCountMinSketch:
    """Estimates word frequencies using the count-min sketch of Cormode and Muthukrishnan (2005).

    An estimate is never below the true count. The probability that it overestimates by more than ``error`` times the
    total word count is at most ``risk``. The sketch is a table of cells, so Spark can both update and query it.
    """

    error: float = 0.0001
    risk: float = 0.007

    COLUMNS: ClassVar[str] = "cell bigint, count bigint"

    def __post_init__(self) -> None:
        if not (0 < self.error < 1 and 0 < self.risk < 1):
            raise ValueError("error and risk must lie between 0 and 1")

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1 / self.risk))

    def update(self, sketch: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the sketch updated with the words in the batch's ``text`` column."""
        increments = count_words(batch, "text").select(self._cells(), "count")
        return KeyedAggregator(["cell"], sums=["count"])(increments.union(sketch))

    def look_up(self, sketch: DataFrame, query_words: DataFrame) -> DataFrame:
        """Return the ``estimate`` for each distinct ``word`` in ``query_words``, with the ``total`` word count."""
        # Each occurrence increments exactly one cell in the sketch's first row, so that row sums to the total.
        total = (
            sketch.filter(col("cell") < self.width)
            .agg(coalesce(F.sum("count"), lit(0)))
            .scalar()
        )
        probes = query_words.select("word").distinct().select("word", self._cells())
        cell_counts = probes.join(broadcast_if_small(sketch), "cell", "left").fillna(
            {"count": 0}
        )
        return (
            cell_counts.groupBy("word")
            .agg(F.min("count").alias("estimate"))
            .withColumn("total", total)
        )

    def _cells(self) -> Column:
        """Generate one row for each cell that ``word`` hashes to."""
        buckets = [
            pmod(xxhash64(lit(row), "word"), lit(self.width))
            for row in range(self.depth)
        ]
        cells = [row * self.width + bucket for row, bucket in enumerate(buckets)]
        return explode(array(*cells)).alias("cell")
