"""Rate sources that generate rows with a ``timestamp`` and a zero-based counter, ``value``."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, explode, lit, sequence

from rillworks.arguments import require_integer
from rillworks.sources.base import Source


@dataclass(frozen=True)
class RateSource(Source):
    """Generates rows at a fixed rate, optionally ramping up to it over ``ramp_up_seconds``."""

    rows_per_second: int
    ramp_up_seconds: int = 0

    def __post_init__(self) -> None:
        require_integer("rows_per_second", self.rows_per_second, minimum=1)
        require_integer("ramp_up_seconds", self.ramp_up_seconds, minimum=0)

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        reader = spark.readStream.format("rate")
        return reader.options(
            rowsPerSecond=self.rows_per_second, rampUpTime=f"{self.ramp_up_seconds}s"
        ).load()


@dataclass(frozen=True)
class BurstSource(Source):
    """Generates bursts of ``rows_per_burst`` rows, on average every ``seconds_per_burst`` (may be fractional).

    All rows in a burst have the same timestamp and are produced by one task, so they can be written to one file.
    """

    rows_per_burst: int
    seconds_per_burst: float

    def __post_init__(self) -> None:
        require_integer("rows_per_burst", self.rows_per_burst, minimum=1)
        if not 1e-6 <= self.seconds_per_burst < math.inf:
            raise ValueError("seconds_per_burst must be at least a microsecond")

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.bursts(
            RateSource(math.ceil(self._bursts_per_second)).read(spark, checkpoint)
        )

    def bursts(self, ticks_df: DataFrame) -> DataFrame:
        """Downsample ticks to the burst rate and expand each remaining tick into a burst.

        Spark supports only integer rates, so the tick rate is rounded up and the extra ticks are dropped here.
        """
        sample_ratio = self._bursts_per_second / math.ceil(self._bursts_per_second)

        def count_bursts_before(tick: Column) -> Column:
            scaled = tick * sample_ratio.numerator + (sample_ratio.denominator - 1)
            return call_function("div", scaled, lit(sample_ratio.denominator))

        burst_index = count_bursts_before(col("value"))
        counters = sequence(
            burst_index * self.rows_per_burst,
            (burst_index + 1) * self.rows_per_burst - 1,
        )
        burst_starts_df = ticks_df.filter(
            count_bursts_before(col("value") + 1) > burst_index
        )
        return burst_starts_df.select("timestamp", explode(counters).alias("value"))

    @property
    def _bursts_per_second(self) -> Fraction:
        return 1 / Fraction(self.seconds_per_burst).limit_denominator(1_000_000)
