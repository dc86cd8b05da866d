"""Load tests that measure the sustainable throughput of a job and its sink on corpus lines at increasing rates.

Each load test takes ``build_job``, which builds the job from its source, such as
``partial(copy, spark, sink=sink, checkpoint=checkpoint)`` or the equivalent for ``word_count``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from rillworks.arguments import require_integer
from rillworks.sources import FileSource, RateSource, Source
from rillworks.storage import Folder
from rillworks.streaming.deliveries import UNLIMITED_FILES
from rillworks.streaming.generators import SampledLineSource
from rillworks.streaming.job import StreamJob
from rillworks.streaming.progress import Batch, BatchHistory, batch_table
from rillworks.workspace import Workspace

JobBuilder = Callable[[Source], StreamJob]

_CONVERGENCE_RATIO = 1.25


def run_live_load_test(
    corpus_df: DataFrame,
    build_job: JobBuilder,
    *,
    peak_rows_per_second: int,
    seconds: int,
    interval_seconds: int = 1,
) -> DataFrame:
    """Ramp a live rate source linearly to the peak over ``seconds`` and return the :func:`build_load_report` result."""
    require_integer("interval_seconds", interval_seconds, minimum=1)
    job = build_job(
        SampledLineSource(
            corpus_df, RateSource(peak_rows_per_second, ramp_up_seconds=seconds)
        )
    )
    batches = replace(job, trigger_seconds=interval_seconds).run_for(seconds)
    return build_load_report(corpus_df.sparkSession, batches, interval_seconds)


def run_recorded_load_test(
    corpus_df: DataFrame,
    build_job: JobBuilder,
    ticks_df: DataFrame,
    *,
    seconds: float,
    interval_seconds: float = 1,
    first_rows: int = 16_000,
) -> DataFrame:
    """Search for the throughput limit for up to ``seconds`` and return the :func:`build_load_report` result.

    The first batch warms up the job with all of ``ticks_df``. For each later batch, the ticks are downsampled or
    replicated to the target load before timing starts, so the result does not depend on the number of input ticks.
    """
    require_integer("first_rows", first_rows, minimum=1)
    spark = ticks_df.sparkSession
    n_ticks = ticks_df.count()
    with Workspace(spark) as workspace:
        staging_dir, input_dir = (
            Folder(spark, workspace.scratch(name)).create()
            for name in ("waiting", "inbox")
        )
        source = FileSource(
            input_dir.path, ticks_df.schema, UNLIMITED_FILES, "parquet", recursive=True
        )
        with build_job(SampledLineSource(corpus_df, source)).running() as query:
            history = BatchHistory(query)

            def probe_load(load_df: DataFrame) -> bool:
                n_completed = len(history)
                load_df.write.parquet((staging_dir / "load").path)
                (staging_dir / "load").move_to(input_dir / f"load-{n_completed}")
                while len(history) == n_completed and query.isActive:
                    query.processAllAvailable()
                return list(history)[-1].seconds <= interval_seconds

            probe_load(ticks_df)
            deadline, attempts, target_rows = time.monotonic() + seconds, [], first_rows
            while n_ticks and target_rows and time.monotonic() < deadline:
                attempts.append(
                    (
                        target_rows,
                        probe_load(_scale_ticks(ticks_df, target_rows / n_ticks)),
                    )
                )
                target_rows = _next_load(attempts)
    return build_load_report(spark, history, interval_seconds)


def build_load_report(
    spark: SparkSession, batches: Iterable[Batch], interval_seconds: float
) -> DataFrame:
    """Compute throughput metrics for a run in which each batch represents ``interval_seconds`` of input.

    A batch ``kept_up`` if it finished within the interval; otherwise a backlog would build. ``sustained_per_second``
    is the highest input rate among batches that kept up, or null if none did. It is the job's limit only if
    ``limit_found``, which requires two batches that fell behind at higher rates; otherwise it is a lower bound. The
    first batch is a warm-up and is excluded from both of these metrics.
    """
    batches = list(batches)
    max_sustained_rows = max(
        (
            batch.input_rows
            for batch in batches[1:]
            if batch.seconds <= interval_seconds
        ),
        default=None,
    )
    overloaded_batches = [
        batch for batch in batches[1:] if batch.input_rows > (max_sustained_rows or 0)
    ]
    return batch_table(spark, batches).withColumns(
        {
            "offered_per_second": col("input_rows") / interval_seconds,
            "processed_per_second": try_divide("input_rows", "seconds"),
            "kept_up": col("seconds") <= interval_seconds,
            "sustained_per_second": lit(max_sustained_rows).cast("double")
            / interval_seconds,
            "limit_found": lit(len(overloaded_batches) >= 2),
        }
    )


def _scale_ticks(ticks_df: DataFrame, factor: float) -> DataFrame:
    """Replicate each tick ``factor`` times on average, giving each copy a new counter ``value``."""
    rounding_offset = pmod(xxhash64("value"), 2**52) / 2**52
    sampled_df = ticks_df.withColumn("copies", floor(rounding_offset + factor)).filter(
        col("copies") > 0
    )
    repartitioned_df = sampled_df.repartition(
        ticks_df.sparkSession.sparkContext.defaultParallelism, "value"
    )
    replicated_df = repartitioned_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return replicated_df.withColumn("value", xxhash64("value", "copy")).select(
        *ticks_df.columns
    )


def _next_load(attempts: Sequence[tuple[int, bool]]) -> int:
    """Return the next batch size, or 0 to stop: double while the job keeps up, retry a first failure, then bisect."""
    max_sustained_rows = max(
        (n_rows for n_rows, kept_up in attempts if kept_up), default=0
    )
    failed_loads = sorted(
        n_rows for n_rows, _ in attempts if n_rows > max_sustained_rows
    )
    if len(failed_loads) < 2:
        return failed_loads[0] if failed_loads else 2 * max_sustained_rows
    if not max_sustained_rows:
        return failed_loads[0] // 4
    return (
        (max_sustained_rows + failed_loads[0]) // 2
        if failed_loads[0] > _CONVERGENCE_RATIO * max_sustained_rows + 1
        else 0
    )
