"""Compaction of the small files produced by long-running streams."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from rillworks.arguments import require_arguments, require_integer
from rillworks.functions.times import utc_day
from rillworks.operators.groups import KeyedAggregator
from rillworks.operators.small_tables import broadcast_if_small, create_small_table
from rillworks.publishing import publish_files
from rillworks.storage import Folder

_SOURCE_FILE_COLUMN = "_source_file"
_COUNT_COLUMNS = ("rows", "files_before", "files_after")
_NEIGHBOURING_ROWS = 1024


@dataclass(frozen=True)
class Compaction:
    """Compacts the Parquet files in ``source`` into ``target``, partitioned by ``day``, the UTC date of ``time``.

    Each day's output file count is its estimated source size divided by ``target_file_bytes``, capped at its input
    file count, so large partitions are written in parallel. The new files are published only after their per-day
    row counts have been validated against the source. The source is not modified. ``columns`` declares the schema
    in DDL; if omitted, the schema is read from the files.

    Runs are incremental and idempotent: each records the source files it processed, and later runs skip them. A
    rerun creates no duplicates, picks up late-arriving files, and completes any run interrupted while publishing.
    """

    source: str
    target: str
    time: str
    day: str
    target_file_bytes: int = 128 * 2**20
    columns: str | None = None

    def __post_init__(self) -> None:
        require_arguments(
            source=self.source, target=self.target, time=self.time, day=self.day
        )
        require_integer("target_file_bytes", self.target_file_bytes, minimum=1)

    def run(self, spark: SparkSession) -> DataFrame:
        """Compact new files and return per-day ``rows``, ``files_before`` and ``files_after`` across all runs."""
        target_dir = Folder(spark, self.target)
        previous_runs = list((target_dir / "_runs").finished("*").values())
        current_run = (target_dir / "_runs" / str(len(previous_runs))).write_once(
            lambda draft: self._draft(spark, draft, previous_runs)
        )
        runs = [*previous_runs, current_run]
        for run in runs:
            publish_files(
                [
                    (partition, target_dir / partition.name)
                    for partition in run.glob(f"rows/{self.day}=*")
                ]
            )
        reports_df = spark.read.schema(self._report_columns).parquet(
            *((run / "report").path for run in runs)
        )
        return KeyedAggregator([self.day], sums=_COUNT_COLUMNS)(reports_df)

    def output(self, spark: SparkSession) -> DataFrame:
        """Return the published rows, including the ``day`` partition column."""
        schema = (
            f"{self.columns}, `{self.day}` date"
            if self.columns
            else self._source_rows(spark).schema
        )
        return spark.read.schema(schema).parquet(self.target)

    @property
    def _report_columns(self) -> str:
        return ", ".join(
            [f"`{self.day}` date", *(f"`{name}` bigint" for name in _COUNT_COLUMNS)]
        )

    def _source_rows(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.columns) if self.columns else spark.read
        return reader.parquet(self.source).withColumn(self.day, utc_day(self.time))

    def _draft(
        self, spark: SparkSession, draft: str, earlier: Sequence[Folder]
    ) -> None:
        source_df = self._source_rows(spark)
        file_stats_df = self._file_shares(source_df)
        if earlier:
            processed_df = spark.read.schema(file_stats_df.schema).parquet(
                *((run / "sources").path for run in earlier)
            )
            file_stats_df = file_stats_df.join(
                processed_df, _SOURCE_FILE_COLUMN, "left_anti"
            )
        file_stats_df.write.parquet(f"{draft}/sources")
        file_stats_df = spark.read.schema(file_stats_df.schema).parquet(
            f"{draft}/sources"
        )
        agg_exprs = (
            F.sum("rows").alias("rows"),
            count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
        daily_stats = (
            file_stats_df.groupBy(col(self.day).alias("day")).agg(*agg_exprs).collect()
        )

        output_df = self._place(
            _with_origin(source_df, only_files=file_stats_df if earlier else None),
            daily_stats,
        )
        output_df.select(*source_df.columns).write.partitionBy(self.day).parquet(
            f"{draft}/rows"
        )

        staged_by_day = (
            spark.read.schema(source_df.schema)
            .parquet(f"{draft}/rows")
            .groupBy(self.day)
        )
        staged_counts = staged_by_day.agg(
            count("*"), count_if(col("_metadata.row_index") == 0)
        ).collect()
        if {day: row_count for day, row_count, _ in staged_counts} != {
            stats.day: stats.rows for stats in daily_stats
        }:
            raise RuntimeError(
                f"the rows in {draft} do not add up to the source's, so they were not published"
            )
        files_after = {day: file_count for day, _, file_count in staged_counts}
        report_rows = [
            (stats.day, stats.rows, stats.files, files_after[stats.day])
            for stats in daily_stats
        ]
        create_small_table(spark, report_rows, self._report_columns).write.parquet(
            f"{draft}/report"
        )

    def _file_shares(self, rows: DataFrame) -> DataFrame:
        """Return the row count (``rows``) and estimated size (``bytes``) per source file and day."""
        file_path = col("_metadata.file_path").alias(_SOURCE_FILE_COLUMN)
        modified_at = unix_micros("_metadata.file_modification_time").alias("changed")
        counts_df = rows.groupBy(
            file_path, modified_at, col("_metadata.file_size").alias("size"), self.day
        ).count()
        row_fraction = col("count") / F.sum("count").over(
            Window.partitionBy(_SOURCE_FILE_COLUMN)
        )
        estimated_bytes = (row_fraction * col("size")).alias("bytes")
        return counts_df.select(
            _SOURCE_FILE_COLUMN,
            "changed",
            self.day,
            col("count").alias("rows"),
            estimated_bytes,
        )

    def _place(self, rows: DataFrame, days: Sequence[Row]) -> DataFrame:
        """Repartition to one task per output file, using a lookup table with one row per calendar day."""
        file_counts = [
            min(stats.files, math.ceil(stats.bytes / self.target_file_bytes))
            for stats in days
        ]
        plan_rows = zip(
            (stats.day for stats in days),
            file_counts,
            accumulate(file_counts, initial=0),
        )
        plan_df = create_small_table(
            rows.sparkSession, plan_rows, "_day date, _tasks int, _first_task int"
        )
        partition_id = col("_first_task") + pmod("_stretch", "_tasks")
        joined_df = rows.join(
            broadcast_if_small(plan_df), col(self.day).eqNullSafe(col("_day"))
        )
        return joined_df.repartitionById(
            max(sum(file_counts), 1), partition_id.cast("int")
        )


def _with_origin(rows: DataFrame, only_files: DataFrame | None) -> DataFrame:
    """Add each row's source file path and chunk hash, and filter to ``only_files`` if given.

    A chunk is a range of consecutive rows in a file. Chunks are kept together because adjacent rows compress well.
    """
    chunk_hash = xxhash64(
        "_metadata.file_path", floor(col("_metadata.row_index") / _NEIGHBOURING_ROWS)
    )
    annotated_df = rows.withColumns(
        {_SOURCE_FILE_COLUMN: col("_metadata.file_path"), "_stretch": chunk_hash}
    )
    if only_files is None:
        return annotated_df
    # Spark pushes this filter down to the file listing, so most old files are pruned without being opened.
    min_modified_at = timestamp_micros(
        lit(only_files.agg(F.min("changed")).first()[0]).cast("bigint")
    )
    recent_df = annotated_df.filter(
        col("_metadata.file_modification_time") >= min_modified_at
    )
    return recent_df.join(
        broadcast_if_small(only_files.select(_SOURCE_FILE_COLUMN)),
        _SOURCE_FILE_COLUMN,
        "left_semi",
    )
