"""Publish completed data files by moving them to their final output directories."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from rillworks.storage import Folder

# Each task commits its files directly to the output directory, which is safe when a marker signals completion.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# The file system's metadata service limits rename throughput, so more concurrency does not help.
_MAX_TASKS = 64


def publish_files(moves: Sequence[tuple[Folder, Folder]]) -> None:
    """Move Spark's data files for each ``(source, target)`` directory pair. Safe to retry after a crash.

    A new target needs a single directory rename. If the target exists, executors move the files, so the driver's work
    does not grow with the file count. The driver moves them one by one only if Arrow cannot open the file system.
    """
    uri_pairs = []
    for source, target in moves:
        if not target.exists():
            target.parent.create()
            source.move_to(target)
        elif _is_arrow_accessible(target):
            uri_pairs.append((source.uri, target.uri))
        else:
            for file in source.glob("part-*"):
                file.move_to(target / file.name)
    if uri_pairs:
        _move_in_tasks(moves[0][0].spark, uri_pairs)


def _is_arrow_accessible(folder: Folder) -> bool:
    try:
        FileSystem.from_uri(folder.uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _move_in_tasks(spark: SparkSession, uri_pairs: Sequence[tuple[str, str]]) -> None:
    """Move files on the executors, hash-partitioned by name so a retried task moves only its own remaining files."""
    num_tasks = min(spark.sparkContext.defaultParallelism, _MAX_TASKS)

    def move_assigned_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task_ids = batch["id"].to_pylist()
            for source_uri, target_uri in uri_pairs:
                (fs, source_path), (_, target_path) = FileSystem.from_uri(
                    source_uri
                ), FileSystem.from_uri(target_uri)
                for name in (
                    entry.base_name
                    for entry in fs.get_file_info(FileSelector(source_path))
                ):
                    if (
                        name.startswith("part-")
                        and zlib.crc32(name.encode()) % num_tasks in task_ids
                    ):
                        fs.move(f"{source_path}/{name}", f"{target_path}/{name}")
            yield batch

    spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
        move_assigned_files, "id bigint"
    ).write.format("noop").mode("append").save()
