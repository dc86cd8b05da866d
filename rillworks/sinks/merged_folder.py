"""Merge-on-read storage with one directory per batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillworks.operators.small_tables import create_empty_table
from rillworks.sinks.base import RunOptions, write_to_noop
from rillworks.storage import Folder

MergeFunction = Callable[[DataFrame], DataFrame]

BEFORE_FIRST_BATCH = -1


class MergedSegment(NamedTuple):
    """The merged output of batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    files: Folder


class MergedFolder:
    """Incrementally updates a large result in plain files, with write cost proportional to the size of the change.

    Each batch writes only its own rows as a segment, and ``merge`` combines rows from any number of batches, for
    example by summing or keeping the latest row per key. Every ``fan_in`` segments are compacted into one,
    recursively, so both the number of segments read and the number of rewrites per row grow logarithmically with
    the batch count. Each batch is written only once, so replays are idempotent.

    Segments written by this instance are deleted ``kept_batches`` batches after being superseded, which gives
    in-flight reads time to finish. Segments from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeFunction = lambda df: df,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        fan_in: int = 16,
        kept_batches: int = 4,
    ) -> None:
        self._root = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._file_settings = {**(options or {}), "format": file_format}
        self._fan_in = fan_in
        self._kept_batches = kept_batches
        self._own_parts: list[MergedSegment] = []

    def claim(self, run_options: RunOptions) -> MergedFolder:
        """Refuse to go on from the batches of another checkpoint."""
        run_options.require_own_output(
            self._root, [segment.last for segment in self._current_parts()]
        )
        return self

    def is_empty(self) -> bool:
        return not self._current_parts()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting segments when due. The rows within ``df`` must already be merged."""
        num_batches = 1
        while batch_id > 0 and (batch_id + 1) % (num_batches * self._fan_in) == 0:
            num_batches *= self._fan_in
        first_id = batch_id + 1 - num_batches
        if num_batches > 1:
            to_compact = [
                segment
                for segment in self._current_parts(before=batch_id)
                if segment.last >= first_id
            ]
            first_id = min([first_id, *(segment.first for segment in to_compact)])
            df = self._merge(df.unionByName(self._load(to_compact)))
        self._commit(df, first_id, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> str:
        """Replace the entire result with ``df`` and return the path of its data directory."""
        return self._commit(df, BEFORE_FIRST_BATCH, batch_id).path

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the merged result of all batches, or of those with IDs less than ``before``."""
        segments = self._current_parts(before)
        return (
            self._merge(self._load(segments))
            if len(segments) > 1
            else self._load(segments)
        )

    def read_unmerged(self, before: float = math.inf) -> DataFrame:
        """Return the unmerged input of :meth:`read`, so that callers can filter by key before merging."""
        return self._load(self._current_parts(before))

    def current_paths(self) -> str | None:
        """Return a glob pattern for the segments that :meth:`read` loads, or ``None`` if there are none."""
        segments = self._current_parts()
        return self._pattern(segments) if segments else None

    def _pattern(self, segments: Sequence[MergedSegment]) -> str:
        relative_paths = (
            f"{segment.files.parent.name}/{segment.files.name}" for segment in segments
        )
        return f"{self._root.path}/{{{','.join(relative_paths)}}}"

    def _current_parts(self, before: float = math.inf) -> list[MergedSegment]:
        segments = []
        for name, data_dir in self._root.finished("batches_*").items():
            _, first_id, _, last_id = name.split("_")
            segments.append(MergedSegment(int(first_id), int(last_id), data_dir))
        active_segments = []
        for segment in sorted(segments, key=lambda segment: -segment.last):
            if segment.last < before:
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _load(self, segments: Sequence[MergedSegment]) -> DataFrame:
        spark = self._root.spark
        if not segments:
            return create_empty_table(spark, self._schema)
        return spark.read.schema(self._schema).load(
            [segment.files.path for segment in segments], **self._file_settings
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.save(path, **self._file_settings)

    def _commit(self, df: DataFrame, first_id: int, last_id: int) -> Folder:
        segment_dir = self._root / f"batches_{first_id}_to_{last_id}"
        is_new = not segment_dir.exists()
        if not is_new and self._root.finished(segment_dir.name):
            write_to_noop(df)
        data_dir = segment_dir.write_once(lambda path: self._write(df, path))
        if is_new:
            self._own_parts.append(MergedSegment(first_id, last_id, data_dir))
        self._remove_replaced_parts(last_id - self._kept_batches)
        return data_dir

    def _remove_replaced_parts(self, max_batch_id: int) -> None:
        candidates = [
            segment for segment in self._own_parts if segment.last <= max_batch_id
        ]
        for segment in candidates:
            if any(newer.first <= segment.last < newer.last for newer in candidates):
                segment.files.parent.remove()
                self._own_parts.remove(segment)
