"""Helpers for running Python functions on executors over size-bounded Arrow blocks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rillworks
from rillworks.storage import Folder
from rillworks.workspace import Workspace

BLOCK_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: WeakSet = WeakSet()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to every block of ``df``. It must return the columns declared in ``schema_ddl``.

    A block is never empty and exceeds ``block_bytes`` by at most one row, which bounds task memory.
    """
    distribute_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_into_blocks(batch, block_bytes):
                yield _to_record_batch(func(block), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to every group of ``df``. The caller must choose grouping keys that bound the group size."""
    distribute_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), schema)), schema_ddl
    )


def _split_into_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // block_bytes, return_index=True, return_counts=True
    )
    return (
        batch.slice(start, length)
        for start, length in zip(starts, lengths, strict=True)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already deployed as an archive."""
    package_dir = Path(rillworks.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Folder(spark, Workspace(spark).output("rillworks-tasks.zip"))
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _contexts_with_library.add(spark.sparkContext)
