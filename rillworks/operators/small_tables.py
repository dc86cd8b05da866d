"""Helpers for creating small tables and checking table size before broadcasting."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, from_json, lit, octet_length
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.rillworks.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_BYTES_PER_VALUE = 16


class TableSize(NamedTuple):
    rows: int
    fits_broadcast: bool


def measure_table_size(df: DataFrame) -> TableSize:
    """Count a flat table's rows and estimate its in-memory size, which compressed file sizes do not reflect."""
    if not all(isinstance(column.dataType, AtomicType) for column in df.schema):
        raise ValueError("nested columns cannot be measured")
    variable_width_cols = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, (BinaryType, StringType))
    ]
    row_count, *lengths = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in variable_width_cols)
    ).first()
    estimated_bytes = row_count * _BYTES_PER_VALUE * (len(df.schema) + 1) + sum(
        length or 0 for length in lengths
    )
    return TableSize(row_count, estimated_bytes <= broadcast_limit(df.sparkSession))


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame, size: TableSize | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit. Larger tables fall back to a shuffle join."""
    return broadcast(df) if (size or measure_table_size(df)).fits_broadcast else df


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: str | StructType
) -> DataFrame:
    """Create a table from a few Python rows. Unlike ``createDataFrame``, this starts no Python workers on executors."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.tvf.inline(from_json(lit(rows_json), ArrayType(schema)))


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a table that the optimizer recognizes as an empty relation."""
    return create_small_table(spark, [], schema).limit(0)
