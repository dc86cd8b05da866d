"""Shared test helpers."""

from __future__ import annotations

import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillworks.sources import FileSource

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)


def monday_plus(**delta: float) -> datetime:
    return MONDAY + timedelta(**delta)


def make_record(
    topic: str,
    offset: int,
    value=b"",
    *,
    key=None,
    partition: int = 0,
    ts: datetime = MONDAY,
) -> tuple:
    """Build a topic archive row."""
    return (
        key,
        value.encode() if isinstance(value, str) else value,
        topic,
        partition,
        offset,
        ts,
        0,
    )


def make_arrow_table(rows: Iterable[Sequence], columns: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps converted to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def count_words(texts: Iterable[str | None]) -> Counter:
    return Counter(
        word for text in texts if text is not None for word in text.split(" ")
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows, including duplicates, match the DuckDB result. Doubles allow for rounding error."""
    expected_table = run_sql(query, data_dir)
    assert actual_df.columns == expected_table.column_names
    expected_rows = [
        tuple(
            (
                pytest.approx(v, rel=1e-9, abs=0, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in row
        )
        for row in collect_tuples(expected_table)
    ]
    assert collect_tuples(actual_df) == expected_rows


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


class Inbox:
    """A landing directory for test files, which a stream reads in order, one file per micro-batch."""

    def __init__(self, base_dir: Path, columns: str = "value string") -> None:
        self.folder = base_dir / "inbox"
        self.folder.mkdir(parents=True)
        self._columns = columns
        self._landed = 0

    def land_text(self, content: str, subfolder: str = "") -> Path:
        return self._land(subfolder, lambda path: path.write_bytes(content.encode()))

    def land_rows(self, *rows: Sequence) -> Path:
        return self._land(
            "", lambda path: pq.write_table(make_arrow_table(rows, self._columns), path)
        )

    def source(self, file_format: str = "text", **options) -> FileSource:
        return FileSource(
            str(self.folder),
            StructType.fromDDL(self._columns).json(),
            1,
            file_format,
            **options,
        )

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.source("parquet").read(spark, checkpoint)

    def _land(self, subfolder: str, write_file) -> Path:
        self._landed += 1
        (self.folder / subfolder).mkdir(parents=True, exist_ok=True)
        staging_path = self.folder / ".landing"
        write_file(staging_path)
        mtime = time.time() - 1000 + self._landed
        os.utime(staging_path, (mtime, mtime))
        return staging_path.rename(self.folder / subfolder / f"file-{self._landed}")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
