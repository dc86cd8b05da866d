"""File-based streaming sources."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rillworks.arguments import require_arguments, require_integer
from rillworks.functions.csv_fields import parse_line, parse_value
from rillworks.functions.text import is_blank
from rillworks.operators.json_lines import parse_json_lines
from rillworks.sources.base import Source

TEXT_SCHEMA = StructType([StructField("value", StringType())]).json()

# Options for external CSV files: quotes are escaped by doubling, dates in any other format parse as null, and a line
# with a very large number of extra fields does not fail the stream.
STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "maxColumns": "1000000",
}

# With these CSV options, records do not map one-to-one to UTF-8 lines, so Spark's CSV reader must split the file.
_WHOLE_FILE_OPTIONS = {"header", "multiline", "comment", "encoding", "charset"}
_UNLIMITED_FILE_AGE_SECONDS = 2**50


@dataclass(frozen=True)
class FileSource(Source):
    """Streams new files from a directory, up to ``max_files_per_trigger`` per micro-batch.

    ``schema`` is never inferred; pass Spark schema JSON or a StructType. ``options`` are passed to the reader.
    Spark ignores subdirectories that are not named ``key=value`` unless ``recursive`` is enabled.

    ``strict`` returns null for values that Spark's readers would parse leniently. JSON is then parsed with
    :func:`~rillworks.operators.json_lines.parse_json_lines`. In CSV, integers and decimals must be plain numbers
    (by default, Spark strips commas and reads "12,50" as 1250). Years must have four digits, and only lines of
    spaces and tabs count as blank.

    Files are ingested regardless of age, because a file moved into the directory keeps its modification time. As a
    result, Spark tracks every file name. ``max_file_age_seconds`` bounds that memory usage by skipping files that
    are older than the newest file by more than that age.
    """

    path: str
    schema: str | StructType
    max_files_per_trigger: int
    format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    recursive: bool = False
    strict: bool = False
    max_file_age_seconds: int | None = None

    def __post_init__(self) -> None:
        require_arguments(path=self.path, schema=self.schema, format=self.format)
        require_integer("max_files_per_trigger", self.max_files_per_trigger, minimum=1)
        if self.max_file_age_seconds is not None:
            require_integer(
                "max_file_age_seconds", self.max_file_age_seconds, minimum=1
            )
        parse_schema(self.schema)
        if self.strict and self.format.lower() not in ("json", "csv"):
            raise ValueError("strict applies to the json and csv formats only")

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        schema = parse_schema(self.schema)
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.max_files_per_trigger,
            maxFileAge=f"{self.max_file_age_seconds or _UNLIMITED_FILE_AGE_SECONDS}s",
            recursiveFileLookup=self.recursive,
        ).options(**self.options)
        if not self.strict:
            return reader.format(self.format).schema(schema).load(self.path)
        if self.format.lower() == "json":
            return parse_json_lines(reader.text(self.path), "value", schema)
        return self._read_strict_csv(reader, schema)

    def _read_strict_csv(
        self, reader: DataStreamReader, schema: StructType
    ) -> DataFrame:
        options = {name.lower(): value for name, value in self.options.items()}
        has_iso_dates = options.get("dateformat") in (
            None,
            STANDARD_CSV_OPTIONS["dateFormat"],
        )
        strict_types = (
            (DecimalType, IntegralType, DateType)
            if has_iso_dates
            else (DecimalType, IntegralType)
        )
        strict_columns = [
            column for column in schema if isinstance(column.dataType, strict_types)
        ]
        raw_schema = StructType(
            [
                StructField(col.name, StringType()) if col in strict_columns else col
                for col in schema
            ]
        )
        if _WHOLE_FILE_OPTIONS.isdisjoint(options):
            lines_df = reader.text(self.path).filter(~is_blank("value"))
            df = lines_df.select(
                parse_line(F.col("value"), raw_schema, options).alias("row")
            )
            df = df.select([df["row"][name].alias(name) for name in schema.names])
        else:
            df = reader.schema(raw_schema).csv(self.path)
        return df.withColumns(
            {
                column.name: parse_value(df[column.name], column.dataType)
                for column in strict_columns
            }
        )


@dataclass(frozen=True)
class MessageFolderSource(Source):
    """Streams message payloads, as the binary column ``value``, from a directory that emulates a topic."""

    path: str
    max_files_per_trigger: int = 10_000

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        payload_schema = StructType([StructField("value", BinaryType())])
        file_source = FileSource(
            self.path,
            payload_schema,
            self.max_files_per_trigger,
            "parquet",
            recursive=True,
        )
        return file_source.read(spark, checkpoint)


def parse_schema(schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    try:
        return StructType.fromJson(json.loads(schema))
    except (KeyError, TypeError, ValueError, PySparkException) as error:
        raise ValueError(
            "schema must be Spark's schema JSON, as StructType.json() writes it"
        ) from error
