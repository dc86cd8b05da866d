"""Parse JSON Lines input, where each line should contain one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from rillworks.functions.json_values import json_integer, parse_json_object, json_string
from rillworks.functions.text import is_blank
from rillworks.functions.times import iso_time


def parse_json_lines(
    lines: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse each non-blank line into one row matching ``schema``. A line that is not a JSON object yields nulls.

    A type mismatch nulls only the affected field. Integer fields accept only JSON integers, and timestamp fields
    accept only ISO 8601 timestamps, read as UTC unless they have an offset. String fields accept any value, keeping
    non-strings as JSON text. Other types follow Spark's cast rules. By contrast, Spark's built-in reader expands a
    JSON array into zero or more rows, accepts trailing text after the object, and parses numbers as timestamps.
    """
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [name for name in schema.names if name not in string_fields]
    parsed = lines.filter(~is_blank(text_column)).select(
        parse_json_object(col(text_column), other_fields, string_fields).alias("fields")
    )
    return parsed.select(
        [
            _cast_value(col("fields")[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return json_integer(value).try_cast(data_type)
    if isinstance(data_type, TimestampType):
        return iso_time(json_string(value))
    return value.try_cast(data_type)
