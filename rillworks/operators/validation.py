"""Validation of ingested lines, with a rejection reason for each invalid line."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, count_if, get, size, when
from pyspark.sql.types import StructType

from rillworks.functions.binding import evaluate_once
from rillworks.functions.csv_fields import conforms_to_type, split_raw_fields, unquote
from rillworks.functions.json_values import json_integer, parse_json_object, json_string
from rillworks.functions.text import is_blank
from rillworks.functions.times import zoned_time

ACCEPTED = "accepted"
EVENT_FIELDS = ("event_id", "ts", "level", "service", "status", "message")
CSV_CLASSES = ("blank_lines", "header_lines", "bad_shape", "bad_value", "good_lines")


def classify_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add its validation ``outcome`` and any :data:`EVENT_FIELDS` that could be parsed.

    The first matching outcome is used: ``blank``; ``malformed`` if the line is not exactly one JSON object;
    ``bad_id`` if ``event_id`` is not a 64-bit JSON integer; ``bad_time`` if ``ts`` is not a valid timestamp with a
    time zone; otherwise ``accepted``.
    """
    fields = col("fields")
    parsed = parse_json_object(
        col("line_text"), ["event_id", "ts", "status"], ["level", "service", "message"]
    )
    events_df = lines_df.withColumn("fields", evaluate_once(parsed)).withColumns(
        {
            "event_id": json_integer(fields["event_id"]),
            "ts": zoned_time(json_string(fields["ts"])),
            "level": fields["level"],
            "service": fields["service"],
            "status": json_integer(fields["status"]).try_cast("int"),
            "message": fields["message"],
        }
    )
    outcome = (
        when(is_blank("line_text"), "blank")
        .when(fields.isNull(), "malformed")
        .when(col("event_id").isNull(), "bad_id")
        .when(col("ts").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return events_df.select(*lines_df.columns, outcome.alias("outcome"), *EVENT_FIELDS)


def classify_csv_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``line_class``, the first of :data:`CSV_CLASSES` that matches ``line_text``.

    A header matches the schema's column names exactly. A line is ``bad_shape`` if it has the wrong number of fields,
    or a quote that neither encloses a field nor is escaped by doubling inside one. It is ``bad_value`` if a
    non-empty field does not conform to its data type.
    """
    line, fields = col("line_text"), col("fields")
    is_well_formed = (size(fields) == len(schema)) & (array_join(fields, ",") == line)
    type_checks = [
        conforms_to_type(unquote(get(fields, i)), field.dataType)
        for i, field in enumerate(schema)
    ]
    blank, header, bad_shape, bad_value, valid = CSV_CLASSES
    line_class = (
        when(is_blank(line), blank)
        .when(line == ",".join(schema.names), header)
        .when(~is_well_formed, bad_shape)
        .when(~reduce(and_, type_checks), bad_value)
        .otherwise(valid)
    )
    return df.withColumn("fields", split_raw_fields(line)).select(
        *df.columns, line_class.alias("line_class")
    )


def csv_file_report(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``total_lines`` and the line count for each of :data:`CSV_CLASSES`, per ``file_path``."""
    counts = [count_if(col("line_class") == name).alias(name) for name in CSV_CLASSES]
    return (
        classify_csv_lines(df, schema)
        .groupBy("file_path")
        .agg(count("*").alias("total_lines"), *counts)
    )
