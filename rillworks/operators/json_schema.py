"""Schema inference for streams of JSON lines.

A field path has a ``/<name>`` segment for each enclosing object and a ``/~*`` segment for each enclosing array.
In names, ``~`` is escaped as ``~0`` and ``/`` as ``~1``.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    btrim,
    col,
    concat,
    count,
    count_distinct,
    desc,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_count,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rillworks.functions.binding import let
from rillworks.functions.json_values import parse_json_object, clear_string_values

MAX_SCHEMA_FIELDS = 100_000
MAX_SCHEMA_DEPTH = 50

_ARRAY_ELEMENT_MARKER = "~*"
_VALUES_SCHEMA = "array<struct<field_path:string,json:string>>"
_KINDS_SCHEMA = "array<struct<field_path:string,kind:string>>"
_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
}


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return one row per ``field_path`` and value ``kind`` found in lines that contain exactly one JSON object.

    Each row has the number of ``occurrences``, the number of distinct ``files`` and the earliest landing time.
    ``chosen`` flags the most frequent non-null kind of each path, with ties broken alphabetically. If an object has
    duplicate keys, the last value is used.
    """
    objects = lines.filter(parse_json_object(col("line_text"), []).isNotNull())
    values = objects.select(
        "file_path", "landed_at", inline(_flatten_values(col("line_text")))
    )
    kind_stats = values.groupBy("field_path", "kind").agg(
        count("*").alias("occurrences"),
        count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_landed"),
    )
    is_null = col("kind") == "null"
    rank = row_number().over(
        Window.partitionBy("field_path").orderBy(is_null, desc("occurrences"), "kind")
    )
    return kind_stats.withColumn("chosen", (rank == 1) & ~is_null)


def schema_from_profile(profile: DataFrame) -> StructType:
    """Build a schema from the chosen kinds in the output of :func:`profile_fields`.

    All-null fields, empty objects and values nested deeper than ``MAX_SCHEMA_DEPTH`` become strings, which can hold
    any value as JSON text. Spark rejects names that differ only in case, so only the most frequent variant is kept.
    """
    paths = profile.groupBy("field_path").agg(
        F.max(when(col("chosen"), col("kind"))), F.sum("occurrences")
    )
    fields = paths.take(MAX_SCHEMA_FIELDS + 1)
    if len(fields) > MAX_SCHEMA_FIELDS:
        raise ValueError(
            f"more than {MAX_SCHEMA_FIELDS} fields cannot be declared; are some names data?"
        )
    children = defaultdict(dict)
    for path, kind, _ in sorted(fields, key=lambda field: (-field[2], field[0])):
        parent, _, segment = path.rpartition("/")
        children[parent].setdefault(segment.lower(), (segment, kind))

    def build_type(path: str, kind: str | None) -> DataType:
        members = sorted(
            member
            for member in children[path].values()
            if member[0] != _ARRAY_ELEMENT_MARKER
        )
        if path.count("/") < MAX_SCHEMA_DEPTH and kind == "array":
            return ArrayType(
                build_type(
                    f"{path}/{_ARRAY_ELEMENT_MARKER}",
                    children[path].get(_ARRAY_ELEMENT_MARKER, (None, None))[1],
                )
            )
        if (
            path.count("/") < MAX_SCHEMA_DEPTH
            and kind == "object"
            and (members or not path)
        ):
            return StructType(
                [
                    StructField(
                        _unescape_path_segment(segment),
                        build_type(f"{path}/{segment}", child_kind),
                    )
                    for segment, child_kind in members
                ]
            )
        return _PRIMITIVE_TYPES.get(kind, StringType())

    return build_type("", "object")


def _unescape_path_segment(segment: str) -> str:
    return segment.replace("~1", "/").replace("~0", "~")


def _flatten_values(text: Column) -> Column:
    """Return the path and kind of every value in an object, breadth-first. The bracket count bounds the depth."""

    def descend(acc: Column, _: Column) -> Column:
        def collect_level(level: Column) -> Column:
            kinds = transform(
                level, lambda value: struct(value.field_path, _infer_kind(value.json))
            ).cast(_KINDS_SCHEMA)
            containers = F.filter(
                level, lambda value: _infer_kind(value.json).isin("object", "array")
            )
            return struct(
                containers.alias("open"), concat(acc.found, kinds).alias("found")
            )

        return when(size(acc.open) == 0, acc).otherwise(
            let(flatten(transform(acc.open, _child_values)), collect_level)
        )

    def traverse(root_json: Column) -> Column:
        root = array(_value_struct(lit(""), root_json)).cast(_VALUES_SCHEMA)
        initial = struct(root.alias("open"), array().cast(_KINDS_SCHEMA).alias("found"))
        return aggregate(
            array_repeat(lit(0), regexp_count(root_json, lit(r"[{\[]"))),
            initial,
            descend,
        )["found"]

    return let(clear_string_values(btrim(text, lit(" \t\r\n"))), traverse)


def _child_values(container: Column) -> Column:
    """Return the path and JSON text of each direct child of an object or array."""

    def build_field(entry: Column) -> Column:
        segment = replace(replace(entry.key, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return _value_struct(
            concat(container.field_path, lit("/"), segment), entry.value
        )

    def build_element(json: Column) -> Column:
        return _value_struct(
            concat(container.field_path, lit(f"/{_ARRAY_ELEMENT_MARKER}")), json
        )

    entries = _keep_last_per_key(
        map_entries(from_json(container.json, "map<string,string>"))
    )
    elements = transform(from_json(container.json, "array<string>"), build_element)
    return when(
        container.json.startswith("{"), transform(entries, build_field)
    ).otherwise(elements)


def _keep_last_per_key(entries: Column) -> Column:
    indexed = transform(
        entries,
        lambda entry, i: struct(entry.key.alias("key"), i, entry.value.alias("value")),
    )
    return let(
        sort_array(indexed),
        lambda ordered: F.filter(
            ordered, lambda entry, i: ~get(ordered, i + 1).key.eqNullSafe(entry.key)
        ),
    )


def _value_struct(path: Column, json: Column) -> Column:
    return struct(path.alias("field_path"), json.alias("json"))


def _infer_kind(json: Column) -> Column:
    """Infer a value's kind from its JSON text. All string values must already have been emptied."""
    return (
        when(json.isNull(), "null")
        .when(json == "", "string")
        .when(json.startswith("{"), "object")
        .when(json.startswith("["), "array")
        .when(json.isin("true", "false"), "boolean")
        .when(json.try_cast("bigint").isNotNull(), "integer")
        .otherwise("number")
    )
