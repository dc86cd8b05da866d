"""Strict JSON parsing, without lenient error recovery or type coercion."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    nvl2,
    parse_json,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rillworks.functions.binding import let

# Sentinels inserted around and into the input. They are randomized per process so they cannot collide with the data.
_ITEMS, _END, _ERROR, _NUMBER = (f"_{uuid4().hex}" for _ in range(4))
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_json_object(
    text: Column, variant_fields: Sequence[str], string_fields: Sequence[str] = ()
) -> Column:
    """Parse the top-level fields of ``text`` into a struct, or return null unless it is exactly one JSON object.

    ``variant_fields`` are returned as variants, which keep their JSON type. ``string_fields`` are returned as strings:
    JSON strings are unescaped, and other values are returned as JSON text with number literals preserved.

    A variant cannot hold an object with duplicate keys, which makes Spark reject the whole record. Such records are
    reparsed one field at a time, with an empty object as a placeholder for the offending value.
    """

    def parse_variant_field(name: str) -> Column:
        placeholder = parse_json(lit("{}"))
        return let(
            _parse(text, [name], []),
            lambda fields: nvl2(fields, fields[name], placeholder),
        ).alias(name)

    def parse_fields_separately(strings: Column) -> Column:
        fields = [
            *map(parse_variant_field, variant_fields),
            *(strings[name].alias(name) for name in (*string_fields, _END)),
        ]
        return when(strings.isNotNull(), struct(*fields))

    parsed = _parse(text, variant_fields, string_fields)
    if variant_fields:
        parsed = coalesce(
            parsed, let(_parse(text, [], string_fields), parse_fields_separately)
        )
    return (
        let(
            parsed,
            lambda fields: _preserve_number_literals(text, fields, string_fields),
        )
        if string_fields
        else parsed
    )


def clear_string_values(text: Column) -> Column:
    """Replace every string value in valid JSON with an empty string, leaving keys unchanged."""
    return regexp_replace(text, rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}', '$1""')


def _preserve_number_literals(
    text: Column, fields: Column, string_fields: Sequence[str]
) -> Column:
    """Reparse numbers as sentinel-prefixed strings when Spark's round trip through double could alter them."""
    marked = regexp_replace(
        text, rf'\G((?:[^"\d-]++|{_STRING})*+)([\d-][\d.eE+-]*+)', f'$1"{_NUMBER}$2"'
    )

    def restore_literals(reparsed: Column) -> Column:
        result = fields
        for name in string_fields:
            unmarked = regexp_replace(
                reparsed[name], rf'\A{_NUMBER}|"{_NUMBER}([^"]*)"', "$1"
            )
            result = result.withField(f"`{name.replace('`', '``')}`", unmarked)
        return result

    needs_reparse = text.rlike(r"[:,\[]\s*+(-?\d++[.eE]|-0)")
    return when(
        needs_reparse, let(_parse(marked, [], string_fields), restore_literals)
    ).otherwise(fields)


def _parse(
    text: Column, variant_fields: Sequence[str], string_fields: Sequence[str]
) -> Column:
    """Parse ``text`` in a single ``from_json`` pass, returning null on any error.

    The parser stops after the first value and ignores trailing content. To detect it, the input is wrapped in a
    two-element array whose second element, an end sentinel, is reached only if nothing follows the object.
    """
    item_schema = StructType(
        [StructField(name, VariantType()) for name in variant_fields]
        + [StructField(name, StringType()) for name in string_fields]
        + [StructField(_END, BooleanType())]
    )
    schema = StructType(
        [StructField(_ITEMS, ArrayType(item_schema)), StructField(_ERROR, StringType())]
    )
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":true}}]}}'))

    def extract_single_object(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        return when(
            parsed[_ERROR].isNull() & (size(items) == 2) & get(items, 1)[_END],
            get(items, 0),
        )

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_single_object)


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a signed 64-bit JSON integer. Return null otherwise, even for 1.0 and "1"."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string. Return null otherwise."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def is_absent(value: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)
