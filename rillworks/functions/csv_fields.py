"""Strict CSV parsing: split a line into fields and validate them against their declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# Matches one field and its comma, anchored to the previous match. Possessive quantifiers avoid a stack overflow on
# long lines.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
# Rounding cost grows with the exponent, so the exponent is limited to four digits after any leading zeros.
_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\z"


def parse_line(line: Column, schema: StructType, options: Mapping[str, str]) -> Column:
    """Parse one line with ``from_csv``, prepending an empty field so the parser does not drop a leading BOM."""
    separator = options.get("sep", options.get("delimiter", ",")).replace("\\t", "\t")
    padded_schema = StructType([StructField("_before_line", StringType()), *schema])
    return from_csv(
        concat(lit(separator), line), padded_schema.toNullable().toDDL(), options
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)


def unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def conforms_to_type(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is empty or a valid ``data_type`` value without trimming or rounding."""
    if isinstance(data_type, StringType):
        return lit(True)
    return (text == "") | (
        text.rlike(rf"\A(?:{_pattern_for_type(data_type)})\z")
        & text.try_cast(data_type).isNotNull()
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a yyyy-MM-dd date or an ASCII number (rounded half up), returning null if invalid."""
    if isinstance(data_type, DateType):
        return when(conforms_to_type(text, data_type), text.try_cast(data_type))
    return when(text.rlike(_NUMBER), text.try_cast(data_type))


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"-?\d+"
    if isinstance(data_type, DateType):
        return r"(?!0000)\d{4}-\d{2}-\d{2}"
    if isinstance(data_type, DecimalType):
        integer_part = rf"-?\d{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        return integer_part + (
            rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    return r"\S(.*\S)?"
