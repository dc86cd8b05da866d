"""Column expressions for decoding, tokenizing and trimming text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    split,
    try_validate_utf8,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def try_decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def words(text: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens, so n spaces always yield n + 1 words."""
    return split(text, " ")


def nonempty_words(text: Column | str) -> Column:
    return array_remove(words(text), "")


def count_words(text: Column) -> Column:
    """Count the tokens :func:`words` would return without building the array. Return 0 for null."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return coalesce(n_spaces + 1, lit(0)).cast("bigint")


def strip_white_space(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""
