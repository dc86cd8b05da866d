"""Text extraction, tokenization and word counts for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from rillworks.arguments import require_arguments
from rillworks.functions.text import nonempty_words, decode_utf8, words
from rillworks.functions.times import floor_time
from rillworks.operators.groups import unit_count, running_count


def text_column(df: DataFrame, expression: str) -> Column:
    """Convert a SQL expression to a string column. Fail fast unless it yields one scalar value per row."""
    require_arguments(text_expression=expression)
    try:
        text = expr(expression)
        # Filters cannot contain aggregates, window functions or generators, so Spark's analyzer rejects them for us.
        result_type = df.filter(text.isNull()).select(text).schema[0].dataType
    except AnalysisException as error:
        raise ValueError(f"invalid text_expression: {error.getMessage()}") from error
    if isinstance(result_type, (ArrayType, MapType, StructType)):
        raise ValueError(
            f"invalid text_expression: it gives {result_type.simpleString()}, not text"
        )
    return (
        decode_utf8(text)
        if isinstance(result_type, BinaryType)
        else text.cast("string")
    )


def project_text(df: DataFrame, expression: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep`` and the SQL ``expression`` aliased as ``text``."""
    return df.select(*keep, text_column(df, expression).alias("text"))


def tokenize(df: DataFrame, text: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode the text into one row per ``word``, retaining the columns in ``keep``."""
    return df.select(*keep, explode(words(text)).alias("word"))


def count_words(
    df: DataFrame, text: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count`` grouped by ``keys`` and ``word``."""
    return running_count(tokenize(df, text, keys), [*keys, "word"])


def count_words_by_origin(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count words in the ``text`` column of named sources, with ``<name>_count`` per source and a total ``count``."""
    tagged_dfs = [
        df.select(lit(i).alias("origin"), "text")
        for i, df in enumerate(sources.values())
    ]
    union_df = reduce(lambda left, right: left.union(right), tagged_dfs)
    origin_counts = [
        count_if(col("origin") == i).alias(f"{name}_count")
        for i, name in enumerate(sources)
    ]
    return (
        tokenize(union_df, "text", ["origin"])
        .groupBy("word")
        .agg(*origin_counts, count("*").alias("count"))
    )


def words_by_period(
    df: DataFrame,
    text: Column | str,
    time: str,
    window_seconds: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per word, with the ``window_start`` of its UTC period and a ``count`` of 1 for aggregation."""
    windowed_df = df.withColumn("window_start", floor_time(time, window_seconds))
    return tokenize(windowed_df, text, [*keep, "window_start"]).withColumn(
        "count", unit_count()
    )


def tokenize_with_totals(
    df: DataFrame, word_array: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per word with a ``count`` of 1, plus one row per array with a null word and the array's length.

    Summing by word then also yields the grand total, in the same pass and the same aggregation state.
    """
    arrays_df = df.select(*keep, word_array.alias("words")).withColumn(
        "length", size("words").cast("bigint")
    )
    words_with_sentinel = array_append("words", lit(None).cast("string"))
    tokens_df = arrays_df.select(
        *keep, "length", explode(words_with_sentinel).alias("word")
    )
    return tokens_df.select(
        *keep,
        "word",
        when(col("word").isNull(), col("length")).otherwise(1).alias("count"),
    )


def extract_bigrams(df: DataFrame, text: Column | str) -> DataFrame:
    """Return one row per pair of adjacent non-empty words, as ``first_word`` and ``second_word``."""
    arrays_df = df.select(nonempty_words(text).alias("words"))
    bigram_count = greatest(size("words") - 1, lit(0))
    first_words = F.slice("words", 1, bigram_count)
    second_words = F.slice("words", 2, bigram_count)
    return arrays_df.select(
        inline(arrays_zip(first_words, second_words)).alias("first_word", "second_word")
    )
