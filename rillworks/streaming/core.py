"""Generic copy and word count jobs that connect any source to any sink."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rillworks.arguments import require_arguments
from rillworks.operators.words import count_words, text_column
from rillworks.sinks import Sink
from rillworks.sources import Source
from rillworks.streaming.job import StreamJob


def copy(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    *,
    checkpoint: str,
    output_mode: str = "append",
    trigger_seconds: int = 0,
) -> StreamJob:
    """Build a stateless, shuffle-free job that copies rows unchanged, apart from the sink's encoding."""
    require_arguments(checkpoint=checkpoint)
    return StreamJob(
        source.read(spark, checkpoint), sink, checkpoint, output_mode, trigger_seconds
    )


def word_count(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    *,
    text_expression: str,
    checkpoint: str,
    output_mode: str = "complete",
    trigger_seconds: int = 0,
) -> StreamJob:
    """Build a job that maintains a running ``count`` per ``word`` over the lifetime of a stream.

    ``text_expression`` is a SQL expression for each row's text. Null yields no words, so it can also act as a filter.
    Complete mode writes every word to the sink on every trigger. Update mode writes only the words whose counts
    changed, and is recommended for large vocabularies.
    """
    require_arguments(text_expression=text_expression, checkpoint=checkpoint)
    if output_mode.lower() == "append":
        raise ValueError(
            "a running word count cannot use append mode, because no count is ever final; "
            "use complete or update mode, or count in windows that close"
        )
    source_df = source.read(spark, checkpoint)
    counts_df = count_words(source_df, text_column(source_df, text_expression))
    return StreamJob(counts_df, sink, checkpoint, output_mode, trigger_seconds)
