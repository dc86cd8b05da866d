"""Jobs that generate test load by sampling lines from a built-in or user-supplied corpus."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rillworks.arguments import require_arguments
from rillworks.operators.load import (
    DEFAULT_SEED,
    INDEXED_CORPUS_COLUMNS,
    built_in_corpus,
    sample_lines,
    index_corpus,
)
from rillworks.sinks import TimeFolderSink, TopicSink
from rillworks.sinks.time_folders import HOURLY_FOLDER_FORMAT
from rillworks.sources import BurstSource, RateSource, Source
from rillworks.storage import Folder
from rillworks.streaming.core import copy
from rillworks.streaming.job import StreamJob


@dataclass(frozen=True)
class SampledLineSource(Source):
    """Samples one corpus line for each row of ``ticks``, with output columns ``tick``, ``timestamp`` and ``value``.

    ``corpus`` has the columns ``line_no`` and ``line_text``. The first run indexes it and saves it in the checkpoint
    directory, so that a replayed batch samples the same lines even if the corpus has since changed.
    """

    corpus: DataFrame | None
    ticks: Source
    seed: int = DEFAULT_SEED

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        corpus_df = built_in_corpus(spark) if self.corpus is None else self.corpus
        corpus_dir = Folder(spark, checkpoint) / "corpus"
        committed_dir = corpus_dir.write_once(
            lambda path: index_corpus(corpus_df).write.parquet(path)
        )
        indexed_df = spark.read.schema(INDEXED_CORPUS_COLUMNS).parquet(
            committed_dir.path
        )
        return sample_lines(self.ticks.read(spark, checkpoint), indexed_df, self.seed)


def generate_files(
    spark: SparkSession,
    path: str,
    *,
    lines_per_file: int,
    checkpoint: str,
    corpus: DataFrame | None = None,
    seconds_per_file: float | None = None,
    ticks: Source | None = None,
    folder_pattern: str = HOURLY_FOLDER_FORMAT,
    seed: int = DEFAULT_SEED,
) -> StreamJob:
    """Build a job that writes sampled lines as text files to subdirectories of ``path`` named by UTC time.

    Set the rate with ``seconds_per_file``, or pass ``ticks``, a rate source with one row per line.
    """
    _validate_rate_options(ticks, seconds_per_file=seconds_per_file)
    sink = TimeFolderSink(path, lines_per_file, folder_pattern)
    source = SampledLineSource(
        corpus, ticks or BurstSource(lines_per_file, seconds_per_file), seed
    )
    return copy(spark, source, sink, checkpoint=checkpoint)


def generate_messages(
    spark: SparkSession,
    topic: TopicSink,
    *,
    checkpoint: str,
    corpus: DataFrame | None = None,
    records_per_second: int | None = None,
    ticks: Source | None = None,
    seed: int = DEFAULT_SEED,
) -> StreamJob:
    """Build a job that publishes sampled lines as unkeyed raw UTF-8 messages, without a JSON envelope.

    Set the rate with ``records_per_second``, or pass ``ticks``, a rate source with one row per message.
    """
    if not isinstance(topic, TopicSink):
        raise ValueError("messages need a topic or a folder of messages as their sink")
    _validate_rate_options(ticks, records_per_second=records_per_second)
    source = SampledLineSource(corpus, ticks or RateSource(records_per_second), seed)
    return copy(spark, source, replace(topic, encoding="raw"), checkpoint=checkpoint)


def _validate_rate_options(ticks: Source | None, **rate_options: float | None) -> None:
    if ticks is None:
        require_arguments(**rate_options)
    elif any(value is not None for value in rate_options.values()):
        raise ValueError(f"give either ticks or {', '.join(rate_options)}, not both")
