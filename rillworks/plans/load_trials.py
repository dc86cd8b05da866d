"""Synthetic load generation and load tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rillworks.operators.groups import unit_count
from rillworks.operators.load import (
    corpus_coverage,
    count_corpus_payloads,
    make_received_aggregator,
)
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import Replay
from rillworks.sinks import MessageFolderSink, RollupSink
from rillworks.sources import FileSource
from rillworks.sources.files import TEXT_SCHEMA
from rillworks.storage import Folder
from rillworks.streaming.core import word_count
from rillworks.streaming.generators import generate_files, generate_messages
from rillworks.streaming.job import StreamJob
from rillworks.streaming.trial import run_recorded_load_test

_SAMPLED_LINES = f"""(
    WITH corpus AS (
        SELECT row_number() OVER (ORDER BY line_no) - 1 AS line_index, {sql.strip_white_space("line_text")} AS value
        FROM corpus_lines
    )
    SELECT tick, tick_ts, value
    FROM rate_ticks JOIN corpus ON line_index = ('0x' || md5('42:' || tick)[:8])::BIGINT % (SELECT count(*) FROM corpus)
)"""

SAMPLED_LINES_BY_HOUR_SQL = f"SELECT {sql.format_utc('tick_ts', '%Y-%m-%d-%H')} AS folder, value FROM {_SAMPLED_LINES}"


def generate_text_files(
    spark: SparkSession, data_dir: str, lines_per_file: int = 500
) -> DataFrame:
    """Write one sampled corpus line per tick to hourly directories, and return each line with its directory."""
    with Replay(spark, data_dir) as replay:
        return generate_files(
            spark,
            replay.output("load"),
            corpus=replay.read("corpus_lines"),
            lines_per_file=lines_per_file,
            ticks=replay.rate(spread=True),
            checkpoint=replay.checkpoint(),
        ).result()


def generate_default_load(
    spark: SparkSession, data_dir: str, folder_pattern: str = "%Y/%m/%d/%Hh"
) -> DataFrame:
    """Write one built-in corpus line per tick to directories named by a strftime pattern, and return the lines."""
    with Replay(spark, data_dir) as replay:
        return generate_files(
            spark,
            replay.output("load"),
            lines_per_file=10_000,
            folder_pattern=folder_pattern,
            ticks=replay.rate(spread=True),
            checkpoint=replay.checkpoint(),
        ).result()


SAMPLED_MESSAGES_SQL = f"SELECT tick, tick_ts AS sent_at, value FROM {_SAMPLED_LINES}"


def generate_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one sampled corpus line per tick as a raw message, and return each with its tick and timestamp."""
    with Replay(spark, data_dir) as replay:
        corpus_df = replay.read("corpus_lines")
        rate_source = replay.rate(spread=True)
        topic_sink = MessageFolderSink(replay.output("topic"))
        job = generate_messages(
            spark,
            topic_sink,
            corpus=corpus_df,
            ticks=rate_source,
            checkpoint=replay.checkpoint(),
        )
        return job.result().withColumnRenamed("timestamp", "sent_at")


SAMPLED_WORD_COUNTS_SQL = sql.word_counts(_SAMPLED_LINES, "value")


def generated_files_word_count(
    spark: SparkSession, data_dir: str, lines_per_file: int = 500
) -> DataFrame:
    """Run an end-to-end test: count words in a directory while the generator writes files to new subdirectories."""
    with Replay(spark, data_dir) as replay:
        landing_dir = Folder(spark, replay.scratch("load")).create().path
        generator_job = generate_files(
            spark,
            landing_dir,
            corpus=replay.read("corpus_lines"),
            lines_per_file=lines_per_file,
            ticks=replay.rate(spread=True),
            checkpoint=replay.checkpoint("generator"),
        )
        word_count_job = word_count(
            spark,
            FileSource(
                landing_dir, TEXT_SCHEMA, max_files_per_trigger=100_000, recursive=True
            ),
            replay.result_table("word"),
            text_expression="value",
            checkpoint=replay.checkpoint("counter"),
            output_mode="update",
        )
        with word_count_job.running() as query:
            generator_job.drain()
            query.processAllAvailable()
        return word_count_job.output()


CORPUS_COVERAGE_SQL = f"""
WITH corpus AS (
    SELECT {sql.strip_white_space("line_text")} AS line_text, count(*) AS copies FROM corpus_lines GROUP BY 1
), matched AS (
    SELECT line_text, copies, count(msg_value) AS received
    FROM corpus LEFT JOIN topic_records ON topic = 'lines' AND msg_value = encode(line_text)
    GROUP BY ALL
)
SELECT *, (sum(received) OVER ())::DOUBLE * copies / sum(copies) OVER () AS expected FROM matched
"""


def load_corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and expected counts per line to check that the ``lines`` topic samples the corpus uniformly."""
    with Replay(spark, data_dir) as replay:
        payloads_df = count_corpus_payloads(replay.read("corpus_lines"))
        received_df = replay.stream_records(["lines"]).select(
            "msg_value", unit_count().alias("received")
        )
        rollup_sink = RollupSink(
            replay.output("received"), make_received_aggregator(payloads_df)
        )
        return corpus_coverage(
            payloads_df,
            StreamJob(received_df, rollup_sink, replay.checkpoint()).result(),
        )


def sink_load_trial(
    spark: SparkSession, data_dir: str, seconds: float = 60, interval_seconds: float = 2
) -> DataFrame:
    """Find the maximum throughput of a word count that upserts into a table, ramping up load until it falls behind.

    Each batch represents one interval of sampled lines, and the search runs for at most about ``seconds``. Returns
    one row per batch with its rates and whether the limit was found. Timings vary between runs.
    """
    with Replay(spark, data_dir) as replay:
        job_factory = partial(
            word_count,
            spark,
            sink=replay.result_table("word"),
            text_expression="value",
            checkpoint=replay.checkpoint(),
            output_mode="update",
        )
        corpus = replay.read("corpus_lines")
        ticks = replay.rate().snapshot(spark)
        return run_recorded_load_test(
            corpus,
            job_factory,
            ticks,
            seconds=seconds,
            interval_seconds=interval_seconds,
        )
