"""Generate test load by sampling a corpus, which is a table of ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    substring,
)

from rillworks.functions.text import strip_white_space
from rillworks.operators.groups import KeyedAggregator, unit_count
from rillworks.operators.sequences import with_preceding_aggregates
from rillworks.operators.small_tables import (
    broadcast_if_small,
    measure_table_size,
    create_small_table,
)

DEFAULT_SEED = 42
INDEXED_CORPUS_COLUMNS = "line_index bigint, line string"

_SAMPLE_HASH_DIGITS = 8

# The three parts of each sentence in the built-in corpus. All of the text was written for this corpus.
_SUBJECTS = (
    "The lock keeper",
    "A grey heron",
    "Our ferryman",
    "The miller's niece",
    "An early otter",
    "The surveyor",
    "A barge cook",
    "The night warden",
    "Some tired angler",
    "The reed cutter",
    "A stray duck",
    "The map maker",
)
_VERB_PHRASES = (
    "counts the boats",
    "mends a net",
    "waits by the weir",
    "measures the current",
    "follows the towpath",
    "opens the lower gate",
    "watches the water rise",
    "naps under a willow",
    "hauls in the rope",
    "wades across the ford",
    "listens to the mill wheel",
)
_TIME_PHRASES = (
    "before dawn.",
    "at noon, as always.",
    "while it rains!",
    "until the lamps are lit.",
)


def built_in_corpus(spark: SparkSession) -> DataFrame:
    """Return a corpus of 528 distinct short sentences, for load tests where the content does not matter."""
    lines = enumerate(map(" ".join, product(_SUBJECTS, _VERB_PHRASES, _TIME_PHRASES)))
    return create_small_table(spark, lines, "line_no bigint, line_text string")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a corpus. Line numbers increase in read order but are not consecutive."""
    return (
        spark.read.text(path)
        .select(monotonically_increasing_id(), "value")
        .toDF("line_no", "line_text")
    )


def index_corpus(corpus: DataFrame) -> DataFrame:
    """Return each trimmed ``line`` with a zero-based ``line_index``. Blank and duplicate lines are kept."""
    lines = corpus.select(
        "line_no",
        strip_white_space("line_text").alias("line"),
        unit_count().alias("lines"),
    )
    running_counts = with_preceding_aggregates(lines, [], "line_no", {"lines": F.sum})
    return running_counts.select(
        coalesce("lines_before", lit(0)).alias("line_index"), "line"
    )


def sample_lines(
    rate_df: DataFrame, indexed_corpus: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one line per rate source row, uniformly with replacement, as ``tick``, ``timestamp`` and ``value``.

    Sampling uses a hash of the seed and the counter instead of a random number, so task retries and replays with
    different batch boundaries produce the same lines.
    """
    size = measure_table_size(indexed_corpus)
    if not 0 < size.rows <= 16**_SAMPLE_HASH_DIGITS:
        raise ValueError(
            f"the corpus must have between 1 and {16**_SAMPLE_HASH_DIGITS} lines"
        )
    digest = md5(concat(lit(f"{seed}:"), col("value").cast("string")))
    hash_value = conv(substring(digest, 1, _SAMPLE_HASH_DIGITS), 16, 10).cast("bigint")
    sampled = rate_df.select(
        col("value").alias("tick"),
        "timestamp",
        (hash_value % size.rows).alias("line_index"),
    )
    lines = sampled.join(broadcast_if_small(indexed_corpus, size), "line_index", "left")
    return lines.select("tick", "timestamp", col("line").alias("value"))


def count_corpus_payloads(corpus: DataFrame) -> DataFrame:
    """Return each distinct trimmed line as a binary ``msg_value``, with its number of ``copies`` in the corpus."""
    payload = strip_white_space("line_text").cast("binary").alias("msg_value")
    return corpus.groupBy(payload).agg(count("*").alias("copies"))


def make_received_aggregator(payloads: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that sums ``received`` per ``msg_value`` for the payloads of :func:`count_corpus_payloads`.

    Aggregating before the join avoids skew from hot payloads, and the stored result is bounded by the corpus size.
    """
    lookup = broadcast_if_small(payloads.select("msg_value"))
    return lambda df: KeyedAggregator(["msg_value"], sums=["received"])(df).join(
        lookup, "msg_value", "left_semi"
    )


def corpus_coverage(payloads: DataFrame, received: DataFrame) -> DataFrame:
    """Return each corpus line's ``copies``, ``received`` count and ``expected`` count under uniform sampling."""
    joined = payloads.join(received, "msg_value", "left").fillna({"received": 0})
    total_received, total_copies = joined.agg(
        F.sum("received"), F.sum("copies")
    ).first()
    return joined.select(
        col("msg_value").cast("string").alias("line_text"),
        "copies",
        "received",
        (lit(total_received).cast("double") * col("copies") / lit(total_copies)).alias(
            "expected"
        ),
    )
