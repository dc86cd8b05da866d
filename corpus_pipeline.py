"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination, then tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. The first
four stages filter rows and leave all columns unchanged. Null text is treated as empty text, which passes the content
filters and is deduplicated to one row, as are repeated rows. Ids may be null or non-unique, texts may have any length,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillworks.llm import plans
from rillworks.llm.decontamination import drop_contaminated
from rillworks.llm.exact_dedup import drop_exact_duplicates
from rillworks.llm.near_dedup import drop_near_duplicates
from rillworks.llm.tables import CheckpointStore
from rillworks.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags as toxic."""
    return drop_toxic(docs, plans.train_toxicity_model(docs, sf_dir))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    return plans.encode_and_verify(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *filters, (name, encode) = STAGES
    with CheckpointStore(spark) as checkpoints:
        for _, stage in filters:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        return checkpoints.keep(encode(spark, docs, sf_dir), name)
