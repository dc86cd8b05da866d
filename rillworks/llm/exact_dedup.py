"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length, and those of equal length are then grouped by prefix hash. Only documents that still
share a group are read again to compute a SHA-256 of the full text. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from rillworks.llm.joins import deduplicate_by_group, with_group_aggregates
from rillworks.llm.tables import CheckpointStore, select_id_and_text, row_key
from rillworks.operators.key_filter import split_by_bloom_filter

PREFIX_BYTES = 64

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_bytes: int = PREFIX_BYTES,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return doc_id, keep_id, group_size and kept, followed by the ``carry`` columns, for each (doc_id, text) row.

    Rows with equal normalised text form a group. The row with the most code points in its original text is kept;
    ties go to the smallest id, nulls last. Null texts are treated as empty and grouped with the empty texts.
    Rows that share an id are still compared by their own text. Identical rows each count towards the group size and
    get the same result. Texts are compared in full, whatever their length. Empty input returns no rows.
    """
    carry_cols = [f"carried_{i}" for i in range(len(carry))]
    texts = select_id_and_text(documents, *carry).toDF("doc_id", "text", *carry_cols)
    with CheckpointStore(documents.sparkSession) as checkpoints:
        grouped = _find_duplicate_groups(texts, normalise, prefix_bytes, checkpoints)
    singletons = texts.join(
        grouped.select("row_key"),
        col("doc_id").eqNullSafe(col("row_key.doc_id")),
        "left_anti",
    )
    return (
        grouped.select("row_key.doc_id", "keep_id", "group_size", "kept", *carry_cols)
        .union(singletons.select("doc_id", "doc_id", lit(1), lit(True), *carry_cols))
        .toDF(
            "doc_id", "keep_id", "group_size", "kept", *documents.select(*carry).columns
        )
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Keep one row per :func:`exact_duplicates` group, preserving all columns. Identical rows are kept only once."""
    with CheckpointStore(documents.sparkSession) as checkpoints:
        grouped = _find_duplicate_groups(
            select_id_and_text(documents), normalise, prefix_bytes, checkpoints
        )
    return deduplicate_by_group(documents, grouped.filter(col("group_size") > 1))


def _find_duplicate_groups(
    texts: DataFrame,
    normalise: Normaliser,
    prefix_bytes: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Assign duplicate groups to all rows whose id passes the length and prefix filters, preserving extra columns."""
    content = normalise(col("text")).cast("binary")
    fingerprints = checkpoints.store(
        texts.select("doc_id", content.alias("content")).select(
            "doc_id",
            length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_bytes)).alias("prefix"),
        )
    )
    same_length = checkpoints.store(_drop_singleton_groups(fingerprints, "length"))
    candidate_ids = checkpoints.store(
        _drop_singleton_groups(same_length, "length", "prefix").select(
            col("doc_id").alias("survivor")
        )
    )

    prefiltered, _ = split_by_bloom_filter(texts, "doc_id", candidate_ids)
    # The row with the minimum rank in each group is kept.
    rank = struct(-length("text"), col("doc_id").isNull(), row_key().alias("row_key"))
    hashed = checkpoints.store(
        prefiltered.withColumns(
            {"rank": rank, "digest": unhex(sha2(content, 256))}
        ).drop("text")
    )
    candidates = hashed.join(
        candidate_ids, col("doc_id").eqNullSafe(col("survivor")), "left_semi"
    )
    aggregates = count("*").alias("group_size"), F.min("rank").alias("best")
    return checkpoints.keep(
        with_group_aggregates(candidates, ["digest"], "doc_id", *aggregates).select(
            col("best.row_key.doc_id").alias("keep_id"),
            "group_size",
            (col("rank") == col("best")).alias("kept"),
            "rank.row_key",
            *texts.drop("doc_id", "text").columns,
        )
    )


def _drop_singleton_groups(fingerprints: DataFrame, *keys: str) -> DataFrame:
    with_sizes = with_group_aggregates(
        fingerprints, keys, "doc_id", count("*").alias("size")
    )
    return with_sizes.filter(col("size") > 1).drop("size")
