"""Skew-resistant joins that avoid shuffling document text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    struct,
)

from rillworks.llm.tables import select_id_and_text, row_key, shuffle_partitions
from rillworks.operators.key_filter import split_by_bloom_filter


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, like a window function but without sending a whole group to one task.

    Groups are partially aggregated before the shuffle. Results are replicated only to the salts present in each group,
    which are derived from ``salt_by``.
    """
    salted = _add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting on ``salt_by`` to spread each key across partitions."""
    salted = _add_salt(left, salt_by)
    salts = salted.groupBy(*keys).agg(collect_set("salt").alias("salt"))
    replicated = salts.join(right, list(keys)).withColumn("salt", explode("salt"))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(F.hash(salt_by, lit("salt")), shuffle_partitions(df.sparkSession))
    )


def with_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto the narrow ``df`` by ``doc_id``. A Bloom filter drops most other texts before the shuffle."""
    candidates, _ = split_by_bloom_filter(
        select_id_and_text(documents), "doc_id", df.select("doc_id")
    )
    return candidates.join(df.hint("shuffle_hash"), "doc_id")


def split_documents(
    documents: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for a ``row_key`` in ``keys_df``, as (row, row_key), and the rest as is.

    Nesting the caller's columns in the ``row`` struct avoids name collisions in later joins.
    """
    nested = documents.select(struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(
        nested, col("row.doc_id").cast("bigint"), keys_df.select("row_key.doc_id")
    )
    return candidates.withColumn(
        "row_key", row_key("row.doc_id", "row.text")
    ), unmatched.select("row.*")


def deduplicate_by_group(
    documents: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Drop the documents not marked ``kept`` in their duplicate group, preserving all columns.

    ``duplicate_groups`` has ``row_key`` and ``kept`` for every row in a group of two or more. If a kept row has
    identical copies, only one is retained. Singleton rows bypass the shuffle.
    """
    candidates, singletons = split_documents(documents, duplicate_groups)
    keys_to_drop = duplicate_groups.filter(~col("kept")).select("row_key")
    deduplicated = (
        candidates.join(keys_to_drop, "row_key", "left_anti")
        .withColumn(
            "copy_no",
            row_number().over(Window.partitionBy("row_key").orderBy("row_key")),
        )
        .filter(col("copy_no") == 1)
    )
    return singletons.union(deduplicated.select("row.*"))
