"""Token counting with a cache keyed by content hash and tokenizer version, to avoid re-encoding texts."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex

from rillworks.llm.blocks import map_blocks
from rillworks.llm.joins import salted_join, with_texts
from rillworks.llm.tables import CheckpointStore, select_id_and_text
from rillworks.llm.vocabularies import Vocabulary
from rillworks.operators.key_filter import split_by_bloom_filter
from rillworks.operators.small_tables import create_empty_table
from rillworks.storage import Folder

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class CountCache:
    """Persistent token count cache with one directory per tokenizer version.

    Each append writes its own subdirectory and is visible only once complete, so concurrent or failed runs are safe.
    """

    spark: SparkSession
    path: str

    def entries(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the cached (digest, n_tokens) rows. Concurrent runs may have written duplicates."""
        paths = [
            folder.path for folder in self._folder(vocabulary).finished("*").values()
        ]
        return (
            self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_empty_table(self.spark, _CACHE_ENTRY_SCHEMA)
        )

    def append(self, vocabulary: Vocabulary, entries: DataFrame) -> None:
        (self._folder(vocabulary) / uuid4().hex).write_once(entries.write.parquet)

    def _folder(self, vocabulary: Vocabulary) -> Folder:
        return Folder(self.spark, self.path) / vocabulary.version


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, cache: CountCache
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each (doc_id, text) row.

    Normalisation does not affect tokenizer output: null becomes empty (zero tokens) and invalid UTF-8 becomes U+FFFD.
    For each SHA-256 missing from the cache, one copy of the text is fetched and encoded without truncation, and its
    count is appended to the cache. Bloom filters keep most texts out of the shuffle, whether the cache is cold or warm.
    Duplicate rows are preserved, ids may be null or non-unique, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    with CheckpointStore(documents.sparkSession) as checkpoints:
        n_bytes = octet_length("text").cast("bigint")
        keys = checkpoints.keep(
            texts.select("doc_id", n_bytes.alias("n_bytes"), _digest().alias("digest"))
        )
        # The id is only used to fetch one copy of a text, so any placeholder works for null.
        filled_keys = keys.fillna({"doc_id": 0})
        distinct_digests = filled_keys.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        cache_misses = checkpoints.store(
            distinct_digests.join(cache.entries(vocabulary), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            skipped_ids = checkpoints.store(
                filled_keys.select("doc_id").exceptAll(cache_misses.select("doc_id"))
            )
            cache.append(
                vocabulary,
                _compute_token_counts(
                    _get_uncached_texts(
                        cache_misses, skipped_ids, texts.fillna({"doc_id": 0})
                    ),
                    vocabulary,
                ),
            )
    counts = (
        cache.entries(vocabulary)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return salted_join(keys, counts, ["digest"], "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _digest() -> Column:
    return unhex(sha2("text", 256))


def _get_uncached_texts(
    cache_misses: DataFrame, skipped_ids: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return (digest, text) for cache misses. Rows definitely not in ``skipped_ids`` are misses and bypass the join."""
    possible_misses, definite_misses = split_by_bloom_filter(
        texts, "doc_id", skipped_ids
    )
    fetched = with_texts(cache_misses, possible_misses).filter(
        col("digest") == _digest()
    )
    return fetched.select("digest", "text").union(
        definite_misses.select(_digest(), "text")
    )


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_block(block):
        text_by_digest = dict(
            zip(block["digest"].to_pylist(), block["text"].to_pylist(), strict=True)
        )
        return list(text_by_digest), vocabulary.count_tokens(
            list(text_by_digest.values())
        )

    return map_blocks(texts, count_block, _CACHE_ENTRY_SCHEMA)
