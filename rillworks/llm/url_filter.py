"""URL filtering with a small set of allow/block rules and a block list stored in a Bloom filter cascade.

The first filter holds the listed keys that occur in the corpus. The second holds the first filter's false positives
among the corpus keys, the third holds the listed keys that pass the second, and so on until no false positives remain.
The cascade is built from every key in the corpus, so it is exact for those keys: a key is listed if it passes an odd
number of filters. Pages are then classified during the scan, without a join, using just over two bytes per listed key.

A cascade that would exceed the broadcast size limit is truncated. It is still exact for any key that one of its
filters rejects, and only keys that pass every filter are looked up in the block list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from rillworks.arguments import validate_choice
from rillworks.llm.arrays import to_list_array, hash_strings
from rillworks.llm.blocks import Columns, map_blocks
from rillworks.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from rillworks.llm.joins import salted_join
from rillworks.llm.tables import CheckpointStore, ascii_lower, sanitise_text

# Hostname keywords that indicate gambling, pills, adult content, advertising or spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class FilterCascade(NamedTuple):
    """A cascade of broadcast Bloom filters. If ``is_complete``, membership is exact for every key in the corpus."""

    levels: Sequence[Broadcast]
    is_complete: bool

    def probe(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: keys that are definitely listed, and keys that remain ambiguous."""
        is_listed = np.zeros(len(keys), bool)
        passing = np.ones(len(keys), bool)
        for level, bloom in enumerate(self.levels):
            passing[np.flatnonzero(passing)] = bloom.value.contains(
                hash_strings(keys.filter(passing), level)
            )
            is_listed ^= passing
        is_ambiguous = passing & (not self.is_complete)
        return is_listed & ~is_ambiguous, is_ambiguous


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict and listed.

    ``block_list`` has a single column of domains, which also match their subdomains, and individual pages as
    host/path. Block list matching ignores user names, ports and a trailing dot. The longest matching rule takes
    precedence, with ties broken by input order. If no rule matches, listed pages are blocked and the rest are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null, empty and duplicate block
    list entries have no effect. URLs may be of any length, duplicate rows are preserved, ids may be null or
    non-unique, and empty input returns no rows. ``max_bytes`` limits the cascade size without affecting the results.
    """
    listed_keys = block_list.select(
        _block_list_key(sanitise_text(block_list.columns[0])).alias("key")
    ).filter(col("key") != "")
    max_depth = (
        listed_keys.agg(
            F.max(size(split(substring_index("key", "/", 1), r"\.")))
        ).first()[0]
        or 0
    )
    keyed = _parse_urls(pages).withColumn("keys", _lookup_keys(max_depth))
    cascade = build_cascade(
        keyed.select(explode("keys").alias("key")), listed_keys, max_bytes
    )

    def probe_block(block: pa.RecordBatch) -> Columns:
        keys = block["keys"].flatten().dictionary_encode()
        key_indices = keys.indices.to_numpy()
        row_indices = pc.list_parent_indices(block["keys"]).to_numpy()
        is_listed, is_ambiguous = (
            mask[key_indices] for mask in cascade.probe(keys.dictionary)
        )
        n_listed, n_ambiguous = (
            np.bincount(row_indices[mask], minlength=len(block))
            for mask in (is_listed, is_ambiguous)
        )
        ambiguous_keys = to_list_array(
            keys.dictionary.take(key_indices[is_ambiguous]), n_ambiguous
        )
        return (
            block["page_id"],
            block["host"],
            block["path"],
            n_listed > 0,
            ambiguous_keys,
        )

    schema = "page_id bigint, host string, path string, listed boolean, open_keys array<string>"
    probed = map_blocks(keyed, probe_block, schema)
    if not cascade.is_complete:
        probed = _resolve_ambiguous_keys(probed, listed_keys)
    default_decision = _decision(
        lit(None).cast("string"), when(col("listed"), "block").otherwise("allow")
    )
    rule_decisions = map(
        _decision_if_matches,
        sorted(rules, key=lambda rule: -len(rule.host + rule.path)),
    )
    classified = probed.withColumn(
        "decision", coalesce(*rule_decisions, default_decision)
    )
    return classified.select("page_id", "host", "path", "decision.*", "listed")


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return the distinct hosts with one of ``keywords`` in their name, for use when no block list is available."""
    hosts = _parse_urls(pages).select(_normalise_host(col("host")).alias("host"))
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    ).distinct()


def build_cascade(
    corpus_keys: DataFrame, listed_keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> FilterCascade:
    """Build a cascade of at most ``max_bytes`` that tests whether a ``key`` in ``corpus_keys`` is in ``listed_keys``."""
    spark = corpus_keys.sparkSession
    levels = []
    remaining_bytes = max_bytes
    with CheckpointStore(spark) as checkpoints:
        keys = checkpoints.store(
            corpus_keys.distinct().join(
                listed_keys.distinct().withColumn("listed", lit(True)), "key", "left"
            )
        )
        included, excluded = keys.filter("listed").select("key"), keys.filter(
            col("listed").isNull()
        ).select("key")
        while (n_keys := included.count()) and (
            capacity := BloomFilter.capacity(remaining_bytes)
        ):
            level = len(levels)
            bloom = BloomFilter.build(
                included, partial(_hash_keys, level), min(n_keys, capacity)
            )
            remaining_bytes -= bloom.words.nbytes
            levels.append(spark.sparkContext.broadcast(bloom))
            included, excluded = (
                checkpoints.store(
                    map_blocks(
                        excluded,
                        partial(_filter_by_bloom, level, levels[level]),
                        "key string",
                    )
                ),
                included,
            )
    return FilterCascade(levels, n_keys == 0)


def _resolve_ambiguous_keys(probed: DataFrame, listed_keys: DataFrame) -> DataFrame:
    """Also mark a page as ``listed`` if any of its ``open_keys`` is in the block list."""
    with CheckpointStore(probed.sparkSession) as checkpoints:
        with_row_ids = checkpoints.keep(
            probed.withColumn("row", monotonically_increasing_id())
        )
    ambiguous_keys = with_row_ids.select("row", explode("open_keys").alias("key"))
    hits = (
        salted_join(ambiguous_keys, listed_keys.distinct(), ["key"], "row")
        .select("row", lit(True).alias("hit"))
        .distinct()
    )
    return with_row_ids.join(hits, "row", "left").withColumn(
        "listed", coalesce("hit", "listed")
    )


def _hash_keys(level: int, block: pa.RecordBatch) -> np.ndarray:
    return hash_strings(block["key"], level)


def _filter_by_bloom(level: int, bloom: Broadcast, block: pa.RecordBatch) -> Columns:
    return [block["key"].filter(bloom.value.contains(_hash_keys(level, block)))]


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(sanitise_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select(
        col("page_id").cast("bigint"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )


def _normalise_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _block_list_key(entry: Column) -> Column:
    return concat(
        _normalise_host(ascii_lower(substring_index(entry, "/", 1))),
        regexp_extract(entry, "(?s)/.*", 0),
    )


def _lookup_keys(max_depth: int) -> Column:
    """Return a page's lookup keys: its host/path and its domain suffixes of up to ``max_depth`` labels.

    A suffix with more labels than any block list entry cannot match.
    """
    host = _normalise_host(col("host"))
    return array(
        concat(host, "path"),
        *(substring_index(host, ".", -depth) for depth in range(1, max_depth + 1)),
    )


def _decision(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))


def _decision_if_matches(rule: Rule) -> Column:
    is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
        "path"
    ).startswith(rule.path)
    verdict = validate_choice("verdict", rule.verdict, ("allow", "block"))
    return when(is_match, _decision(lit(rule.host + rule.path), lit(verdict)))
