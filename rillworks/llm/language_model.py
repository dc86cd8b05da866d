"""Text scoring with a bigram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Counts are quantised to levels, two per power of two. An event of level k is inserted under k different hashes, and its
level is recovered by probing until the first miss. The probability of word w after h uses an absolute discount of one:

    P(w | h) = (max(c(h, w) - 1, 0) + (followers(h) + 1) * P(w)) / (c(h) + 1),    P(w) = (c(w) + 1) / (N + V + 1)

A singleton bigram therefore counts towards followers(h), the number of distinct words seen after h, but needs no entry
of its own. Texts are split on ASCII whitespace with A-Z lowercased, and words are identified by 64-bit hashes. Each
text gets one end-of-text token, which is also the context of its first word. A null or empty text has only that token.

A corpus may have too many events to broadcast. In that case the filter holds only the most frequent ones, the rest are
initially scored as unseen, and joins add a correction for each of them. The corrections are independent because, for
an unseen bigram, log P(w | h) is the sum of a term in h and a term in w.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
    when,
)

from rillworks.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    hash_integers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_by_shard,
    lookup_indices,
    split_words,
    hash_strings,
)
from rillworks.llm.blocks import Columns, map_blocks, map_groups
from rillworks.llm.bloom import BYTES_PER_KEY, MAX_FILTER_BYTES, BloomFilter
from rillworks.llm.tables import CheckpointStore, select_id_and_text
from rillworks.operators.small_tables import create_empty_table

# Each level's minimum count, and its representative count (the geometric mean of its range).
_LEVEL_STARTS = np.array(
    [1, *(step << exponent for exponent in range(58) for step in (2, 3))]
)
_LEVEL_COUNTS = np.r_[0, np.sqrt(_LEVEL_STARTS[:-1] * (_LEVEL_STARTS[1:] - 1.0))]

# A separate hash seed for each event type. Lower seeds are reserved for levels.
_WORD, _FOLLOWERS, _PAIR = 1000, 2000, 3000

_MAX_TASKS = 2**17


@dataclass(frozen=True)
class Limits:
    """Limits on broadcast sizes and on bigrams per task. Data over the two broadcast limits falls back to joins."""

    filter_bytes: int = MAX_FILTER_BYTES
    frequent_words: int = 2**20
    shard_tokens: int = 2**20


@dataclass(frozen=True)
class BigramModel:
    """A Bloom filter of events at or above ``least_level``, exact frequent-word counts, and tables for the rest."""

    words: DataFrame
    pair_gains: DataFrame
    n_tokens: int
    n_words: int
    bloom: Broadcast
    least_level: int
    frequent: Broadcast

    @property
    def unigram_total(self) -> int:
        return self.n_tokens + self.n_words + 1


def train(documents: DataFrame, limits: Limits = Limits()) -> BigramModel:
    """Train a bigram model on all rows, including duplicates. With empty input, every probability is one."""
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    with CheckpointStore(spark) as checkpoints:
        partial_counts = map_blocks(texts, _count_words, "word bigint, count bigint")
        counts = checkpoints.store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_words = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        counts = counts.withColumn("level", _count_to_level(col("count")))
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_words(counts, limits.frequent_words)
        )

        n_shards = n_tokens // limits.shard_tokens + 1
        shard_bigrams = partial(
            _shard_bigram_counts, frequent, n_shards, limits.shard_tokens // 8 + 1
        )
        schema = (
            "shard int, context array<bigint>, word array<bigint>, count array<int>"
        )
        sharded = map_blocks(texts, shard_bigrams, schema).repartitionById(
            min(n_shards, _MAX_TASKS), "shard"
        )
        bigrams = checkpoints.keep(
            map_groups(
                sharded,
                ["shard"],
                _count_repeated_bigrams,
                "context bigint, word bigint, repeats bigint",
            )
        )

        repeats = bigrams.groupBy(col("context").alias("word")).agg(
            F.sum("repeats").alias("repeats")
        )
        followers_level = _count_to_level(
            col("count") - coalesce("repeats", lit(0))
        ).alias("followers_level")
        words = checkpoints.keep(
            counts.join(repeats, "word", "left").select(
                "word", "count", "level", followers_level
            )
        )

    bigrams = bigrams.select(
        "context", "word", _count_to_level(col("repeats")).alias("level")
    )
    events = (
        words.drop("count").unionByName(bigrams, allowMissingColumns=True).fillna(0)
    )
    n_entries = col("level") + col("followers_level")
    least_level, n_keys = _min_level_within_budget(
        events, n_entries, limits.filter_bytes // BYTES_PER_KEY
    )
    bloom = BloomFilter.build(
        events.filter(col("level") >= least_level), _bloom_filter_keys, n_keys
    )
    corrections = _bigram_score_corrections(
        bigrams, words, least_level, n_tokens + n_words + 1
    )
    return BigramModel(
        words,
        corrections,
        n_tokens,
        n_words,
        spark.sparkContext.broadcast(bloom),
        least_level,
        frequent,
    )


def score(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each (doc_id, text) row.

    ``score`` is the log10 probability of the full text, without truncation. ``base_score`` is the same under the
    unigram model P(w) with exact counts, and ``n_known`` is the number of tokens seen in training. Duplicate rows are
    preserved, ids may be null or non-unique, and empty input returns no rows.
    """
    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        "rare_words array<bigint>, rare_pairs array<bigint>"
    )
    probe = partial(
        _probe_block,
        model.bloom,
        model.least_level,
        model.frequent,
        model.unigram_total,
    )
    probed = map_blocks(select_id_and_text(documents), probe, schema)
    with CheckpointStore(documents.sparkSession) as checkpoints:
        scored = checkpoints.keep(
            probed.withColumn("row", monotonically_increasing_id())
        )

    def join_corrections(keys_column: str, corrections: DataFrame) -> DataFrame:
        # Both inputs are checkpointed and the result is grouped by row, so AQE can split skewed join keys.
        return (
            scored.select("row", explode(keys_column).alias("key"))
            .join(corrections, "key")
            .drop("key")
        )

    metric_columns = "n_known", "base_score", "score"
    row_corrections = (
        join_corrections("rare_words", _word_score_corrections(model))
        .unionByName(
            join_corrections("rare_pairs", model.pair_gains), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"more_{name}") for name in metric_columns))
    )
    totals = (
        (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
        for name in metric_columns
    )
    return scored.join(row_corrections, "row", "left").select(
        "doc_id", "n_tokens", *totals
    )


def _bigram_probability(
    repeats, context_count, follower_count, word_count, unigram_total: int
):
    """Compute P(w | h) from counts, given either all as NumPy arrays or all as Spark columns."""
    return (repeats + (follower_count + 1) * (word_count + 1) / unigram_total) / (
        context_count + 1
    )


def _count_to_level(count: Column) -> Column:
    bits = F.bin(count)
    return when(count == 1, 1).otherwise(
        2 * length(bits) - 2 + substring(bits, 2, 1).cast("int")
    )


def _level_to_count(level_column: str) -> Column:
    return lit(_LEVEL_COUNTS.tolist())[col(level_column)]


def _min_level_within_budget(
    df: DataFrame, cost: Column, budget: int
) -> tuple[int, int]:
    """Return the lowest ``level`` such that all rows at or above it fit the budget, and their total cost."""
    total_cost = 0
    for level, level_cost in sorted(
        df.groupBy("level").agg(F.sum(cost)).collect(), reverse=True
    ):
        if total_cost + level_cost > budget:
            return level + 1, total_cost
        total_cost += level_cost
    return 1, total_cost


def _collect_frequent_words(
    counts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes and counts of frequent words. A trailing 0 is the default count for other words."""
    least_level, _ = _min_level_within_budget(counts, lit(1), max_words)
    table = (
        counts.filter(col("level") >= least_level)
        .select("word", "count")
        .toArrow()
        .sort_by("word")
    )
    return table["word"].to_numpy(), np.append(table["count"].to_numpy(), 0)


def _lookup_frequent_counts(frequent: Broadcast, hashes: np.ndarray) -> np.ndarray:
    words, counts = frequent.value
    return counts[lookup_indices(words, hashes)]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(hash_strings(words.vocabulary).view(np.int64), 0)
    return (
        hashes,
        np.insert(
            words.ids.astype(np.int64), np.cumsum(words.lengths), len(hashes) - 1
        ),
        words.lengths + 1,
    )


def _count_words(block: pa.RecordBatch) -> Columns:
    hashes, tokens, _ = _tokenize(block["text"])
    return hashes, np.bincount(tokens)


def _shard_bigram_counts(
    frequent: Broadcast, n_shards: int, tokens_per_salt: int, block: pa.RecordBatch
) -> Columns:
    """Count a block's bigrams and group them by shard, salting each context in proportion to its frequency."""
    hashes, tokens, _ = _tokenize(block["text"])
    bigrams, counts = np.unique(
        np.roll(tokens, 1) * len(hashes) + tokens, return_counts=True
    )
    context, word = np.divmod(bigrams, len(hashes))
    n_salts = _lookup_frequent_counts(frequent, hashes) // tokens_per_salt + 1
    shards = (hashes[context] % n_shards + hashes[word] % n_salts[context]) % n_shards
    return pack_by_shard(shards, hashes[context], hashes[word], counts.astype(np.int32))


def _count_repeated_bigrams(shard: pa.Table) -> Columns:
    context = flatten_to_numpy(shard["context"])
    word = flatten_to_numpy(shard["word"])
    keys = _bigram_keys(context, word)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    counts = np.add.reduceat(
        flatten_to_numpy(shard["count"])[order], starts, dtype=np.int64
    )
    repeated_indices = order[starts[counts > 1]]
    return context[repeated_indices], word[repeated_indices], counts[counts > 1] - 1


def _bigram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return hash_integers(context, _PAIR) + word.view(np.uint64)


def _bloom_filter_keys(events: pa.RecordBatch) -> np.ndarray:
    """Return one hash per level of each event. Rows with a nonzero ``followers_level`` are words, the rest bigrams."""
    context, word, level, followers_level = (
        events[name].to_numpy()
        for name in ("context", "word", "level", "followers_level")
    )
    keys = np.r_[
        np.where(
            followers_level > 0, hash_integers(word, _WORD), _bigram_keys(context, word)
        ),
        hash_integers(word, _FOLLOWERS),
    ]
    levels = np.r_[level, followers_level]
    key_indices = lengths_to_parent_indices(levels)
    return hash_integers(
        keys[key_indices],
        np.arange(len(key_indices)) - lengths_to_offsets(levels)[key_indices],
    )


def _probe_levels(
    bloom: BloomFilter, keys: np.ndarray, max_levels: np.ndarray, min_level: int = 1
) -> np.ndarray:
    """Count each key's consecutive hits, returning 0 below ``min_level``. The bounds suppress most false positives."""
    levels = np.zeros(len(keys), np.int32)
    active = np.flatnonzero(max_levels >= min_level)
    level = 0
    while len(active):
        active = active[bloom.contains(hash_integers(keys[active], level))]
        level += 1
        levels[active] = level
        active = active[max_levels[active] > level]
    return np.where(levels >= min_level, levels, 0)


def _probe_block(
    bloom: Broadcast,
    least_level: int,
    frequent: Broadcast,
    unigram_total: int,
    block: pa.RecordBatch,
) -> Columns:
    """Compute partial scores from the broadcasts, and list the rare words and bigrams that need a table lookup."""
    hashes, tokens, lengths = _tokenize(block["text"])
    max_word_level = np.full(len(hashes), len(_LEVEL_COUNTS) - 1)
    word_level = _probe_levels(
        bloom.value, hash_integers(hashes, _WORD), max_word_level, least_level
    )
    followers_level = _probe_levels(
        bloom.value, hash_integers(hashes, _FOLLOWERS), word_level
    )

    bigrams = pa.array(np.roll(tokens, 1) * len(hashes) + tokens).dictionary_encode()
    bigram_indices, (context, word) = bigrams.indices.to_numpy(), np.divmod(
        bigrams.dictionary.to_numpy(), len(hashes)
    )
    keys = _bigram_keys(hashes[context], hashes[word])
    max_bigram_level = np.minimum(word_level[context], word_level[word])
    bigram_level = _probe_levels(
        bloom.value,
        keys,
        np.where(max_bigram_level > 1, max_bigram_level, 0),
        least_level,
    )
    levels = (
        bigram_level,
        word_level[context],
        followers_level[context],
        word_level[word],
    )
    probability = np.minimum(
        _bigram_probability(*(_LEVEL_COUNTS[level] for level in levels), unigram_total),
        1,
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    counts = np.where(word_level > 0, _lookup_frequent_counts(frequent, hashes), 0)
    is_rare_word = (counts == 0)[tokens]
    is_rare_bigram = (bigram_level == 0)[bigram_indices] & (least_level > 1)
    return (
        block["doc_id"],
        lengths,
        sum_per_text(~is_rare_word),
        sum_per_text(np.log10((counts + 1) / unigram_total)[tokens]),
        sum_per_text(np.log10(probability)[bigram_indices]),
        to_list_array(hashes[tokens[is_rare_word]], sum_per_text(is_rare_word)),
        to_list_array(
            keys.view(np.int64)[bigram_indices[is_rare_bigram]],
            sum_per_text(is_rare_bigram),
        ),
    )


def _word_score_corrections(model: BigramModel) -> DataFrame:
    """Return the corrections to add for each occurrence of a word that was initially scored as unseen.

    Each occurrence appears once as a word and once as a context, so its own count cancels out of ``score``.
    """
    return model.words.select(
        col("word").alias("key"),
        lit(1).alias("n_known"),
        log10(col("count") + 1).alias("base_score"),
        when(
            col("level") < model.least_level,
            log10(_level_to_count("followers_level") + 1),
        ).alias("score"),
    )


def _bigram_score_corrections(
    bigrams: DataFrame, words: DataFrame, least_level: int, unigram_total: int
) -> DataFrame:
    """Return the ``score`` correction, by ``key``, for each bigram left out of the filter and so scored as unseen."""
    schema = "key bigint, score double"
    if least_level == 1:
        return create_empty_table(bigrams.sparkSession, schema)
    counts = [
        _level_to_count(level_column)
        for level_column in ("context_level", "followers_level", "word_level")
    ]
    seen_prob, unseen_prob = (
        _bigram_probability(repeats, *counts, unigram_total)
        for repeats in (_level_to_count("level"), 0)
    )
    contexts = words.select("word", "level", "followers_level").toDF(
        "context", "context_level", "followers_level"
    )
    # Each join shuffles both of its inputs, so AQE can split partitions skewed by very common words.
    corrections = (
        bigrams.filter(col("level") < least_level)
        .join(contexts, "context")
        .join(words.select("word", col("level").alias("word_level")), "word")
        .select(
            "context",
            "word",
            log10(least(seen_prob, lit(1)) / least(unseen_prob, lit(1))).alias("score"),
        )
    )

    def key_by_bigram(block: pa.RecordBatch) -> Columns:
        return (
            _bigram_keys(block["context"].to_numpy(), block["word"].to_numpy()).view(
                np.int64
            ),
            block["score"],
        )

    with CheckpointStore(bigrams.sparkSession) as checkpoints:
        return checkpoints.keep(map_blocks(corrections, key_by_bigram, schema))
