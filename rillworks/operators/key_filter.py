"""Filter a large table by key without shuffling it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rillworks.operators.small_tables import broadcast_limit

# Upper bound on the size of a row of two longs in a broadcast table.
_BYTES_PER_FILTER_WORD = 64
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, key: Column | str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``lookup_keys`` and definite non-matches.

    The Bloom filter is broadcast as a table, so ``df`` is not shuffled. The filter stays within the broadcast limit
    for any number of keys. At the default limit, the false positive rate is under 1% for five million keys. More keys
    raise that rate, which slows the exact match downstream but does not change its result.
    """
    n_words = max(broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD, 1)
    word_index, mask = _bloom_index_and_mask(lookup_keys[0], n_words)
    bloom = lookup_keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    word_index, mask = _bloom_index_and_mask(key, n_words)
    probed = df.join(broadcast(bloom), word_index == col("filter_word"), "left")
    may_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)


def _bloom_index_and_mask(key: Column | str, n_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, 32 + 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return pmod(key_hash, n_words), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
