"""Bloom filters built in segments on the executors and probed with NumPy."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillworks.llm.arrays import flatten_to_numpy, hash_integers, pack_by_shard
from rillworks.llm.blocks import Columns, map_blocks, map_groups

# Together these give a false positive rate of about 0.4%.
BYTES_PER_KEY = 2
_BITS_SET_PER_KEY = 6

# Maximum broadcast size of a filter or filter cascade.
MAX_FILTER_BYTES = 128 * 2**20

_SEGMENT_WORDS = 2**14


class BloomFilter(NamedTuple):
    """A blocked Bloom filter over uint64 hashes. Each key's bits share one word, so a probe is one memory access."""

    words: np.ndarray

    @staticmethod
    def capacity(n_bytes: int) -> int:
        """Return the maximum number of keys a filter can be sized for within ``n_bytes``."""
        return max(n_bytes // 8 * 8 // BYTES_PER_KEY - 1, 0)

    @classmethod
    def build(
        cls,
        df: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        n_keys: int,
    ) -> BloomFilter:
        """Build a filter from the keys in every block of ``df``.

        The filter is sized for ``n_keys``. Exceeding that raises the false positive rate.
        """
        n_words = n_keys * BYTES_PER_KEY // 8 + 1

        def partition_keys(block: pa.RecordBatch) -> Columns:
            keys = extract_keys(block)
            return pack_by_shard(
                (keys % n_words // _SEGMENT_WORDS).astype(np.uint16),
                keys.view(np.int64),
            )

        def build_segment(segment: pa.Table) -> Columns:
            segment_id = segment["segment"][0].as_py()
            keys = flatten_to_numpy(segment["keys"]).view(np.uint64)
            words = np.zeros(
                min(_SEGMENT_WORDS, n_words - segment_id * _SEGMENT_WORDS), np.uint64
            )
            np.bitwise_or.at(words, keys % n_words % _SEGMENT_WORDS, _bit_masks(keys))
            return [segment_id], [words.tobytes()]

        keys_df = map_blocks(df, partition_keys, "segment int, keys array<bigint>")
        words = np.zeros(n_words, np.uint64)
        for segment_id, data in map_groups(
            keys_df, ["segment"], build_segment, "segment int, words binary"
        ).collect():
            words[segment_id * _SEGMENT_WORDS : (segment_id + 1) * _SEGMENT_WORDS] = (
                np.frombuffer(data, np.uint64)
            )
        return cls(words)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        masks = _bit_masks(keys)
        return self.words[keys % len(self.words)] & masks == masks


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    hashes = hash_integers(keys)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return masks
