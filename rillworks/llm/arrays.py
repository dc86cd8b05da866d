"""Vectorized hashing, ragged array and tokenization helpers for blocks of text, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash integers to unsigned 64-bit values. Different seeds produce uncorrelated hashes."""
    mixed = (
        values.astype(np.uint64)
        + (np.atleast_1d(seed).astype(np.uint64) + 1) * _GOLDEN_GAMMA
    )
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def pack_by_shard(shards: np.ndarray, *columns: np.ndarray) -> list:
    """Pack values into one row per shard, with a list per column. This shuffles much faster than one row per value."""
    order = np.argsort(shards, kind="stable")
    unique_shards, lengths = np.unique(shards, return_counts=True)
    return [
        unique_shards,
        *(to_list_array(column[order], lengths) for column in columns),
    ]


def lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


class TokenizedTexts(NamedTuple):
    """Flattened tokens of a block of texts: ``ids`` index ``vocabulary``, and ``lengths`` counts tokens per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )
