"""Word shingling and MinHash signatures with one byte per hash function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm.arrays import (
    hash_integers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
    hash_strings,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A non-blank text under ``width`` words has one."""
    words = split_words(pc.ascii_lower(texts))
    text_indices = lengths_to_parent_indices(words.lengths)
    # Zero-pad each text so that shingles never span two texts and short texts still fill a shingle.
    padded = np.zeros(len(text_indices) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + width * text_indices] = hash_strings(
        words.vocabulary
    )[words.ids]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(hash_integers(np.arange(width)) | 1):
        shingles += padded[offset : offset + len(shingles)] * multiplier
    starts = lengths_to_offsets(words.lengths + width)[:-1]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return [
        _sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return a signature of ``n_hashes`` bytes per set. The fraction of matching bytes estimates Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hashes = (hash_integers(np.concatenate(sets)) >> 32).astype(np.uint32)
    min_hashes = np.zeros((n_hashes, len(sets)), np.uint32)
    for hash_index, multiplier in enumerate(
        hash_integers(np.arange(n_hashes), seed=1).astype(np.uint32) | 1
    ):
        min_hashes[hash_index, sizes > 0] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return np.ascontiguousarray(hash_integers(min_hashes.T).astype(np.uint8))
