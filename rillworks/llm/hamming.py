"""Multi-index hashing over byte signatures, to find all pairs within a small Hamming distance.

A signature is split into eight-byte chunks. If two signatures of m chunks differ in fewer than 2m positions, then by
the pigeonhole principle some chunk differs in at most one position. Each chunk is therefore indexed eight times, once
with each byte masked, so the two signatures are guaranteed to share one of those keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    posexplode,
    xxhash64,
)

from rillworks.llm.arrays import lengths_to_offsets
from rillworks.llm.tables import CheckpointStore, shuffle_partitions
from rillworks.operators.key_filter import split_by_bloom_filter

CHUNK_BYTES = 8
_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class MultiIndex:
    """Pairs within :attr:`sure_distance` always share a bucket. Candidate pairs within ``max_distance`` are kept."""

    chunks: int
    max_distance: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> MultiIndex:
        """Return the smallest index that misses at most ``miss_rate`` of pairs with this per-byte ``similarity``."""
        chunk_miss_prob = max(
            1 - _distance_cdf(CHUNK_BYTES, similarity)[1], miss_rate / 2
        )
        chunks = math.ceil(math.log(miss_rate / 2) / math.log(chunk_miss_prob))
        distance_quantile = sum(
            prob < 1 - miss_rate / 2
            for prob in _distance_cdf(chunks * CHUNK_BYTES, similarity)
        )
        return cls(chunks, max(distance_quantile, 2 * chunks - 1))

    @property
    def signature_bytes(self) -> int:
        return self.chunks * CHUNK_BYTES

    @property
    def sure_distance(self) -> int:
        return 2 * self.chunks - 1

    def shared_buckets(
        self, nodes: DataFrame, checkpoints: CheckpointStore
    ) -> DataFrame:
        """Return (key, node, bucket_size) for keys shared by multiple nodes. ``signature`` holds one long per chunk."""
        byte_mask = call_function(
            "shiftleft", lit(0xFF).cast("bigint"), col("error") * 8
        )
        keys = (
            nodes.select("node", "signature")
            .repartition(shuffle_partitions(nodes.sparkSession), "node")
            .select("node", posexplode("signature").alias("chunk_no", "chunk"))
            .withColumn("error", explode(lit(list(range(CHUNK_BYTES)))))
            .select(
                xxhash64("chunk_no", "error", col("chunk").bitwiseOR(byte_mask)).alias(
                    "key"
                ),
                "node",
            )
        )
        bucket_sizes = keys.groupBy("key").agg(count("*").alias("bucket_size"))
        # With the sizes checkpointed and no aggregation after the join, AQE can split the join's skewed partitions.
        shared_keys = checkpoints.store(bucket_sizes.filter(col("bucket_size") > 1))
        candidates, _ = split_by_bloom_filter(keys, "key", shared_keys.select("key"))
        return checkpoints.store(candidates.join(shared_keys, "key"))

    def near_pairs(
        self,
        signatures: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        *group_labels: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs (i, j) within ``max_distance``, for starts[i] <= j < ends[i], ordered by i.

        Pairs that share a label in any of the ``group_labels`` arrays are skipped.
        """
        offsets = lengths_to_offsets(np.maximum(ends - starts, 0))
        for batch_start in range(0, offsets[-1], _PAIR_BATCH_SIZE):
            pair_indices = np.arange(
                batch_start, min(batch_start + _PAIR_BATCH_SIZE, offsets[-1])
            )
            left = np.searchsorted(offsets, pair_indices, side="right") - 1
            right = starts[left] + pair_indices - offsets[left]
            for labels in group_labels:
                labels_differ = labels[left] != labels[right]
                left = left[labels_differ]
                right = right[labels_differ]
            mismatches = (
                signatures.take(left, axis=0) != signatures.take(right, axis=0)
            ).view(np.uint64)
            is_near = (
                np.bitwise_count(mismatches).sum(axis=1, dtype=np.uint16)
                <= self.max_distance
            )
            if is_near.any():
                yield left[is_near], right[is_near]


def _distance_cdf(places: int, match_prob: float) -> list[float]:
    """Return the binomial CDF of the Hamming distance: entry d is the probability of at most d mismatches."""
    pmf = (
        math.comb(places, d) * (1 - match_prob) ** d * match_prob ** (places - d)
        for d in range(places + 1)
    )
    return list(accumulate(pmf))
