"""Near-duplicate detection: a multi-index Hamming join on MinHash signatures, verified on the full shingle sets.

Identical shingle sets are first deduplicated into one node. Nodes that share an index bucket are then matched in two
passes, neither of which materialises all pairs in a group:

1. Each node is assigned a *home partition*: a bounded-size block around a leader, the most central member of the
   node's largest bucket. Each partition verifies the candidate pairs among its nodes and with its leader. This
   resolves small groups, and connects a very large group of near-identical texts in linear time.
2. Buckets that still span multiple partitions and components are scanned in tiles (pairs of blocks), using signatures
   only. Candidate pairs that cross both partitions and components are then grouped by partition pair and verified.

Every pair that shares a bucket is therefore either compared or already known to be connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rillworks.arguments import require_integer
from rillworks.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_by_shard,
)
from rillworks.llm.blocks import Columns, map_blocks, map_groups
from rillworks.llm.components import connected_components
from rillworks.llm.hamming import MultiIndex
from rillworks.llm.joins import (
    deduplicate_by_group,
    salted_join,
    with_group_aggregates,
    with_texts,
)
from rillworks.llm.minhash import shingle_sets, compute_signatures
from rillworks.llm.tables import (
    ROW_KEY_SCHEMA,
    CheckpointStore,
    select_id_and_text,
    row_key,
    shuffle_partitions,
)

# Fixed per-node overhead, added to its shingle count. Limits the number of short texts in a home partition.
_NODE_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partition sizes for near-duplicate detection.

    A pair at exactly ``similarity`` is missed with probability at most ``miss_rate``; more similar pairs far less often.
    ``home_shingles`` and ``tile_nodes`` size the units of work. They do not cap group size or matches per text.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    home_shingles: int = 2**19
    tile_nodes: int = 2048

    def __post_init__(self) -> None:
        if not 0.65 <= self.similarity <= 1:
            raise ValueError("similarity must be from 0.65 to 1")
        require_integer("shingle_words", self.shingle_words, 1)

    @cached_property
    def index(self) -> MultiIndex:
        return MultiIndex.for_similarity(self.similarity, self.miss_rate)

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept, component_size and row_key for each (doc_id, text) row.

    Texts are split on ASCII whitespace with A-Z lowercased. Two rows match when the Jaccard similarity of their full
    sets of 64-bit shingle hashes meets the threshold. The smallest id in each connected component is kept, with nulls
    last. A text shorter than a shingle forms a single shingle; a null, empty or blank text has no shingles and never
    matches. Rows that share an id are still compared on their own texts, and exact duplicate rows all get the same
    result. Empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    with CheckpointStore(documents.sparkSession) as checkpoints:
        sketches = checkpoints.keep(_compute_sketches(texts, likeness))
        nodes = checkpoints.store(_deduplicate_shingle_sets(sketches))
        labelled = _with_components(
            nodes.drop("signature"),
            _find_components(nodes, texts, likeness, checkpoints),
        )
        aggregates = F.min("rank").alias("best"), F.sum("copies").alias(
            "component_size"
        )
        representatives = checkpoints.keep(
            with_group_aggregates(labelled, ["component"], "node", *aggregates).select(
                "digest", "best", "component_size"
            )
        )
    representative_key = coalesce("best.row_key", "row_key")
    return salted_join(sketches, representatives, ["digest"], "row_key", "left").select(
        "row_key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("row_key")).alias("kept"),
        coalesce("component_size", lit(1)).alias("component_size"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per :func:`find_near_duplicates` component. Also drops exact duplicate rows."""
    labelled = find_near_duplicates(documents, likeness)
    dedup_candidates = labelled.filter(
        (col("component_size") > 1) | (col("n_shingles") == 0)
    )
    with CheckpointStore(documents.sparkSession) as checkpoints:
        return deduplicate_by_group(
            documents, checkpoints.keep(dedup_candidates.select("row_key", "kept"))
        )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> Columns:
        sets = shingle_sets(block["text"], likeness.shingle_words)
        chunks = compute_signatures(sets, likeness.index.signature_bytes).view(np.int64)
        return (
            block["row_key"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            to_list_array(chunks.ravel(), [likeness.index.chunks] * len(sets)),
        )

    schema = (
        f"{ROW_KEY_SCHEMA}, n_shingles bigint, digest binary, signature array<bigint>"
    )
    return map_blocks(
        texts.select(row_key().alias("row_key"), "text"), sketch_block, schema
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with a unique id and the minimum ``rank`` of its rows."""
    rank = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key").alias(
        "rank"
    )
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct(rank, "n_shingles", "signature")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    checkpoints: CheckpointStore,
) -> DataFrame:
    buckets = likeness.index.shared_buckets(nodes, checkpoints)
    partitioned = checkpoints.store(_assign_home_partitions(nodes, buckets, likeness))
    # The id only needs to locate one copy of the text, so any placeholder works for null ids.
    fetched = with_texts(partitioned, texts.fillna({"doc_id": 0})).filter(
        xxhash64("text") == col("text_hash")
    )
    node_texts = checkpoints.store(
        fetched.select("doc_id", "node", "signature", "text").distinct().drop("doc_id")
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        """Group (meeting, node, side, component) rows by ``meeting`` and return verified edges across ``side`` values."""
        # A leader is replicated to all its partitions. Both inputs are checkpointed, so AQE can split that skewed key.
        candidate_texts = candidates.join(node_texts, "node")
        return map_groups(
            candidate_texts,
            ["meeting"],
            partial(_find_spanning_edges, likeness),
            "node bigint, component bigint",
        )

    node_and_leader = explode(array_distinct(array("node", "leader"))).alias("node")
    local_candidates = partitioned.select(
        col("home").alias("meeting"), node_and_leader
    ).selectExpr("*", "node side", "node component")
    initial_components = connected_components(
        verify_candidates(local_candidates), checkpoints
    )

    labelled = checkpoints.store(
        _with_components(
            partitioned.select("node", "home", "signature"), initial_components
        )
    )
    cross_candidates = checkpoints.store(
        _cross_partition_candidates(buckets, labelled, likeness, checkpoints)
    )
    return (
        initial_components
        if cross_candidates.isEmpty()
        else connected_components(
            initial_components.union(verify_candidates(cross_candidates)), checkpoints
        )
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_home_partitions(
    nodes: DataFrame, buckets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a ``leader`` and a ``home`` partition to each node that shares a bucket."""
    node_stats = buckets.groupBy("node").agg(
        F.sum("bucket_size").alias("centrality"),
        F.max(struct("bucket_size", "key"))["key"].alias("key"),
    )
    leaders = (
        buckets.join(node_stats.drop("key"), "node")
        .groupBy("key")
        .agg(F.max(struct("centrality", "node"))["node"].alias("leader"))
    )
    with_leaders = salted_join(node_stats, leaders, ["key"], "node").join(nodes, "node")
    with_weights = with_group_aggregates(
        with_leaders,
        ["leader"],
        "node",
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight"),
    )
    partition = xxhash64(
        "leader", _block_id(ceil(col("weight") / likeness.home_shingles))
    ).alias("home")
    return with_weights.select(
        "node", "leader", partition, "signature", "rank.row_key.*"
    ).fillna({"doc_id": 0})


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _cross_partition_candidates(
    buckets: DataFrame,
    nodes: DataFrame,
    likeness: SimilarityConfig,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Find nodes with a candidate match in another partition and component. ``meeting`` identifies the partition pair."""
    tiles = _unresolved_block_pairs(buckets, nodes, likeness, checkpoints)
    tile_matches = map_blocks(
        tiles,
        partial(_find_candidate_partitions, likeness.index),
        "node bigint, homes array<bigint>",
    )
    candidate_partitions = tile_matches.groupBy("node").agg(
        array_distinct(flatten(collect_set("homes"))).alias("homes")
    )
    candidates = candidate_partitions.join(nodes, "node").withColumn(
        "other", explode("homes")
    )
    group_key = xxhash64(least("home", "other"), greatest("home", "other"))
    return candidates.select(
        group_key.alias("meeting"), "node", col("home").alias("side"), "component"
    )


def _unresolved_block_pairs(
    buckets: DataFrame,
    nodes: DataFrame,
    likeness: SimilarityConfig,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Split unresolved buckets into blocks and return one row of ``members`` per pair of blocks to compare.

    A bucket's largest component gets its own blocks, which are not compared with each other.
    """
    members = buckets.join(nodes.drop("signature"), "node")
    partition_bounds = F.min("low").alias("low"), F.max("high").alias("high")
    unresolved = checkpoints.store(
        members.withColumns({"low": col("home"), "high": col("home")})
        .groupBy("key", "component")
        .agg(count("*").alias("size"), *partition_bounds)
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "component")).alias("major"),
            *partition_bounds,
        )
        .filter((col("low") != col("high")) & (col("size") > col("major.size")))
        .select(
            "key",
            col("major.component").alias("major"),
            ceil(col("major.size") / likeness.tile_nodes).alias("major_blocks"),
            ceil((col("size") - col("major.size")) / likeness.tile_nodes).alias(
                "minor_blocks"
            ),
        )
    )
    is_major = col("component") == col("major")
    major_blocks = col("major_blocks")
    minor_blocks = col("minor_blocks")
    return (
        buckets.join(unresolved, "key")
        .join(nodes, "node")
        .withColumn(
            "block",
            when(is_major, minor_blocks + _block_id(major_blocks)).otherwise(
                _block_id(minor_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), minor_blocks + when(is_major, 0).otherwise(major_blocks) - 1
                )
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(shuffle_partitions(buckets.sparkSession), "key", "low", "high")
        .groupBy("key", "low", "high")
        .agg(
            sort_array(
                collect_list(struct("block", "node", "home", "component", "signature"))
            ).alias("members")
        )
    )


def _signature_bytes(signature: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_to_numpy(signature).view(np.uint8).reshape(len(signature), -1)


def _find_candidate_partitions(index: MultiIndex, tiles: pa.RecordBatch) -> Columns:
    members = tiles["members"].flatten()
    sizes = tiles["members"].value_lengths().to_numpy()
    block, node, partition, component = (
        members.field(name).to_numpy()
        for name in ("block", "node", "home", "component")
    )
    tile = lengths_to_parent_indices(sizes)
    in_low = block == tiles["low"].to_numpy()[tile]
    in_high = block == tiles["high"].to_numpy()[tile]
    end = lengths_to_offsets(sizes)[1:][tile]
    start = np.maximum(
        np.arange(len(tile)) + 1,
        end - np.bincount(tile[in_high], minlength=len(sizes))[tile],
    )

    partitions, partition_indices = np.unique(partition, return_inverse=True)
    nodes, node_indices = np.unique(node, return_inverse=True)
    signature = _signature_bytes(members.field("signature"))
    encoded_pairs = [np.zeros(0, np.int64)]
    for left, right in index.near_pairs(
        signature, start, np.where(in_low, end, 0), partition, component
    ):
        encoded_pairs.append(
            np.unique(
                node_indices[np.r_[left, right]] * len(partitions)
                + partition_indices[np.r_[right, left]]
            )
        )
    source_indices, target_indices = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), len(partitions)
    )
    return pack_by_shard(nodes[source_indices], partitions[target_indices])


def _find_spanning_edges(likeness: SimilarityConfig, meeting: pa.Table) -> Columns:
    """Verify one group's candidate pairs by exact Jaccard similarity and return a spanning forest of the matches."""
    n_rows = len(meeting)
    component = meeting["component"].to_numpy().copy()
    signature = _signature_bytes(meeting["signature"])
    side = meeting["side"].to_numpy()
    candidate_pairs = list(
        likeness.index.near_pairs(
            signature, np.arange(n_rows) + 1, np.full(n_rows, n_rows), side, component
        )
    )
    if not candidate_pairs:
        return [], []
    left, right = map(np.concatenate, zip(*candidate_pairs, strict=True))

    sets = shingle_sets(meeting["text"].combine_chunks(), likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)

    sources, targets = [], []
    rows, starts = np.unique(left, return_index=True)
    for row, candidates in zip(rows, np.split(right, starts[1:]), strict=True):
        candidates = candidates[component[candidates] != component[row]]
        if not len(candidates):
            continue
        last_seen_row[sets[row]] = row
        is_shared = (
            last_seen_row.take(
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            )
            == row
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        is_match = (
            intersection * likeness.threshold.denominator
            >= union * likeness.threshold.numerator
        )
        for other in set(component[candidates[is_match]].tolist()):
            sources.append(other)
            targets.append(component[row])
            component[component == other] = component[row]
    return sources, targets
