"""Keyword scores from the word adjacency graph (Mihalcea and Tarau, "TextRank", 2004)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rillworks.operators.small_tables import broadcast_if_small
from rillworks.operators.words import extract_bigrams
from rillworks.workspace import cached, checkpointed

_MAX_HASH_JOIN_NODES_PER_TASK = 500_000


def build_word_edges(df: DataFrame, text: Column | str) -> DataFrame:
    """Build undirected edges between distinct words ``low`` and ``high``, with their adjacency count as ``weight``."""
    first = col("first_word")
    second = col("second_word")
    bigrams_df = extract_bigrams(df, text).filter(first != second)
    endpoints = least(first, second).alias("low"), greatest(first, second).alias("high")
    return bigrams_df.groupBy(*endpoints).agg(count("*").alias("weight"))


def rank_words(
    edges_df: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    shard_links: int = 50_000,
    node_id: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` of each word in the graph. Scores average 1.

    Each iteration distributes a word's score to its neighbours in proportion to the edge weights. Edges are
    partitioned once and cached, so only scores are shuffled afterwards. Common words cause skew because they are
    adjacent to much of the vocabulary, so their edges are salted into shards of about ``shard_links`` edges and
    their scores are replicated to each shard. Numeric ``node_id`` values serve as join keys, falling back to the
    words themselves if any IDs collide.
    """
    edges_df = checkpointed(edges_df)
    words_df = checkpointed(
        _node_totals(_symmetrize_edges(edges_df, col)).withColumnRenamed("node", "word")
    )
    num_words, num_ids = words_df.agg(
        count("*"), count_distinct(node_id("word"))
    ).first()
    if num_ids < num_words:
        node_id = col
    nodes_df = words_df.withColumn("node", node_id("word"))
    join_strategy = _choose_join_strategy(edges_df.sparkSession, num_words)

    num_shards = ceil(col("neighbours") / shard_links)
    hubs_df = nodes_df.filter(col("neighbours") > shard_links).select(
        "node", num_shards.alias("shards")
    )
    shard_ids = explode(sequence(lit(0), num_shards - 1)).alias("shard")
    score_per_weight = (col("score") / col("total_weight")).alias("per_weight")
    new_score = (
        1 - damping + damping * F.sum(col("per_weight") * col("weight"))
    ).alias("score")

    scores_df = nodes_df.drop("word").withColumn("score", lit(1.0))
    with cached(
        _with_shard(_symmetrize_edges(edges_df, node_id), hubs_df).repartition(
            "node", "shard"
        )
    ) as sharded_df:
        for _ in range(iterations):
            contributions_df = scores_df.select(
                "node", shard_ids, score_per_weight
            ).hint(join_strategy)
            scores_df = checkpointed(
                _node_totals(
                    sharded_df.join(contributions_df, ["node", "shard"]), new_score
                )
            )
    word_lookup_df = nodes_df.select("node", "word").hint(join_strategy)
    return scores_df.join(word_lookup_df, "node").select("word", "neighbours", "score")


def _choose_join_strategy(spark: SparkSession, num_nodes: int) -> str:
    """Choose a shuffle hash join if the build side is small enough, otherwise a sort-merge join.

    A hash join avoids sorting the edges in every iteration, but its hash table cannot spill to disk.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if num_nodes <= num_partitions * _MAX_HASH_JOIN_NODES_PER_TASK
        else "merge"
    )


def _symmetrize_edges(
    edges_df: DataFrame, node_id: Callable[[str], Column]
) -> DataFrame:
    endpoints_df = edges_df.select(
        node_id("low").alias("low"), node_id("high").alias("high"), "weight"
    )
    return endpoints_df.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)", "weight"
    )


def _with_shard(edges_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    shard = pmod(xxhash64("neighbour"), coalesce("shards", lit(1)))
    return edges_df.join(broadcast_if_small(hubs_df), "node", "left").select(
        *edges_df.columns, shard.alias("shard")
    )


def _node_totals(edges_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each node's incoming edges. The graph is symmetric, so outgoing degree and weight are the same."""
    incoming_edges = edges_df.groupBy(col("neighbour").alias("node"))
    return incoming_edges.agg(
        count("*").alias("neighbours"),
        F.sum("weight").alias("total_weight"),
        *extra_aggs,
    )
