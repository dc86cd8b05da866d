"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rillworks.llm.joins import salted_join, with_group_aggregates
from rillworks.llm.tables import CheckpointStore


def connected_components(pairs: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Return (node, component) for every connected node except each component's smallest, which is its component id.

    ``pairs`` is an edge list with two node id columns. Each iteration halves path lengths, and no step collects a
    node's adjacency list.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("component")
    )
    edges = checkpoints.store(
        oriented.filter(col("node") != col("component")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoints.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    parents = edges.groupBy("node").agg(F.min("component")).toDF("component", "parent")
    with_parents = salted_join(edges, parents, ["component"], "node", "left")
    return with_parents.select(
        "node", coalesce("parent", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_min = with_group_aggregates(
        edges, ["node"], "component", F.min("component").alias("least")
    )
    source_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return with_min.select(source_node, "least").toDF("node", "component").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.select(posexplode(array("node", "component")).alias("side", "node"))
    degrees = nodes.groupBy("node").agg(
        bool_or(col("side") == 0).alias("points_down"), count("*").alias("edges")
    )
    return degrees.filter(col("points_down") & (col("edges") > 1)).isEmpty()
