"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimcast.operators.joins import lookup_join
from claimcast.sources.workspace import materialize


def label_components_by_min_node(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component. Node IDs are zero-based."""
    parent = np.arange(num_nodes)
    while (unmerged_mask := parent[src] != parent[dst]).any():
        src = parent[src[unmerged_mask]]
        dst = parent[dst[unmerged_mask]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in a ``node``-``neighbor`` edge list.

    While more than ``edges_per_task`` edges remain, the graph is contracted by mapping each node
    to the node with the lowest hash among itself and its neighbors. Each iteration removes a
    constant fraction of the nodes regardless of graph diameter (Bögeholz, Brand and Todor, 2020),
    so the number of iterations is logarithmic. The remaining graph is labeled in memory.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while edges.count() > edges_per_task:
        mapping = materialize(_select_representatives(edges, seed=len(contractions)))
        contractions.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "node", mapping), "neighbor", mapping)
        )

    labels = edges.groupBy().applyInPandas(
        _label_components_locally, "node long, component long"
    )
    for mapping in reversed(contractions):
        labels = materialize(_relabel_nodes(mapping, "component", labels))
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where(col("node") != col("neighbor")).select(
        least("node", "neighbor").alias("node"),
        greatest("node", "neighbor").alias("neighbor"),
    )
    return materialize(canonical_edges.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return xxhash64(node, lit(seed))

    min_hash_node = when(
        hash_node("node") < hash_node("neighbor"), col("node")
    ).otherwise(col("neighbor"))
    endpoints = edges.select(
        explode(array("node", "neighbor")).alias("node"), min_hash_node.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", hash_node("first")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("label"))
    joined = lookup_join(df, lookup, [column])
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _label_components_locally(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(
        edges[["node", "neighbor"]].to_numpy().ravel(), return_inverse=True
    )
    labels = label_components_by_min_node(len(nodes), endpoints[0::2], endpoints[1::2])
    return pd.DataFrame({"node": nodes, "component": nodes[labels]})
