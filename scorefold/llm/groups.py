"""Near-duplicate grouping. Each task emits a spanning forest of its matches, which Spark merges into components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.operators.graphs import connected_components
from scorefold.operators.relational import join_skewed_lookup


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (minimum index per component) after adding edges from ``left`` to ``right``.

    Linking each index to its root preserves the connectivity of all edges, using fewer edges than the block has rows.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``least_id`` in each ``node``'s connected component, including its own."""
    components = connected_components(edges)
    linked_nodes = nodes.select("node", "least_id").join(components, "node")
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = nodes.join(
        join_skewed_lookup(components, min_ids, ["component"]).drop("component"),
        "node",
        "left",
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "least_id"))
