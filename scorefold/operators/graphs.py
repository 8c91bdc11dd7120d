"""Iterative graph algorithms that converge in far fewer iterations than the path length.

Every iteration is staged in shared storage, so losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.operators.relational import join_skewed_lookup
from scorefold.sources.folders import stage, temporary_stages


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_skewed_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "lesser"), ["lesser"]
    )
    return joined.select(
        "node", F.coalesce("least", "lesser").alias("lesser")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    return (
        join_skewed_lookup(edges, _min_neighbours(edges), ["node"])
        .select(source_node, "least")
        .toDF("node", "lesser")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``.

    ``edges`` must have two columns of the same type. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("lesser"),
    )
    edges = edges.filter(F.col("node") != F.col("lesser")).distinct()
    with temporary_stages(edges.sparkSession) as stage_iteration:
        while True:
            edges = stage_iteration(edges)
            candidate_labels = edges.select(
                F.explode(F.array("node", "lesser")).alias("node"), "lesser"
            )
            labels = candidate_labels.groupBy("node").agg(
                F.min("lesser").alias("component"), F.max("lesser").alias("rival")
            )
            if labels.filter(F.col("component") != F.col("rival")).isEmpty():
                return stage(labels.drop("rival"))
            edges = _small_star(_large_star(edges))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` and return the ``end`` of its chain and the number of ``hops``.

    Both are null if the chain leads into a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    Any longer chain has a suffix that the next iteration resolves, so once an iteration resolves nothing, all remaining
    nodes lead into cycles.
    """
    paths = edges.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    is_resolved = F.col("ended")
    unresolved_count = None
    with temporary_stages(edges.sparkSession) as stage_iteration:
        while True:
            next_paths = paths.toDF(
                "target", "onward_target", "onward_hops", "onward_ended"
            )
            paths = stage_iteration(
                paths.join(next_paths, "target", "left").select(
                    "node",
                    F.coalesce("onward_target", "target").alias("target"),
                    (F.col("hops") + F.zeroifnull("onward_hops")).alias("hops"),
                    F.coalesce("onward_ended", F.lit(True)).alias("ended"),
                )
            )
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter(~is_resolved).count(),
            )
            if unresolved_count in (0, previous_count):
                result = paths.select(
                    "node",
                    F.when(is_resolved, F.col("target")),
                    F.when(is_resolved, F.col("hops")),
                )
                return stage(result.toDF("node", "end", "hops"))
