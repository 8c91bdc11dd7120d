"""Cluster networks with similar rates into peer groups, using k-means with deterministic initialization.

Random initialization would make the clusters depend on how the data is partitioned. Instead, networks are sorted by
mean rate and split into equal-sized buckets, and each iteration can only improve on that initial assignment.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorefold.operators.order_statistics import (
    partition_by_range,
    with_global_row_number,
)
from scorefold.operators.panel import with_rate
from scorefold.operators.relational import create_small_df
from scorefold.sources.folders import stage

_Centroids = list[list[float]]

# Centroids are rounded to this many decimals, since further digits depend on floating-point summation order.
_DECIMALS = 12
_SAME_PROFILE_TOLERANCE = 1e-20


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distance(centroid: Column) -> Column:
    return _array_sum(F.zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2)))


def _nearest_centroid(centroids: _Centroids) -> Column:
    """Return the nearest centroid's squared ``distance`` and its index as ``cluster``. The lowest index breaks ties."""
    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
            lambda centroid, index: F.struct(
                _squared_distance(centroid).alias("distance"), index.alias("cluster")
            ),
        )
    )


def _centroid_agg(num_features: int) -> Column:
    return F.array(
        *(
            F.round(F.avg(F.get("profile", index)), _DECIMALS)
            for index in range(num_features)
        )
    ).alias("centre")


def build_rate_profiles(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot a single-period panel into one array of rates per network, dropping networks with any missing rate."""
    rate = F.col("p_ind_ach")
    indicator = F.col("ind_cd")
    profile = F.array(
        *(F.max(F.when(indicator == code, rate)) for code in indicators)
    ).cast("array<double>")
    profiles_df = (
        with_rate(panel)
        .groupBy("pcn_cd")
        .agg(profile.alias("profile"), F.count(rate).alias("rates"))
    )
    return profiles_df.filter(F.col("rates") == len(indicators)).drop("rates")


def _init_centroids(
    profiles_df: DataFrame, centroid_agg: Column, num_clusters: int
) -> _Centroids:
    bucket_size, remainder = divmod(profiles_df.count(), num_clusters)
    bucket_ends = [
        bucket_size * bucket + min(bucket, remainder)
        for bucket in range(1, num_clusters + 1)
    ]
    order_by = ["mean_rate", "pcn_cd"]
    with_mean_df = profiles_df.withColumn(
        "mean_rate", _array_sum("profile") / F.size("profile")
    )
    ranked_df = with_global_row_number(
        partition_by_range(with_mean_df, *order_by), order_by
    )
    bucket = F.size(
        F.filter(F.lit(bucket_ends), lambda end: end < F.col("position"))
    ).alias("run")
    return [
        row.centre
        for row in sorted(ranked_df.groupBy(bucket).agg(centroid_agg).collect())
    ]


def _collect_cluster_stats(
    profiles_df: DataFrame,
    assignment: Column,
    previous_assignment: Column,
    centroid_agg: Column,
) -> list[Row]:
    """Collect one row of statistics per non-empty cluster, including the number of networks that ``moved`` into it."""
    assigned_df = profiles_df.withColumn("nearest", assignment).select("*", "nearest.*")
    stats_df = assigned_df.groupBy("cluster").agg(
        centroid_agg,
        F.count("*").alias("networks"),
        F.count_if(F.col("cluster") != previous_assignment["cluster"]).alias("moved"),
        F.min("pcn_cd").alias("first_cd"),
        F.max(F.struct("distance", "profile")).alias("farthest"),
    )
    return sorted(stats_df.collect())


def peer_groups(
    panel: DataFrame,
    indicators: Sequence[str],
    num_clusters: int = 4,
    tolerance: float = 0.01,
) -> DataFrame:
    """Cluster a single-period panel's networks into ``num_clusters`` groups, or fewer if there are fewer distinct profiles.

    Iteration stops when the fraction of networks that would be reassigned is at most ``tolerance``. An empty cluster
    is reinitialized at the network farthest from its centroid.
    """
    profiles_df = stage(build_rate_profiles(panel, indicators))
    centroid_agg = _centroid_agg(len(indicators))
    assignment = _nearest_centroid(
        _init_centroids(profiles_df, centroid_agg, num_clusters)
    )
    clusters = _collect_cluster_stats(profiles_df, assignment, assignment, centroid_agg)

    while clusters:
        centroids = [cluster.centre for cluster in clusters]
        outlier = max(cluster.farthest for cluster in clusters)
        if len(centroids) < num_clusters and outlier.distance > _SAME_PROFILE_TOLERANCE:
            centroids.append(outlier.profile)
        new_assignment = _nearest_centroid(centroids)
        new_clusters = _collect_cluster_stats(
            profiles_df, new_assignment, assignment, centroid_agg
        )
        reassigned_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.networks for cluster in new_clusters
        )
        if len(centroids) == len(clusters) and reassigned_fraction <= tolerance:
            break
        assignment, clusters = new_assignment, new_clusters

    numbered_clusters = enumerate(
        sorted(clusters, key=lambda cluster: cluster.first_cd), start=1
    )
    rows = [
        (cluster.cluster, group_id, cluster.centre)
        for group_id, cluster in numbered_clusters
    ]
    groups_df = create_small_df(
        panel.sparkSession, rows, "cluster int, peer_group int, centre array<double>"
    )
    assigned_df = profiles_df.withColumn("cluster", assignment["cluster"]).join(
        F.broadcast(groups_df), "cluster", "left"
    )
    return assigned_df.select(
        "pcn_cd",
        "peer_group",
        F.sqrt(_squared_distance(F.col("centre"))).alias("centre_distance"),
    )
