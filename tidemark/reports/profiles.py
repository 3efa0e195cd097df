"""Cluster entities by time-of-day activity so each cluster can have its own polling schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import TidemarkError
from tidemark.operators.changes import deduplicate_changes
from tidemark.sources.scratch import materialize

DAY_PARTS = ["night", "morning", "afternoon", "evening"]

Centroids = list[list[float]]

# Sum shares as decimals so that centroids do not depend on row order.
_DECIMAL_TYPE = "decimal(18,16)"


def activity_profiles(journal: DataFrame) -> DataFrame:
    """Return the share of each entity's changes in each six-hour part of the day."""
    with_day_part = journal.withColumn("day_part", F.expr("hour(commit_ts) DIV 6"))
    shares = (
        F.expr(f"count_if(day_part = {index}) / count(*) AS {name}")
        for index, name in enumerate(DAY_PARTS)
    )
    return (
        deduplicate_changes(with_day_part, "day_part").groupBy("entity_id").agg(*shares)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, max_passes: int = 1_000
) -> DataFrame:
    """Run k-means and add each profile's ``cluster_no`` and ``distance`` to its centroid.

    All profiles start in one cluster. Whenever there are too few clusters, initially or because one
    became empty, the one with the largest spread is split. Each pass is one aggregation over all
    profiles. Unlike MLlib's k-means, the result is independent of partitioning, so a schedule only
    changes when the data does. Raises ``TidemarkError`` if not converged after ``max_passes``.
    """
    profiles = materialize(profiles)
    centroids = [[0.0] * len(DAY_PARTS)]
    for _ in range(max_passes):
        previous_centroids = centroids
        centroids = _update_centroids(profiles, centroids, num_clusters) or centroids
        if centroids == previous_centroids:
            return profiles.withColumn("nearest", _nearest_centroid(centroids)).select(
                *profiles.columns, "nearest.cluster_no", "nearest.distance"
            )
    raise TidemarkError(f"The clusters have not settled after {max_passes} passes.")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of ``distance`` and ``cluster_no`` for a profile's nearest centroid."""
    squared_distance_sql = " + ".join(
        f"pow({name} - c[{index}], 2)" for index, name in enumerate(DAY_PARTS)
    )
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    return F.expr(
        f"""array_min(transform(array({centroids_sql}),
        (c, number) -> named_struct('distance', sqrt({squared_distance_sql}), 'cluster_no', number)))"""
    )


def _update_centroids(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Recompute centroids of non-empty clusters, splitting the most dispersed if too few remain."""

    def decimal_mean(value: Column) -> Column:
        return F.avg(value.cast(_DECIMAL_TYPE)).cast("double")

    shares = [F.col(name) for name in DAY_PARTS]
    spreads = (
        F.struct(
            F.count("*") * (decimal_mean(x * x) - decimal_mean(x) ** 2),
            F.max(x) - F.min(x),
        )
        for x in shares
    )
    summary = profiles.groupBy(_nearest_centroid(centroids).cluster_no).agg(
        F.array(*map(decimal_mean, shares)).alias("mean"),
        F.array(*spreads).alias("spreads"),
    )
    clusters = sorted(summary.collect())
    new_centroids = [cluster.mean for cluster in clusters]
    split_candidates = [
        (sum_of_squares, value_range, cluster_index, dimension)
        for cluster_index, cluster in enumerate(clusters)
        for dimension, (sum_of_squares, value_range) in enumerate(cluster.spreads)
        if value_range > 0
    ]
    if len(new_centroids) < num_clusters and split_candidates:
        _, value_range, cluster_index, dimension = max(split_candidates)
        new_centroids.append(list(new_centroids[cluster_index]))
        new_centroids[cluster_index][dimension] -= value_range / 100
        new_centroids[-1][dimension] += value_range / 100
    return new_centroids
