"""K-means clustering of cities by temperature mean and standard deviation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import is_plausible
from thermoledger.storage import materialize

_FEATURE_COLUMNS = ("mean_celsius", "stddev_celsius")
_MAX_ITERATIONS = 300


def cluster_cities_by_climate(
    readings: DataFrame, num_clusters: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return each city's mean, standard deviation and ``cluster``, numbered from coldest to warmest.

    Runs k-means initialised from equal-frequency bins of mean temperature, so the result is reproducible
    and never worse than those bins. It converges when the fraction of cities closer to another cluster's
    centroid is at most ``tolerance``. Each iteration is one aggregation that yields a row per cluster.
    """
    points = _ordered_points(readings)
    label = _distributed_ntile(points, num_clusters)
    cluster_stats = _summarise_clusters(points, label, label)
    for iteration in range(_MAX_ITERATIONS):
        seeds = _seed_missing_centroids(cluster_stats, num_clusters)
        new_label = _nearest_centroid(
            [tuple(row.centre) for row in cluster_stats] + seeds
        )
        new_stats = _summarise_clusters(points, new_label, label)
        num_reassigned, num_cities = (
            sum(row[column] for row in new_stats) for column in ("moved", "cities")
        )
        # The initial bins may split identical points, so never return them as the final clusters.
        if iteration and not seeds and num_reassigned <= tolerance * num_cities:
            sorted_labels = F.array(*(F.lit(row.label) for row in cluster_stats)).cast(
                "array<int>"
            )
            cluster = F.array_position(sorted_labels, label) - 1
            return points.select(
                "city", *_FEATURE_COLUMNS, cluster.cast("int").alias("cluster")
            )
        label, cluster_stats = new_label, new_stats
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _ordered_points(readings: DataFrame) -> DataFrame:
    """Return one point per city. ``position`` increases with the mean and is consecutive within a partition (``block``)."""
    points = (
        readings.filter(F.col("city").isNotNull() & is_plausible("celsius"))
        .groupBy("city")
        .agg(
            F.avg("celsius").alias("mean_celsius"),
            F.stddev_pop("celsius").alias("stddev_celsius"),
        )
    )
    # A recomputed mean may differ in its last digit and land in another range partition of the sort.
    # Materialize the points first so that a task retry cannot drop or duplicate a city.
    sorted_points = materialize(points, "climate-points").orderBy(
        "mean_celsius", "city"
    )
    position_columns = {
        "block": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_points.withColumns(position_columns), "ordered-points")


def _distributed_ntile(points: DataFrame, num_bins: int) -> Column:
    """Compute a zero-based ``ntile`` from the sorted partitions' sizes, avoiding a single-partition window."""
    partition_stats = (
        points.groupBy("block").agg(F.min("position"), F.count("*")).collect()
    )
    total = sum(size for _, _, size in partition_stats)
    boundary_ranks = [math.ceil(i * total / num_bins) for i in range(1, num_bins)]
    label, rank_offset = F.lit(0), 0
    for _, first_position, size in sorted(partition_stats):
        for rank in boundary_ranks:
            if rank_offset <= rank < rank_offset + size:
                label += (
                    F.col("position") >= first_position + rank - rank_offset
                ).cast("int")
        rank_offset += size
    return label


def _summarise_clusters(
    points: DataFrame, label: Column, previous_label: Column
) -> list[Row]:
    """Return one row of statistics per non-empty cluster, sorted from coldest to warmest."""
    cluster_stats = points.groupBy(label.alias("label")).agg(
        F.struct(*(F.avg(feature) for feature in _FEATURE_COLUMNS)).alias("centre"),
        F.min(F.struct(*_FEATURE_COLUMNS)).alias("lowest"),
        F.max(F.struct(*_FEATURE_COLUMNS)).alias("highest"),
        F.count("*").alias("cities"),
        F.count_if(label != previous_label).alias("moved"),
    )
    return sorted(cluster_stats.collect(), key=lambda row: (row.centre, row.label))


def _seed_missing_centroids(
    cluster_stats: list[Row], num_clusters: int
) -> list[tuple[float, float]]:
    """Seed empty clusters with an extreme point from each of the largest clusters that have multiple distinct points."""
    splittable = sorted(
        (row for row in cluster_stats if row.lowest != row.highest),
        key=lambda row: -row.cities,
    )
    return [
        tuple(
            max(row.lowest, row.highest, key=lambda point: math.dist(point, row.centre))
        )
        for row in splittable[: num_clusters - len(cluster_stats)]
    ]


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return the index of the centroid closest to each point."""
    if not centroids:
        return F.lit(0)
    distances = ", ".join(
        f"hypot(mean_celsius - {x!r}D, stddev_celsius - {y!r}D)" for x, y in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
