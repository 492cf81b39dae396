"""Behavioural user clustering with k-means, as a learned counterpart to the intent tiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    explode,
    from_json,
    lit,
    log,
    log1p,
    pmod,
    rint,
    sequence,
    struct,
    transform,
    xxhash64,
)

from winback.operators.behaviour import COUNT_COLUMNS
from winback.plans.execution import materialize

NUM_RESTARTS = 8
MAX_ITERATIONS = 100

# Coordinates are summed as fixed-point integers in this unit, so centroids do not depend on summation order.
_UNIT = 1e-6


def cluster_users_by_behaviour(
    users: DataFrame, num_clusters: int = 4, seed: int = 0, tolerance: float = 1e-4
) -> DataFrame:
    """Assign each user a ``cluster_no`` using k-means on ln(1 + count) of the four funnel stages.

    Users with identical counts are first aggregated into weighted points. Several k-means++ trials share each pass over
    the points, until no trial's cost (sum of squared distances) improves by more than the relative ``tolerance``. The
    lowest-cost trial is used, which prevents a single outlier such as the guest account from getting its own cluster.
    Clusters are numbered from least to most active. Fewer than ``num_clusters`` are returned only if there are fewer
    distinct points.
    """
    counts = materialize(users.select("user_id", *COUNT_COLUMNS), "users")
    points = materialize(counts.groupBy(*COUNT_COLUMNS).count(), "points")
    points = points.withColumn(
        "trial", explode(sequence(lit(0), lit(NUM_RESTARTS - 1)))
    )
    centroids = _init_centroids(points, num_clusters, seed)
    if not centroids.size:
        return counts.withColumn("cluster_no", lit(0))
    costs = np.full(NUM_RESTARTS, np.inf)
    for _ in range(MAX_ITERATIONS):
        previous_costs, (centroids, costs) = costs, _update_centroids(points, centroids)
        if np.all(costs >= (1 - tolerance) * previous_costs):
            break
    best = centroids[costs.argmin()]
    return counts.withColumn(
        "cluster_no",
        _nearest_centroid(
            _squared_distances(best[None, np.argsort(best.sum(axis=1))], lit(0))
        ),
    )


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Initialise each trial's centroids with k-means++.

    Points are sampled with probability proportional to user count times squared distance, by taking the minimum of
    hash-based exponential sampling keys.
    """
    centroids = np.empty((NUM_RESTARTS, 0, len(COUNT_COLUMNS)))
    for cluster_no in range(num_clusters):
        weight = col("count") * (
            array_min(_squared_distances(centroids, col("trial"))) if cluster_no else 1
        )
        uniform = (
            pmod(
                xxhash64(lit(seed), lit(cluster_no), "trial", *COUNT_COLUMNS),
                lit(2**32),
            )
            + 1
        ) / 2**32
        candidates = points.withColumn("odds", weight).filter(col("odds") > _UNIT**2)
        samples = (
            candidates.groupBy("trial")
            .agg(F.min(struct(-log(uniform) / col("odds"), *COUNT_COLUMNS)))
            .collect()
        )
        if not samples:
            break
        centroids = np.hstack(
            [centroids, np.log1p([[sample[1:]] for _, sample in sorted(samples)])]
        )
    return centroids


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration, returning each trial's updated centroids and its cost before the update."""

    def weighted_sum(value: Column) -> Column:
        return F.sum(rint(value / _UNIT).cast("bigint") * col("count"))

    with_distances = points.withColumn(
        "distances", _squared_distances(centroids, col("trial"))
    )
    sums = with_distances.groupBy("trial", _nearest_centroid(col("distances"))).agg(
        F.sum("count"),
        weighted_sum(array_min("distances")),
        *(weighted_sum(log1p(name)) for name in COUNT_COLUMNS),
    )
    means = centroids.copy()
    costs = np.zeros(NUM_RESTARTS, np.int64)
    for trial, cluster_no, cluster_size, cost, *coordinate_sums in sums.collect():
        means[trial, cluster_no] = np.array(coordinate_sums) * _UNIT / cluster_size
        costs[trial] += cost
    return means, costs


def _squared_distances(centroids: np.ndarray, trial: Column) -> Column:
    """Return the squared distances to a trial's centroids.

    The centroids are passed as a single literal so that Spark compiles the expression only once.
    """
    centroids_by_trial = from_json(
        lit(str(centroids.tolist())), "array<array<array<double>>>"
    )
    return transform(
        centroids_by_trial[trial],
        lambda centroid: sum(
            (log1p(name) - centroid[axis]) ** 2
            for axis, name in enumerate(COUNT_COLUMNS)
        ),
    )


def _nearest_centroid(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")
