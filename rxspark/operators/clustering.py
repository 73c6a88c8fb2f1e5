"""K-means that is deterministic for a given seed and never produces empty clusters.

MLlib's initialization depends on how the input is partitioned, and a single initialization often
converges to a poor local optimum. This implementation tries several on a small hash-based sample,
then refines the best one over all points in Spark.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    struct,
)

from rxspark.operators.vectors import sample_distinct_vectors, squared_distance_to

SAMPLE_PER_CLUSTER = 100
NUM_STARTS = 20
ITERATIONS_PER_START = 15


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the `centres` used for assignment and the `means` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's zero-based `cluster` and its `distance` to that cluster's mean."""
        clustered = points.withColumn("cluster", _nearest_centre_index(self.centres))
        return clustered.withColumn(
            "distance", sqrt(get(_squared_distances_to_centres(self.means), "cluster"))
        )


def k_means(
    points: DataFrame, k: int, seed: int, tolerance: float = 0.001
) -> Clustering:
    """Fit `k` clusters, or one per distinct point if there are fewer than `k`.

    Iterates until the fraction of points closer to another cluster's mean than to their own is at
    most `tolerance`. Each iteration runs one aggregation, so `points` should be checkpointed.
    """
    sample = sample_distinct_vectors(points, k * SAMPLE_PER_CLUSTER, seed)
    if len(sample) <= k:
        return Clustering(sample, sample)
    prev_centres = None
    centres = _best_start(sample, k, np.random.default_rng(seed))
    while True:
        cluster = _nearest_centre_index(centres)
        is_reassigned = (
            lit(True)
            if prev_centres is None
            else cluster != _nearest_centre_index(prev_centres)
        )
        mean = expr(
            f"array({', '.join(f'avg(vector[{dim}])' for dim in range(sample.shape[1]))})"
        )
        aggregates = (
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            mean.alias("mean"),
        )
        cluster_stats = sorted(
            points.groupBy(cluster.alias("cluster")).agg(*aggregates).collect()
        )
        means = np.array([row.mean for row in cluster_stats])
        if len(cluster_stats) < k:
            prev_centres = None
            centres = _reseed_empty_clusters(points, means, k)
        elif sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return Clustering(prev_centres, centres)
        else:
            prev_centres, centres = centres, means


def _squared_distances_to_centres(centres: np.ndarray) -> Column:
    return array(*map(squared_distance_to, centres)).cast("array<double>")


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = _squared_distances_to_centres(centres)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _reseed_empty_clusters(
    points: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while len(centres) < k:
        farthest = (
            points.agg(
                F.max(
                    struct(array_min(_squared_distances_to_centres(centres)), "vector")
                )
            )
            .first()[0]
            .vector
        )
        centres = np.vstack([centres, farthest])
    return centres


def _best_start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run k-means++ on the sample several times and return the centres with the lowest inertia."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(sample[:, None] - centres).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres = rng.choice(sample, 1)
        while len(centres) < k:
            min_sq_distances = squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(sample, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(ITERATIONS_PER_START):
            labels = squared_distances(centres).argmin(axis=1)
            for cluster in np.unique(labels):
                centres[cluster] = sample[labels == cluster].mean(axis=0)
        return centres

    return min(
        (fit_once() for _ in range(NUM_STARTS)),
        key=lambda centres: squared_distances(centres).min(axis=1).sum(),
    )
