"""Shared helpers for operators on points, which are rows with a `vector` column of doubles."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64


def sample_distinct_vectors(
    points_df: DataFrame, sample_size: int, seed: int
) -> np.ndarray:
    """Return up to `sample_size` distinct vectors, sampled by hash so the result is independent of input order."""
    sample_df = (
        points_df.select("vector")
        .distinct()
        .orderBy(xxhash64(lit(seed), "vector"))
        .limit(sample_size)
    )
    return np.array([row.vector for row in sample_df.collect()])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of `left` and `right`, using one matrix product."""
    # Centre the data to avoid catastrophic cancellation for nearby points.
    centroid = right.mean(axis=0)
    left, right = left - centroid, right - centroid
    result = left @ (-2 * right.T)
    result += np.square(left).sum(axis=1)[:, None]
    result += np.square(right).sum(axis=1)
    return np.maximum(result, 0, out=result)


def squared_distance_to(target: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from the `vector` column to `target`."""
    return expr(
        " + ".join(
            f"pow(vector[{i}] - ({float(value)!r}D), 2)"
            for i, value in enumerate(target)
        )
    )
