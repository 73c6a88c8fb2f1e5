"""Non-negative least squares (NNLS), which MLlib's linear regression does not support."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def fit_non_negative(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> np.ndarray:
    """Return the non-negative weights that predict `target_col` from `feature_cols` with minimum squared error.

    The fit depends only on the Gram matrix of the feature and target columns. Spark computes it in one
    pass, leaving the driver a problem whose size depends only on the number of features.
    """
    num_cols = len(feature_cols) + 1

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            values = batch.to_numpy()
            partial_gram += values.T @ values
        yield pd.DataFrame(
            {"cell": range(partial_gram.size), "product": partial_gram.ravel()}
        )

    numeric_df = df.selectExpr(
        *(
            f"coalesce(double({name}), 0) AS {name}"
            for name in (*feature_cols, target_col)
        )
    )
    gram = np.zeros((num_cols, num_cols))
    partial_sums_df = numeric_df.mapInPandas(
        compute_partial_gram, "cell int, product double"
    )
    for flat_index, total in partial_sums_df.groupBy("cell").sum("product").collect():
        gram.flat[flat_index] = total
    return _solve_nnls(gram[:-1, :-1], gram[:-1, -1])


def _solve_nnls(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve NNLS from the normal equations using the active-set method of Lawson and Hanson (1974)."""
    # Normalise the features so that a single tolerance applies to all of them.
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    gram = gram / np.outer(scale, scale)
    moments = moments / scale
    tolerance = 1e-13 * np.abs(moments).max()
    weights = np.zeros(len(moments))
    for _ in range(30 * len(moments)):
        passive_set = weights > 0
        neg_gradient = np.where(passive_set, 0, moments - gram @ weights)
        if neg_gradient.max() <= tolerance:
            break
        passive_set[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(weights)
            candidate[passive_set] = np.linalg.lstsq(
                gram[np.ix_(passive_set, passive_set)], moments[passive_set]
            )[0]
            negative_indices = np.flatnonzero(candidate < 0)
            if not negative_indices.size:
                break
            # Step towards the candidate until the first weight reaches 0, then move that weight to the active set.
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - candidate[negative_indices]
            )
            weights += step_sizes.min() * (candidate - weights)
            passive_set[negative_indices[step_sizes.argmin()]] = False
        weights = candidate
    return weights / scale
