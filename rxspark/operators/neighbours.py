"""Approximate k-nearest-neighbour search for all points, with measured recall.

Points are sorted by a random-hyperplane hash, which tends to place nearby points together. Each
ordering is split into equal-sized blocks that are searched independently. Unlike LSH buckets,
blocks are not skewed by dense regions or duplicate points, so the work per ordering is linear.
Orderings are added until the target recall is reached on a sample of probe points, whose exact
neighbours are computed in a single scan.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from rxspark.operators.ranking import with_position
from rxspark.operators.vectors import squared_distances
from rxspark.runtime import checkpoint

NUM_PROBES = 256
NUM_HYPERPLANES = 54

# Abort the search after this many consecutive passes without an improvement in recall.
MAX_FRUITLESS_PASSES = 8


class RecallError(RuntimeError):
    """Raised when the neighbour search cannot reach the target recall."""


def nearest_neighbours(
    points: DataFrame,
    k: int,
    seed: int = 0,
    recall: float = 0.96,
    block_size: int = 256,
) -> DataFrame:
    """Find each point's `k` nearest neighbours, or all other points if there are fewer than `k`.

    `points` has a string `id` and a `vector`. Returns `id`, a one-based `position`, `peer` and the
    exact Euclidean `distance`. Each block holds between `block_size` and twice that many points, or
    all points if there are fewer. The search runs until the measured recall reaches `recall`, and
    raises `RecallError` if it plateaus first.
    """
    if block_size <= k:
        raise ValueError("a block must hold more than k points")
    points = checkpoint(points.select("id", "vector"))
    n_blocks = max(1, points.count() // block_size)
    probes = points.orderBy(xxhash64(lit(seed), "id")).limit(NUM_PROBES).collect()
    if not probes:
        return _merge_top_k(points.selectExpr("id", "id AS peer", "0D AS distance"), k)
    kth_distances = _exact_kth_distances(points, probes, k)
    rng = np.random.default_rng(seed)
    sample = np.array([probe.vector for probe in probes])
    # The number of orderings needed is roughly logarithmic in the number of blocks.
    orderings_per_pass = math.ceil(math.log2(n_blocks)) + 1
    neighbours = None
    n_orderings = 5 * orderings_per_pass // 2
    recalls = []
    while (
        len(recalls) <= MAX_FRUITLESS_PASSES
        or recalls[-1] > recalls[-1 - MAX_FRUITLESS_PASSES]
    ):
        candidates = _search_blocks(
            _assign_blocks(points, sample, n_orderings, n_blocks, rng), k
        )
        neighbours = checkpoint(
            _merge_top_k(
                (
                    candidates
                    if neighbours is None
                    else neighbours.drop("position").union(candidates)
                ),
                k,
            )
        )
        recalls.append(_measure_recall(neighbours, kth_distances))
        if recalls[-1] >= recall:
            return neighbours
        n_orderings = orderings_per_pass
    raise RecallError(
        f"recall stays at {recalls[-1]:.2f}, short of {recall}; try larger blocks"
    )


def _assign_blocks(
    points: DataFrame,
    sample: np.ndarray,
    n_orderings: int,
    n_blocks: int,
    rng: np.random.Generator,
) -> DataFrame:
    """Replicate each point across `n_orderings` new random orderings and assign its `block` in each."""
    hyperplanes = [_draw_hyperplanes(sample, rng) for _ in range(n_orderings)]
    bit_weights = 1 << np.arange(NUM_HYPERPLANES, dtype=np.int64)[::-1]

    def add_sort_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch.vector)
            for ordering, (normals, offsets) in enumerate(hyperplanes):
                projections = vectors @ normals
                yield batch.assign(
                    ordering=ordering,
                    sides=(projections > offsets) @ bit_weights,
                    height=projections[:, 0],
                )

    keyed = points.mapInPandas(
        add_sort_keys,
        "id string, vector array<double>, ordering int, sides bigint, height double",
    )
    ranked = with_position(keyed, ["ordering"], ["sides", "height", "id"])
    block_expr = (
        f"CAST(position - 1 AS decimal(19)) * {n_blocks} div group_size AS block"
    )
    return ranked.selectExpr("id", "vector", "ordering", block_expr)


def _draw_hyperplanes(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw hyperplanes in orthogonal sets: the first set through the sample mean, the rest through sample points."""
    dimensions = sample.shape[1]
    rotations = np.linalg.qr(
        rng.normal(
            size=(math.ceil(NUM_HYPERPLANES / dimensions), dimensions, dimensions)
        )
    ).Q
    normals = np.hstack(rotations)[:, :NUM_HYPERPLANES]
    projections = sample @ normals
    offsets = projections[
        rng.integers(len(sample), size=NUM_HYPERPLANES), np.arange(NUM_HYPERPLANES)
    ]
    offsets[:dimensions] = projections[:, :dimensions].mean(axis=0)
    return normals, offsets


def _search_blocks(blocked_points: DataFrame, k: int) -> DataFrame:
    """Return each point's `k` nearest neighbours within each of its blocks."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids = block.id.to_numpy()
        vectors = np.stack(block.vector)
        n_neighbours = min(k, len(block) - 1)
        sq_distances = squared_distances(vectors, vectors)
        np.fill_diagonal(sq_distances, np.inf)
        peer_indices = np.argpartition(sq_distances, n_neighbours, axis=1)[
            :, :n_neighbours
        ]
        distances = np.linalg.norm(vectors[peer_indices] - vectors[:, None], axis=2)
        return pd.DataFrame(
            {
                "id": ids.repeat(n_neighbours),
                "peer": ids[peer_indices].ravel(),
                "distance": distances.ravel(),
            }
        )

    return blocked_points.groupBy("ordering", "block").applyInPandas(
        search_block, "id string, peer string, distance double"
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate each point's candidates (`k` per ordering) and keep the `k` nearest."""
    top_k = F.slice(sort_array(collect_set(struct("distance", "peer"))), 1, k)
    merged = (
        candidates.repartition("id")
        .groupBy("id")
        .agg(posexplode(top_k).alias("offset", "found"))
    )
    return merged.selectExpr(
        "id", "offset + 1 AS position", "found.peer", "found.distance"
    )


def _exact_kth_distances(
    points: DataFrame, probes: list[Row], k: int
) -> dict[str, float]:
    """Return the distance from each probe to its exact `k`-th nearest neighbour."""
    probe_vectors = np.array([probe.vector for probe in probes])

    def find_nearest_in_partition(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        # Keep k + 1 distances because each probe also matches itself.
        top_sq_distances = np.full((len(probe_vectors), k + 1), np.inf)
        for batch in batches:
            combined = np.hstack(
                [
                    top_sq_distances,
                    squared_distances(probe_vectors, np.stack(batch.vector)),
                ]
            )
            top_sq_distances = np.partition(combined, k, axis=1)[:, : k + 1]
        yield pd.DataFrame(
            {
                "probe": np.arange(len(probe_vectors)).repeat(k + 1),
                "distance": np.sqrt(top_sq_distances).ravel(),
            }
        )

    nearest = points.mapInPandas(
        find_nearest_in_partition, "probe int, distance double"
    )
    ranked = nearest.withColumn(
        "rank", row_number().over(Window.partitionBy("probe").orderBy("distance"))
    )
    return {
        probes[row.probe].id: row.distance
        for row in ranked.where(col("rank") == k + 1).collect()
    }


def _measure_recall(neighbours: DataFrame, kth_distances: dict[str, float]) -> float:
    """Return the fraction of the probes' neighbours that lie within their exact k-th neighbour distance."""
    probe_neighbours = neighbours.where(col("id").isin(list(kth_distances))).collect()
    return float(
        np.mean(
            [
                row.distance <= kth_distances[row.id] * (1 + 1e-9)
                for row in probe_neighbours
            ]
            or [True]
        )
    )
