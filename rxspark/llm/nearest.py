"""Exact nearest-neighbour search by inner product, using a block matrix join with an int8 prefilter.

Queries and candidates are partitioned into blocks, and each pair of query and candidate blocks is processed
in one task. The task quantises both to int8 and multiplies them tile by tile. The quantisation error bounds
how far each product can be from its true value, so a pair is pruned only if it cannot be in the top k.
The remaining pairs are rescored in double precision and merged with heaps, so the result is exact.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxspark.llm.batches import get_arrow_schema, map_groups
from rxspark.runtime import checkpoint

_TOP_K_SCHEMA = "query_id long, scores array<double>, vec_ids array<long>"
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the `k` candidates with the largest inner product for each query, or all if there are fewer.

    Both inputs need `vec_id` and `embedding` columns. With `skip_own`, a query never matches its own id.
    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`; ties are broken by the smaller `vec_id`.

    A row is ignored if its id is null, or its vector is null, empty or all zeros, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the greatest vector. If either input is empty, so is the result. A block holds about
    `block_values` components, which bounds task memory and never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint(_clean_vectors(queries))
    candidates = checkpoint(_clean_vectors(candidates))
    # Each query also holds a heap, and a heap entry uses about as much memory as 16 vector components.
    n_query_blocks = _count_blocks(queries, F.size("vector") + 16 * k, block_values)
    min_candidate_blocks = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        _count_blocks(candidates, F.size("vector"), block_values), min_candidate_blocks
    )

    schema = get_arrow_schema(_TOP_K_SCHEMA)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not candidate_block.num_rows:
            return schema.empty_table()
        query_block = _QuantisedBlock(query_block)
        hits_by_query = [
            sorted(heap, reverse=True)
            for heap in _search(
                query_block, _QuantisedBlock(candidate_block), k, skip_own
            )
        ]
        scores = [[score for score, _ in hits] for hits in hits_by_query]
        ids = [[~inverted_id for _, inverted_id in hits] for hits in hits_by_query]
        return pa.table([query_block.ids, scores, ids], schema=schema)

    def merge_top_k(query_id: int, rows: Iterator[tuple]) -> list[tuple]:
        top_k = []
        for scores, ids in rows:
            top_k = list(
                islice(
                    heapq.merge(
                        top_k, zip(scores, ids), key=lambda hit: (-hit[0], hit[1])
                    ),
                    k,
                )
            )
        return [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]

    blocked_queries = _partition_and_replicate(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    blocked_candidates = _partition_and_replicate(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    group_keys = ["query_block", "candidate_block", "length"]
    partial_top_k = (
        blocked_queries.groupBy(*group_keys)
        .cogroup(blocked_candidates.groupBy(*group_keys))
        .applyInArrow(search_block_pair, _TOP_K_SCHEMA)
    )
    return map_groups(
        partial_top_k,
        [],
        "query_id long, rank int, vec_id long, score double",
        merge_top_k,
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max("embedding").alias("vector")
    )


def _count_blocks(vectors: DataFrame, values_per_row: Column, block_values: int) -> int:
    return (vectors.select(F.sum(values_per_row)).first()[0] or 0) // block_values + 1


def _partition_and_replicate(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash-partition the vectors into blocks, and replicate each vector for every block on the other side of the join."""
    block = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    other_block = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return vectors.select(
        "id",
        "vector",
        F.size("vector").alias("length"),
        block.alias(block_col),
        other_block.alias(other_block_col),
    )


class _QuantisedBlock:
    """A block of vectors sorted by id. Each vector equals `scale * (codes + error)`, with int8 codes."""

    def __init__(self, block: pa.Table) -> None:
        block = block.sort_by("id")
        self.ids = block["id"].to_numpy()
        values = block["vector"].combine_chunks().flatten().to_numpy()
        self.vectors = values.astype(np.float64).reshape(len(self.ids), -1)
        max_abs = np.abs(self.vectors).max(axis=1, keepdims=True)
        scaled = self.vectors / max_abs * 127
        self.scale = max_abs[:, 0] / 127
        self.codes = np.rint(scaled).astype(np.int8)
        self.norm = np.linalg.norm(scaled, axis=1)
        # The epsilon term accounts for floating-point rounding error.
        self.error = np.linalg.norm(scaled - self.codes, axis=1) + 1e-9 * self.norm


def _search(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int, skip_own: bool
) -> list[list[tuple[float, int]]]:
    """Return a min-heap of the top `k` `(score, ~id)` entries for each query."""
    heaps = [[] for _ in queries.ids]
    thresholds = np.full(len(queries.ids), -np.inf)
    for columns in _tile_slices(len(candidates.ids), _TILE_CANDIDATES):
        for rows in _tile_slices(len(queries.ids), _TILE_QUERIES):
            lower, upper = _inner_product_bounds(queries, rows, candidates, columns)
            is_self_match = (
                queries.ids[rows, None] == candidates.ids[columns]
            ) & skip_own
            lower[is_self_match] = -np.inf
            if lower.shape[1] >= k:
                thresholds[rows] = np.fmax(
                    thresholds[rows], np.partition(lower, -k, axis=1)[:, -k]
                )
            should_rescore = ~(upper < thresholds[rows, None]) & ~is_self_match
            for query_index, mask in enumerate(should_rescore, start=rows.start):
                candidate_indices = np.flatnonzero(mask) + columns.start
                # Sum left to right so that identical vectors get exactly the same score in every tile.
                scores = np.cumsum(
                    candidates.vectors[candidate_indices]
                    * queries.vectors[query_index],
                    axis=1,
                )[:, -1]
                top_indices = np.argsort(-scores, kind="stable")[:k]
                heap = heaps[query_index]
                for hit in zip(
                    scores[top_indices].tolist(),
                    (~candidates.ids[candidate_indices[top_indices]]).tolist(),
                ):
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, hit)
                if len(heap) == k:
                    thresholds[query_index] = heap[0][0]
    return heaps


def _tile_slices(size: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, size, step)]


def _inner_product_bounds(
    queries: _QuantisedBlock, rows: slice, candidates: _QuantisedBlock, columns: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on a tile's inner products, from its int8 products and the Cauchy-Schwarz inequality."""
    # BLAS has no integer matrix multiplication, so use a float type that represents these sums exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = (
        queries.codes[rows].astype(exact_dtype)
        @ candidates.codes[columns].astype(exact_dtype).T
    )
    query_terms = np.stack(
        [queries.error[rows], queries.norm[rows] + queries.error[rows]], axis=1
    )
    error_bound = query_terms @ np.stack(
        [candidates.norm[columns], candidates.error[columns]]
    )
    scale = np.outer(queries.scale[rows], candidates.scale[columns])
    return (products - error_bound) * scale, (products + error_bound) * scale
