import math

import numpy as np
import pyarrow as pa
import pytest

from rxspark.llm import nearest
from rxspark.llm.nearest import nearest_by_inner_product
from rxspark.sources.literals import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def embeddings(spark, records):
    return create_literal_df(spark, records, "vec_id long, embedding array<float>")


def make_edge_case_vectors(count):
    """Generate vectors with a 1000x range of norms, outlier components and near ties. A third of them are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 24)) * 10 ** rng.uniform(-2, 1, size=(count, 1))
    vectors[::7, 0] *= 300
    vectors[1::5] = vectors[1] + rng.normal(size=vectors[1::5].shape) * 1e-5
    vectors[::3] = vectors[3]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("block_values", [1 << 21, 2000])
def test_nearest_neighbours_match_brute_force(spark, like_a_cluster, block_values):
    vectors = make_edge_case_vectors(900)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = nearest_by_inner_product(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        20,
        block_values=block_values,
    )
    expected = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:20]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    assert rows(result_df) == expected


def quantise_vectors(vectors):
    return nearest._QuantisedBlock(
        pa.table({"id": range(len(vectors)), "vector": vectors.tolist()})
    )


def test_bounds_contain_exact_inner_products_and_are_tight():
    vectors = make_edge_case_vectors(300)
    lower, upper = nearest._inner_product_bounds(
        quantise_vectors(vectors), slice(None), quantise_vectors(vectors), slice(None)
    )
    products = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= products).all() and (products <= upper).all()
    assert ((upper - lower) / np.outer(norms, norms)).max() < 0.08


def test_top_k_heaps_accumulate_across_tiles():
    vectors = make_edge_case_vectors(10_000)
    heaps = nearest._search(
        quantise_vectors(vectors[:300]), quantise_vectors(vectors), 5, skip_own=False
    )
    for query_id, heap in enumerate(heaps):
        top_k = np.argsort(
            -np.cumsum(vectors * vectors[query_id], axis=1)[:, -1], kind="stable"
        )[:5]
        assert [~key for _, key in sorted(heap, reverse=True)] == top_k.tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    records = [
        (-1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 1.0]),
        (3, [0.5, 9.0]),
        (4, [1.0]),
    ]
    embeddings_df = embeddings(
        spark, [*records, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "id vector rank score query_id"
    )
    assert rows(nearest_by_inner_product(embeddings_df, embeddings_df)) == [
        (-1, 1, 3, 3.0),
        (-1, 2, 2, -2.0),
        (2, 1, -1, -2.0),
        (2, 2, 3, -5.0),
        (3, 1, -1, 3.0),
        (3, 2, 2, -5.0),
    ]
    empty_df = embeddings(spark, [])
    assert nearest_by_inner_product(embeddings_df, empty_df).collect() == []
    assert nearest_by_inner_product(empty_df, embeddings_df).collect() == []
