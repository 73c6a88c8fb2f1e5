import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from rxspark.llm import queries
from rxspark.llm.mixing import compute_capped_targets, mix_sources, explode_copies
from tests.llm.support import (
    documents,
    given_documents,
    split,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows


def group_by_source(records):
    groups = defaultdict(list)
    for row in records:
        groups[row.source].append(row)
    return groups


def rates_by_bisection(sizes, target, max_copies):
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes, np.log(max_copies)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


def test_redistributes_excess_by_weight_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([10, 100, 290], [5, 2, 1], 1.5, 2) == [20, 200, 380]
    assert compute_capped_targets([10, 200, 190], [5, 1, 1], 1, 2) == [20, 190, 190]
    assert compute_capped_targets([10, 0, 30], [1, 1, 0], 5, 2) == [20, 0, 0]


@pytest.mark.parametrize("volume, max_copies", [(1.5, 2), (0.01, 1), (3, 10)])
def test_sampling_rates_match_bisection_and_rounded_copies_approximate_targets(
    spark, like_a_cluster, volume, max_copies
):
    rng = random.Random(0)
    sizes = [
        7 if n % 3 == 0 else int(rng.lognormvariate(3, 1.5)) + 1 for n in range(1500)
    ] + [100_000]
    docs = documents(
        spark,
        [(n, "w " * size, None, rng.choice("aaabcd")) for n, size in enumerate(sizes)],
    )
    weights = {"a": 3, "b": 9, "c": 1, "d": 2}
    groups = group_by_source(mix_sources(docs, weights, volume, max_copies).collect())
    totals = [sum(row.size for row in groups[source]) for source in weights]
    targets = compute_capped_targets(totals, list(weights.values()), volume, max_copies)
    for source, total, target in zip(weights, totals, targets):
        size, rate, copies = (
            np.array([row[name] for row in groups[source]])
            for name in ("size", "rate", "copies")
        )
        assert {(row.source_size, row.target) for row in groups[source]} == {
            (total, target)
        }
        np.testing.assert_allclose(
            rate, rates_by_bisection(size, target, max_copies), atol=1e-3
        )
        assert (abs(copies - rate) < 1).all() and copies.max() <= max_copies
        # Copy counts are integers, so a source dominated by one document can miss its target by half that document's size.
        assert abs(copies @ size - target) <= (
            50_000 if 100_000 in size else max(20, 0.01 * target)
        )


def test_sampling_is_deterministic_regardless_of_partitioning(spark, set_conf):
    docs = documents(
        spark, [(n, "w " * (n % 5 + 1), None, "ab"[n % 2]) for n in range(400)]
    )
    baseline = rows(mix_sources(docs, [2, 1]), "doc_id", "copies")
    set_conf("spark.sql.shuffle.partitions", "37")
    assert (
        rows(mix_sources(docs.repartition(5), [2, 1]), "doc_id", "copies") == baseline
    )
    assert rows(mix_sources(docs, [2, 1], seed=1), "doc_id", "copies") != baseline


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, None, "blank"),
        (2, " ", None, "blank"),
        (None, "a b", None, ""),
        (3, "a", None, "é"),
    ]
    docs = with_conflicting_columns(
        documents(spark, records + [(4, "a b c", None, None)] * 4),
        "size key cell row copies draw",
    )
    # Sources sort by code point with nulls last: '', 'blank', 'é', null.
    result_df = mix_sources(docs, [1000, 1, 1000, 1], volume=0.8)
    assert rows(result_df, "doc_id", "size", "target", "copies") == [
        (None, 2, 4, 2),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 1, 2, 2),
        *[(4, 3, pytest.approx(6), copies) for copies in (0, 0, 1, 1)],
    ]
    assert rows(explode_copies(result_df).where("doc_id = 3"), "copy", "key") == [
        (1, "clash"),
        (2, "clash"),
    ]
    assert mix_sources(documents(spark, []), [1]).collect() == []


def test_accepts_custom_size_column_and_excludes_sources_without_weight(spark):
    docs = documents(spark, [(1, "abcd", None, "a"), (2, "abcd", None, "b")])
    result_df = mix_sources(docs, {"a": 1}, size=col("n_chars"))
    assert rows(result_df, "doc_id", "size", "copies") == [(1, 4, 2), (2, 4, 0)]


def test_source_mix_query_samples_each_source_close_to_target(spark):
    docs = given_documents("sf0.01")
    result_pdf = (
        queries.source_mix(spark, get_test_data_dir("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert result_pdf["size"].tolist() == [len(split(doc["text"])) for doc in docs]
    result_pdf["source"] = [doc["source"] for doc in docs]
    source_stats = result_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert source_stats.target.tolist() == compute_capped_targets(
        source_stats["size"].tolist(), ([5, 2, 1] * 7)[:20], 1.5, 2
    )
    np.testing.assert_allclose(source_stats.taken, source_stats.target, rtol=0.02)
    assert (result_pdf.taken <= 2 * result_pdf["size"]).all()
