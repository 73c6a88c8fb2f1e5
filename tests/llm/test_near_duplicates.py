import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from rxspark.llm import near_duplicates
from rxspark.llm.minhash import MinHashFilter, band_miss_probability, posterior_at_least
from rxspark.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rxspark.llm.prefix_filter import assign_blocking_keys
from rxspark.runtime import ScratchSpace
from rxspark.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split,
    with_conflicting_columns,
)
from tests.support import rows


def reference_components(texts, shingle_size=5):
    tokenized = [split((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and labels[a] != labels[b]
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label, labels.count(label))
        for n, label in enumerate(labels)
    ]


def make_near_duplicate_corpus():
    """Build a corpus with variants above and below the threshold, a long transitive chain, many exact duplicates, and a shared passage too short to cause a match by itself."""
    rng = random.Random(0)
    base = random_words("base", 120)
    chain = random_words("chain", 700)
    passage = random_words("passage", 60)
    texts = [chain[start : start + 100] for start in range(0, 600, 10)]
    for _ in range(150):
        changed_positions = set(rng.sample(range(120), rng.randrange(1, 5)))
        texts.append(
            [
                f"x{rng.random()}" if i in changed_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [
        passage + random_words(n // 2, 10 + n // 4) + ["end"] * (n % 6 == 0)
        for n in range(100)
    ]
    texts += [random_words("copy", 30)] * 140
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shard_nodes, cell_nodes", [(128, 1024), (3, 8)])
def test_components_match_brute_force_regardless_of_shard_and_cell_size(
    spark, like_a_cluster, shard_nodes, cell_nodes
):
    texts = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, texts), shard_nodes=shard_nodes, cell_nodes=cell_nodes
    )
    assert rows(result_df) == reference_components(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    a = random_words("a", 104)
    b = random_words("b", 104)
    long_doc = random_words("book", 200_000)
    texts = [
        a,
        a[:84],
        b,
        b[:83],
        long_doc,
        long_doc[:100_000] + random_words("end", 100_000),
        random_words("start", 5000) + long_doc,
    ]
    texts = [" ".join(words) for words in texts] + [
        "Hello  WORLD",
        "hello\nworld",
        "É",
        "é",
    ]
    result_df = find_near_duplicates(documents(spark, texts))
    assert [label for _, label in rows(result_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        7,
        7,
        9,
        10,
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    records = [
        (None, "a"),
        (5, "A"),
        (5, "A"),
        (None, "b"),
        (None, "B"),
        (6, "c"),
        (6, "a"),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, records),
        "position text_hash row node kept component_id signature",
    )
    assert rows(find_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, None, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (6, 5, False),
        (6, 6, True),
        (7, 7, True),
        (8, 8, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = rows(deduplicated_df.selectExpr("doc_id", "lower(text) AS text"))
    assert actual == [(None, "b"), (5, "a"), (6, "c"), (7, None), (8, None)]


def places_by_node(spark, shingle_sets, labels=None):
    records = [
        (n, labels[n] if labels else n, np.array(sorted(shingles)).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    nodes_df = create_literal_df(
        spark, records, "node long, label long, shingles binary"
    )
    blocking_keys = defaultdict(set)
    with ScratchSpace(spark) as scratch:
        for node, key, _ in assign_blocking_keys(nodes_df, 0.8, scratch).collect():
            blocking_keys[node].add(key)
    return blocking_keys


def test_only_nodes_with_too_many_unique_shingles_get_no_blocking_key(spark):
    shingle_sets = [
        {*range(80), *range(1000 * n_unique, 1001 * n_unique)}
        for n_unique in (0, 20, 22, 500)
    ]
    assert set(places_by_node(spark, shingle_sets)) == {0, 1}
    assert not places_by_node(spark, shingle_sets, labels=[7, 7, 8, 9])


def test_every_pair_meeting_threshold_shares_a_blocking_key(spark):
    rng = random.Random(1)
    shingle_sets = [
        set(rng.sample(range(14), rng.randrange(1, 13))) for _ in range(300)
    ]
    blocking_keys = places_by_node(spark, shingle_sets)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        blocking_keys[a] & blocking_keys[b] for a, b in similar_pairs
    )


def test_pages_sharing_a_template_are_compared_only_with_their_near_duplicates(
    spark, monkeypatch
):
    template = random_words("template", 300)
    original_cells = near_duplicates._cells
    candidates = []
    pages = [template + [f"page{n}word{i}" for i in range(50)] for n in range(150)]
    texts = [
        " ".join(words)
        for words in [
            *pages,
            *(page + ["again"] for page in pages[:40]),
            template[:200],
        ]
    ]

    def cells_spy(members_df):
        candidates.extend(members_df.select("node", "size").collect())
        return original_cells(members_df)

    monkeypatch.setattr(near_duplicates, "_cells", cells_spy)
    assert rows(
        find_near_duplicates(documents(spark, texts), shard_nodes=2, cell_nodes=2)
    ) == reference_components(texts)
    assert candidates and max(row.size for row in candidates) <= 4


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_banding_and_pruning_respect_configured_miss_probability():
    minhash = MinHashFilter(0.8, 1e-5)
    assert (
        band_miss_probability(0.8, minhash.band_rows, minhash.n_bands)
        <= 1e-5
        < band_miss_probability(0.8, minhash.band_rows + 1, minhash.n_bands)
    )
    for batch, min_matches in enumerate(minhash.least_matches, start=1):
        assert (
            posterior_at_least(0.8, min_matches - 1, 32 * batch)
            < 1e-5 / 8
            <= posterior_at_least(0.8, min_matches, 32 * batch)
        )
    with pytest.raises(ValueError):
        MinHashFilter(0.01, 1e-9)


@pytest.mark.parametrize(
    "shared, miss_probability, least, most",
    [(80, 1e-5, 1, 1), (80, 0.05, 0.9, 0.999), (50, 1e-5, 0, 0)],
)
def test_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, miss_probability, least, most
):
    minhash = MinHashFilter(0.8, miss_probability)
    rng = np.random.default_rng(0)
    pass_counts = []
    for _ in range(2000):
        union = rng.integers(2**64, size=100, dtype=np.uint64)
        signatures = minhash.sign(
            [union[: 50 + shared // 2], union[50 - shared // 2 :]]
        )
        pass_counts.append(
            len(
                minhash.survivors(
                    signatures, minhash.bands(signatures), 0, np.array([1])
                )
            )
        )
    assert least <= np.mean(pass_counts) <= most
