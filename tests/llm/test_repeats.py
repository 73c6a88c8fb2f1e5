"""Test both substring deduplication operators against a brute-force reference that counts every window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxspark.llm.repeated_passages import remove_repeated_passages
from rxspark.llm.repeated_windows import (
    CountMinSketch,
    _estimate_repeats,
    remove_repeated_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split,
    with_conflicting_columns,
)
from tests.support import rows

OPERATORS = [remove_repeated_windows, remove_repeated_passages]


def reference_removed_words(texts, window_size, keep_first):
    words_by_doc = [split(text) for text in texts]
    windows = [
        (n, pos, tuple(words[pos : pos + window_size]))
        for n, words in enumerate(words_by_doc)
        for pos in range(len(words) - window_size + 1)
    ]
    counts = Counter(window for _, _, window in windows)
    seen = set()
    removed = [set() for _ in texts]
    for n, pos, window in windows:
        if window in seen if keep_first else counts[window] > 1:
            removed[n].update(range(pos, pos + window_size))
        seen.add(window)
    return removed


def assert_spans_removed(result_df, texts, expected_removed):
    result_rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    for row, text, removed_positions in zip(
        result_rows, texts, expected_removed, strict=True
    ):
        assert [
            pos for start, end in row.removed_spans for pos in range(start, end)
        ] == sorted(removed_positions)
        assert (row.n_words, row.n_removed) == (
            len(split(text)),
            len(removed_positions),
        )
        assert split(row.text) == [
            word for pos, word in enumerate(split(text)) if pos not in removed_positions
        ]
        assert removed_positions or row.text == text


def make_overlapping_texts(count):
    """Build texts from slices of a few passages, so that matches of every length overlap, nest and interleave."""
    rng = random.Random(0)
    passages = [
        random_words(n, 60, vocab_size) for n, vocab_size in enumerate((2, 3, 50, 1000))
    ] + [["again"] * 60]
    passages.append([rng.choice(["a", "a\x01", "ab", "é"]) for _ in range(60)])
    texts = []
    for text_index in range(count):
        words = []
        for segment_index in range(rng.randrange(5)):
            start = rng.randrange(50)
            words += rng.choice(passages)[start : start + rng.randrange(30)]
            words += random_words((text_index, segment_index), rng.randrange(3), 9)
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return texts + EDGE_CASE_TEXTS


def make_shuffled_documents(spark, texts):
    return documents(spark, random.Random(1).sample(list(enumerate(texts)), len(texts)))


@pytest.mark.parametrize("counters_per_window", [4, 0.01])
def test_removes_all_repeated_windows_regardless_of_sketch_size(
    spark, like_a_cluster, counters_per_window
):
    texts = make_overlapping_texts(300)
    docs = make_shuffled_documents(spark, texts)
    result_df = remove_repeated_windows(
        docs, 12, counters_per_window, shard_windows=300, block_bytes=2000
    )
    assert_spans_removed(
        result_df, texts, reference_removed_words(texts, 12, keep_first=False)
    )


@pytest.mark.parametrize(
    "head_words, bucket_size", [(1, 10**6), (4, 10**6), (4, 6), (12, 1)]
)
def test_removes_later_passages_regardless_of_prefix_length_and_bucket_size(
    spark, like_a_cluster, head_words, bucket_size
):
    texts = make_overlapping_texts(300)
    result_df = remove_repeated_passages(
        make_shuffled_documents(spark, texts),
        12,
        head_words,
        bucket_size,
        block_bytes=2000,
    )
    assert_spans_removed(
        result_df, texts, reference_removed_words(texts, 12, keep_first=True)
    )


@pytest.mark.parametrize("remove, length", list(zip(OPERATORS, (35, 50))))
def test_detects_minimum_length_repeat_at_end_of_long_text(spark, remove, length):
    book = random_words("book", 400_000)
    texts = [
        " ".join(words)
        for words in (book[-length:], book[100 : 100 + length - 1], book, ["x"] * 5000)
    ]
    assert_spans_removed(
        remove(documents(spark, texts)),
        texts,
        reference_removed_words(texts, length, remove is remove_repeated_passages),
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = ["a b c", "\tx\n\na  b\nc  y z a b c\n", " a b c\nw", "a b c"]
    result_df = remove_repeated_passages(documents(spark, texts), 3, 2)
    assert [text for _, text in rows(result_df, "doc_id", "text")] == [
        "a b c",
        "\tx\n\ny z",
        " w",
        "",
    ]


def test_duplicate_rows_count_as_repeats_and_null_ids_sort_last(spark):
    docs = documents(
        spark,
        [(None, "a b c"), (7, "a b c"), (8, "d e f"), (8, "d e f"), (None, "g h i")],
    )
    result_df = remove_repeated_windows(docs, 3)
    assert rows(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 3),
        (7, 3),
        (8, 3),
        (8, 3),
    ]
    result_df = remove_repeated_passages(docs, 3, 2)
    assert rows(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 3),
        (7, 0),
        (8, 0),
        (8, 3),
    ]


@pytest.mark.parametrize("remove", OPERATORS)
def test_preserves_other_columns_and_handles_empty_texts_and_tables(spark, remove):
    docs = with_conflicting_columns(
        documents(spark, [(1, None, "en"), (2, "")]), "block rows c0 n_words"
    )
    result_df = remove(docs)
    assert result_df.columns == [*docs.columns, "n_removed", "removed_spans"]
    assert rows(result_df, "text", "lang", "block", "n_words") == [
        (None, "en", "clash", 0),
        ("", None, "clash", 0),
    ]
    assert remove(documents(spark, [])).collect() == []


@given(
    st.lists(st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1))),
    st.integers(0, 64),
)
def test_merged_sketches_never_underestimate(parts, width):
    sketch = CountMinSketch(width)
    for part in parts:
        keys, counts = np.unique(np.array(part, np.uint32), return_counts=True)
        sketch.merge(keys, counts > 1)
    repeated_keys = [
        key
        for key, count in Counter(key for part in parts for key in part).items()
        if count > 1
    ]
    assert sketch.is_repeated(np.array(repeated_keys, np.uint32)).all()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.dictionaries(st.integers(0, 60), st.booleans(), min_size=1),
        )
    ),
    st.integers(1, 9),
)
def test_estimate_repeats_flags_repeated_keys_regardless_of_batch_boundaries(
    parts, batch_size
):
    def to_bitmap(flags):
        return np.packbits(list(flags)).tobytes()

    parts, counts = sorted(parts, key=lambda part: part[0]), Counter()
    for shard, keys in parts:
        counts.update(
            {(shard, key): 1 + is_repeated for key, is_repeated in keys.items()}
        )
    input_rows = [
        {
            "shard": shard,
            "block": n,
            "keys": np.array(list(keys), "<u4").tobytes(),
            "repeated": to_bitmap(keys.values()),
        }
        for n, (shard, keys) in enumerate(parts)
    ]
    output_batches = _estimate_repeats(
        iter(pa.Table.from_pylist(input_rows).to_batches(batch_size)), width=2**16
    )
    assert sorted(
        tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
    ) == [
        (n, shard, len(keys), to_bitmap(counts[shard, key] > 1 for key in keys))
        for n, (shard, keys) in enumerate(parts)
    ]


def test_sketch_has_low_false_positive_rate():
    keys = np.unique(
        np.random.default_rng(0).integers(2**32, size=2**16, dtype=np.uint32)
    )
    sketch = CountMinSketch(4 * len(keys))
    for part in np.array_split(np.random.default_rng(1).permutation(keys), 100):
        sketch.merge(part, np.zeros(len(part), bool))
    assert sketch.is_repeated(keys).mean() < 0.02
