import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxspark.llm import double_array, phrase_counts
from rxspark.llm.collocations import _find_weakest_splits, mine_collocations
from rxspark.llm.phrase_counts import count_phrases
from rxspark.llm.ragged import from_binary_array
from rxspark.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows


def count_ngrams(records, max_words=4):
    counts = Counter()
    for _, text, lang in records:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + size]),
                    ] += 1
    return counts


def reference_frequent_ngrams(records, min_count):
    counts = count_ngrams(records).items()
    return sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= min_count
    )


def reference_collocations(records, min_count, top=None):
    counts = count_ngrams(records)
    candidates = [
        (lang, words)
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    ]
    rows_by_lang = {}
    for lang, words in candidates:
        phrase_count, phrase = counts[lang, words], " ".join(words)
        containing_ngrams = (
            other
            for other_lang, other in candidates
            if other_lang == lang and f" {phrase} " in f" {' '.join(other)} "
        )
        if not any(
            other != words and 100 * counts[lang, other] >= 80 * phrase_count
            for other in containing_ngrams
        ):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * phrase_count // (left + right), k, left, right)
                for k, left, right in splits
            )
            rows_by_lang.setdefault(lang, []).append(
                (phrase, phrase_count, left, right, counts[lang, ()], score)
            )
    ranked = {
        lang: sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))
        for lang, lang_rows in rows_by_lang.items()
    }
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in ranked.items()
        for rank, row in enumerate(lang_rows[:top], start=1)
    )


def corpus():
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "ab",
        "é",
        "É",
        "😀",
        "￿",
        "x\x00",
        "New York",
        "in spite of",
        "on the other hand side",
    ]
    separators = [" "] * 9 + ["\t", "  ", ".", ", ", "\n", "?!", "\x0b"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "...", "la " * 40, f"{'long' * 100} word"] * 12
    languages = ["en", "en", "é:", "", None, "und"]
    return [
        (index % 7 or None, text, rng.choice(languages))
        for index, text in enumerate(texts)
    ]


@settings(deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=4), unique=True, max_size=60),
    st.binary(max_size=9),
)
def test_bulk_built_trie_matches_exactly_its_keys(keys, separator):
    trie = double_array.build_trie(*from_binary_array(pa.array(keys, pa.binary())))
    text = separator.join(keys)
    labels = np.array([*text, double_array.END_OF_KEY])
    actual = {
        pair
        for _, *columns in double_array.matches(trie, labels, np.arange(len(text)))
        for pair in zip(*columns)
    }
    assert actual == {
        (offset, key_id)
        for key_id, key in enumerate(keys)
        for offset in range(len(text))
        if text.startswith(key, offset)
    }


@pytest.mark.parametrize(
    "keys",
    [[b"%d " % n for n in range(50_000)], [n.to_bytes(2) for n in range(1 << 16)]],
)
def test_large_trie_is_dense(keys):
    trie = double_array.build_trie(*from_binary_array(pa.array(keys)))
    assert (trie.check >= 0).mean() > 0.4
    assert [
        trie.value[double_array.find_prefix_state(trie, key)] for key in keys[::97]
    ] == list(range(0, len(keys), 97))


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"trie_bytes": 300},
        {"trie_bytes": 0},
        {"sieve_bits": 3},
        {"nominating_bytes": 2000},
    ],
    ids=str,
)
def test_counts_are_exact_regardless_of_broadcast_limits(spark, bounds):
    assert rows(
        count_phrases(documents(spark, corpus()), min_count=3, **bounds)
    ) == reference_frequent_ngrams(corpus(), 3)


def test_incrementally_built_tries_count_all_phrases_within_length_limit(
    spark, monkeypatch
):
    original_count = phrase_counts._count
    fallback_phrases = []

    def count_spy(*args):
        fallback_phrases.extend(
            rows(original_count(*args).filter("length(phrase) > 0"), "phrase")
        )
        return original_count(*args)

    monkeypatch.setattr(phrase_counts, "_count", count_spy)
    monkeypatch.setattr(phrase_counts, "_FIRST_SHARE_BYTES", 1000)
    assert rows(
        count_phrases(documents(spark, corpus()), min_count=3)
    ) == reference_frequent_ngrams(corpus(), 3)
    assert fallback_phrases and all(len(phrase) > 255 for phrase in fallback_phrases)


@pytest.mark.parametrize("min_count, top", [(3, None), (8, 20)])
def test_collocations_match_brute_force(spark, like_a_cluster, min_count, top):
    docs = with_conflicting_columns(
        documents(spark, corpus()),
        "phrase count a l r n score rank candidate shard position",
    )
    assert rows(mine_collocations(docs, min_count, top=top)) == reference_collocations(
        corpus(), min_count, top
    )


def test_collocations_match_worked_example(spark):
    texts = (
        ["New York City"] * 4
        + ["new york", "new. york", "la la la la"]
        + ["big city"] * 3
    )
    assert rows(mine_collocations(documents(spark, texts), min_count=3)) == [
        ("und", 1, "la la", 3, 4, 4, 26, 750_000),
        ("und", 2, "new york city", 4, 5, 7, 26, 666_666),
        ("und", 3, "big city", 3, 3, 7, 26, 600_000),
    ]


def test_long_text_is_counted_without_truncation(spark):
    actual = mine_collocations(
        documents(spark, ["to and fro " * 300_000 + "the end. " * 30]), max_words=2
    )
    assert dict(rows(actual, "phrase", "a")) == {
        "to and": 300_000,
        "and fro": 300_000,
        "fro to": 299_999,
        "the end": 30,
    }


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        ("en", "x y", 2, 2**62 - 1),
        ("en", "x", 1, 2**63 - 1),
        ("en", "y", 1, 2**63 - 1),
    ]
    counts = create_literal_df(
        spark, counts, "lang string, phrase string, n_words int, count long"
    )
    phrases = counts.filter("n_words = 2").withColumnRenamed("count", "a")
    assert rows(_find_weakest_splits(phrases, counts), "score") == [499_999]


@pytest.mark.parametrize("texts", [[], [None, "", " ."], ["too rare"]])
def test_corpus_without_frequent_phrases_has_no_collocations(spark, texts):
    assert mine_collocations(documents(spark, texts)).collect() == []
