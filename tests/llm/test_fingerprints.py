import pytest
from pyspark.sql.functions import col

from rxspark.llm import fingerprints
from rxspark.llm.fingerprints import (
    format_fingerprint,
    containment,
    fingerprint,
    merge,
    estimate_jaccard,
)
from rxspark.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text):
    words = split(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compare_pairs(spark, pairs, scale):
    pairs_df = create_literal_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", fingerprint("a", scale).alias("a"), fingerprint("b", scale).alias("b")
    )
    a, b = col("a"), col("b")
    result_df = sketches_df.select(
        "n", estimate_jaccard(a, b).alias("like"), containment(a, b).alias("inside")
    )
    return [row[1:] for row in rows(result_df)]


def test_jaccard_and_containment_are_exact_at_scale_one(spark):
    texts = [
        " ".join(random_words(seed, size, 2))
        for seed, size in enumerate((3, 5, 6, 20, 40))
    ] + EDGE_CASE_TEXTS[3:]
    pairs = [(a, b) for a in texts for b in texts]
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    assert compare_pairs(spark, pairs, scale=1) == [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_doc = random_words("book", 300_000)
    short_docs = [
        long_doc[5000:7000],
        long_doc[5000:6000] + random_words("own", 1000),
        random_words("other", 2000),
    ]
    actual = compare_pairs(
        spark,
        [(" ".join(short_doc), " ".join(long_doc)) for short_doc in short_docs],
        scale=8,
    )
    assert [estimate for _, estimate in actual] == [1, pytest.approx(0.5, abs=0.1), 0]
    assert actual[0][0] == pytest.approx(2000 / 300_000, rel=0.25)


def test_sketch_contains_exactly_the_hashes_below_scale_threshold(spark):
    docs = documents(spark, [" ".join(random_words(1, 8000))])
    all_hashes, sampled_hashes = docs.select(
        fingerprint("text", 1)["hashes"], fingerprint("text", 8)["hashes"]
    ).first()
    assert sampled_hashes == sorted(value for value in all_hashes if 0 <= value < 2**61)
    assert len(sampled_hashes) == pytest.approx(1000, rel=0.15)


def test_merged_sketches_equal_full_text_sketch(spark):
    words = random_words(2, 2000)
    texts = [tuple(" ".join(part) for part in (words[:1004], words[1000:], words))]
    df = create_literal_df(spark, texts, "a string, b string, whole string")
    merged, expected = df.select(
        merge(fingerprint("a"), fingerprint("b")), fingerprint("whole")
    ).first()
    assert merged.hashes == expected.hashes


def test_estimates_document_containment_in_merged_corpus(spark):
    text_a, text_b, unseen_text = (
        " ".join(random_words(seed, 2000)) for seed in range(3)
    )

    def fingerprint_docs(records):
        return documents(spark, records).withColumn("fingerprint", fingerprint("text"))

    query_df = fingerprint_docs(
        [
            (None, text_b),
            (1, f"{text_a} {unseen_text}"),
            (2, unseen_text),
            (2, unseen_text),
            (3, None),
        ]
        + [(4, text_a)] * 200
    )
    result_df = fingerprints.estimate_corpus_containment(
        query_df,
        fingerprints.merge_fingerprints(fingerprint_docs([text_a, text_b]), "source"),
    )
    half = pytest.approx(0.5, abs=0.1)
    assert rows(result_df, "doc_id", "containment") == [
        (None, 1),
        (1, half),
        (2, 0),
        (3, None),
        (4, 1),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "one"), (3, "one")]),
        "hashes digest fingerprint",
    )
    formatted_rows = docs.select(
        "text", format_fingerprint(fingerprint("text")).alias("printed")
    ).collect()
    distinct_pairs = {(tuple(split(row.text)), row.printed) for row in formatted_rows}
    assert len(formatted_rows) == len(EDGE_CASE_TEXTS) + 2
    assert (
        len(distinct_pairs)
        == len({words for words, _ in distinct_pairs})
        == len({row.printed for row in formatted_rows})
    )
    pairs = [(None, ""), ("a", "a"), ("a", "b"), ("", "a")]
    assert compare_pairs(spark, pairs, scale=2**40) == [(1, 1), (1, 1), (0, 0), (0, 0)]
    assert documents(spark, []).select(fingerprint("text")).collect() == []
