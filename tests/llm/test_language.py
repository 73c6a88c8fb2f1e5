import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr

from rxspark.llm import queries
from rxspark.llm.corpus import load_documents
from rxspark.llm.language import identify_language, train_dictionaries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    given_documents,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows

# Syllables for two synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo".split(),
    "zh": "zhe vry dlo sch prz bel gwy œu".split(),
}


def generate_text(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (n, generate_text(lang, n, 80), lang)
        for n, lang in enumerate(["ka", "zh", "zh"] * 40)
    ]
    return documents(
        spark,
        [
            *records,
            (None, None, "none"),
            (200, "123", "digits"),
            (201, generate_text("ka", 0, 9), None),
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def predict_languages(spark, dictionaries, texts):
    result_df = identify_language(
        documents(spark, texts), dictionaries, min_margin=0.03
    )
    return [row[1:] for row in rows(result_df, "doc_id", "lang_pred", "rejected")]


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(
    labelled, dictionaries
):
    assert list(dictionaries) == ["zh", "ka"]
    small_dictionaries = train_dictionaries(
        labelled, examples_per_language=5, dictionary_words=40
    )
    assert all(len(content.split()) == 40 for content in small_dictionaries.values())
    assert all(
        len(content.split()) <= 2 * 80
        for content in train_dictionaries(labelled, 2).values()
    )
    assert (
        train_dictionaries(labelled.union(labelled).repartition(7), 5, 40)
        == small_dictionaries
    )


def test_dictionaries_are_trained_on_full_texts(spark):
    labelled = documents(
        spark, [(1, f"First{' 12' * 9000} last", "en"), (2, "last " + "x" * 40, "en")]
    )
    assert train_dictionaries(labelled) == {
        "en": b" " + b"x" * 32 + b" xxxxxxxx first last "
    }


def test_labels_and_scores_match_brute_force_compression(spark, dictionaries):
    def compressed_size(chunk, dictionary):
        max_dict_size = max(map(len, dictionaries.values()))
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=1024, dict_size=max_dict_size
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            ).compress(chunk + bytes(64))
        )

    def reference_prediction(text):
        padded = f" {text} ".encode()
        chunks = [padded[start : start + 1024] for start in range(0, len(padded), 1024)]
        sizes = {
            lang: sum(
                compressed_size(chunk, dictionary) - compressed_size(b"", dictionary)
                for chunk in chunks
            )
            for lang, dictionary in dictionaries.items()
        }
        return min(sizes, key=sizes.get), pytest.approx(
            1 - min(sizes.values()) / max(sizes.values())
        )

    texts = [
        f"{generate_text('ka', -n, 1 + n * 37 % 300)} {generate_text('zh', -n, 1 + n * 53 % 200)}"
        for n in range(40)
    ]
    result_df = identify_language(documents(spark, texts), dictionaries)
    assert [row[1:] for row in rows(result_df, "doc_id", "lang_pred", "score")] == list(
        map(reference_prediction, texts)
    )


def test_predicts_from_full_text_and_rejects_low_margins(spark, dictionaries):
    mixed_text = f"{generate_text('zh', 1, 3000)} {generate_text('ka', 2, 200_000)}"
    texts = [
        generate_text("ka", -1, 12).upper(),
        generate_text("zh", -2, 12),
        mixed_text,
        "другой язык совсем не похожий на эти два",
    ]
    assert predict_languages(spark, dictionaries, texts) == [
        ("ka", False),
        ("zh", False),
        ("ka", False),
        ("zh", True),
    ]


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    texts = [generate_text("ka", -1, 50), "другой язык"]
    assert predict_languages(spark, {"ka": dictionaries["ka"]}, texts) == [
        ("ka", False),
        ("ka", True),
    ]
    assert (
        predict_languages(spark, train_dictionaries(documents(spark, [])), texts)
        == [("und", True)] * 2
    )


def test_handles_edge_case_rows(spark, dictionaries):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 ½ 😀 _", (None, "one"), (3, "one")]),
        "score lang_pred",
    )
    predictions = identify_language(docs, dictionaries).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3
    assert (
        len({(row.lang_pred, row.score) for row in predictions if row.text == "one"})
        == 1
    )
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in dictionaries and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_language(documents(spark, []), dictionaries).collect() == []


def test_accuracy_on_held_out_documents(spark):
    docs = given_documents("sf0.01")
    predictions = (
        queries.language_predictions(spark, get_test_data_dir("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    is_correct = predictions.lang_pred == np.array([doc["lang"] for doc in docs])
    assert (
        is_correct[predictions.held_out].mean() > 0.97
        and is_correct[predictions.held_out & ~predictions.rejected].mean() > 0.99
    )
    assert predictions.rejected.mean() < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    lang = expr("if(crc32(string(doc_id)) % 5 = 0, 'leaked', lang)")
    data_dir = get_test_data_dir("sf0.001")
    load_documents(spark, data_dir).withColumn("lang", lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        rows(queries.language_predictions(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after
