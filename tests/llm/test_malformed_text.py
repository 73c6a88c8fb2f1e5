"""Spark strings can contain invalid UTF-8, and a malformed row must not fail the job."""

import pytest
from pyspark.sql.functions import col

from rxspark.llm.alignment import align_tokenizers
from rxspark.llm.collocations import mine_collocations
from rxspark.llm.corpus import get_tokenizer_path
from rxspark.llm.fingerprints import format_fingerprint, fingerprint
from rxspark.llm.language import identify_language, train_dictionaries
from rxspark.llm.licenses import scan_licenses
from rxspark.llm.lm_scoring import score_documents, train_language_model
from rxspark.llm.mixing import mix_sources
from rxspark.llm.near_duplicates import find_near_duplicates
from rxspark.llm.pieces import decode_pieces, encode_pieces
from rxspark.llm.queries import load_default_piece_model, standard_tokenizer_pair
from rxspark.llm.repeated_passages import remove_repeated_passages
from rxspark.llm.repeated_windows import remove_repeated_windows
from rxspark.llm.token_files import read_token_files, write_token_files
from rxspark.sources.literals import create_literal_df
from tests.support import rows

# Synthetic invalid UTF-8: a stray continuation byte, a Latin-1 letter and a truncated multibyte sequence.
MALFORMED_BYTES = b"one\x80two caf\xe9 all rights reserved \xe6\xbc"
REPAIRED_TEXT = "one�two caf� all rights reserved �"


@pytest.fixture
def docs(spark):
    raw_df = create_literal_df(
        spark,
        list(enumerate([MALFORMED_BYTES, REPAIRED_TEXT.encode(), None])),
        "doc_id long, text binary",
    )
    return raw_df.selectExpr(
        "doc_id", "string(text) AS text", "'en' AS lang", "'web' AS source"
    ).coalesce(1)


def test_language_prediction_matches_repaired_text(docs):
    malformed_row, repaired_row, null_row = rows(
        identify_language(docs, train_dictionaries(docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert malformed_row[1:] == repaired_row[1:] and (repaired_row[1], null_row[1]) == (
        "en",
        "und",
    )


def test_pieces_decode_to_repaired_text_and_flag_round_trip_mismatch(docs):
    model = load_default_piece_model()
    decoded_df = decode_pieces(encode_pieces(docs, model, verify=True), model)
    assert rows(decoded_df, "doc_id", "text", "round_trip") == [
        (0, REPAIRED_TEXT, False),
        (1, REPAIRED_TEXT, True),
        (2, None, True),
    ]


def test_token_files_encode_repaired_text(spark, tmp_path, docs):
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    ids = dict(rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids"))
    assert ids[0] == ids[1] != ids[2]


@pytest.mark.parametrize(
    "remove, lengths",
    [(remove_repeated_windows, [3]), (remove_repeated_passages, [3, 1])],
)
def test_removing_repeated_words_preserves_remaining_bytes(docs, remove, lengths):
    deduplicated_df = remove(
        docs.withColumn("doc_id", -col("doc_id")), *lengths
    ).filter("doc_id = 0")
    assert deduplicated_df.select(col("text").cast("binary")).first()[
        0
    ] == MALFORMED_BYTES.replace(b"all rights reserved ", b"")


def test_fingerprints_and_near_duplicate_detection_use_raw_bytes(docs):
    assert docs.select(format_fingerprint(fingerprint("text"))).distinct().count() == 3
    assert rows(find_near_duplicates(docs), "n_shingles", "component_id") == [
        (0, 2),
        (2, 0),
        (2, 1),
    ]


def test_word_counts_and_license_scan_tolerate_malformed_text(docs):
    assert rows(mix_sources(docs, [1]), "doc_id", "size") == [(0, 6), (1, 6), (2, 0)]
    assert rows(scan_licenses(docs).filter("size(licenses) = 1"), "doc_id") == [0, 1]


def test_phrase_and_token_counts_use_raw_bytes(docs):
    phrases_df = mine_collocations(docs, min_count=1, max_words=2).selectExpr(
        "binary(phrase)", "a", "l", "r"
    )
    assert {(b"caf\xe9 all", 1, 1, 2), (b"all rights", 2, 2, 2)} <= set(
        rows(phrases_df)
    )
    scores_df = score_documents(
        docs, train_language_model(docs.filter("doc_id = 0"), row_bits=8, rounds=1)
    )
    assert rows(scores_df, "doc_id", "n_tokens", "n_known") == [
        (0, 7, 7),
        (1, 7, 4),
        (2, 1, 1),
    ]


def test_tokenizer_alignment_matches_repaired_text(docs):
    malformed_row, repaired_row, null_row = rows(
        align_tokenizers(docs, standard_tokenizer_pair())
    )
    assert malformed_row[1:] == repaired_row[1:] != null_row[1:]
