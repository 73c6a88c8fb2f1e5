import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rxspark.llm import double_array, queries
from rxspark.llm.corpus import get_tokenizer_path
from rxspark.llm.pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
    build_piece_model,
)
from rxspark.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    given_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.text("ab"),
)
def test_trie_matches_every_key_at_every_position(keys, text):
    key_to_id = {key: n for n, key in enumerate(keys)}
    data = text.encode() + b"".join(keys)
    matches = double_array.matches(
        double_array.build(key_to_id),
        np.array([*data, double_array.END_OF_KEY]),
        np.arange(len(data)),
    )
    assert {
        (start, length, value)
        for length, starts, ids in matches
        for start, value in zip(starts, ids)
    } == {
        (pos, len(key), value)
        for key, value in key_to_id.items()
        for pos in range(len(data))
        if data.startswith(key, pos)
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé ", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("abé 😀", max_size=12), min_size=1, max_size=4),
)
def test_encode_finds_highest_scoring_segmentation(scores, texts):
    surfaces = BYTE_TOKENS + [piece.encode() for piece in scores]
    pieces = {surface: n for n, surface in enumerate(surfaces) if n >= 256}
    small_model = build_piece_model(
        surfaces,
        np.array([0.0] * 256 + list(scores.values())),
        pieces,
        list(range(256)),
    )
    unknown_score = min([0, *scores.values()]) - 10
    encoded = small_model.encode(pa.array(texts))
    assert small_model.decode(encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        text, best_scores = text and f" {text}", [0]
        for end in range(1, len(text) + 1):
            multi_char_scores = [
                best_scores[start] + scores.get(text[start:end], -math.inf)
                for start in range(end - 1)
            ]
            best_scores.append(
                max(
                    [
                        *multi_char_scores,
                        best_scores[-1] + scores.get(text[end - 1], unknown_score),
                    ]
                )
            )
        assert (
            sum(
                (
                    small_model.scores[n]
                    if n >= 256
                    else unknown_score * (n & 0xC0 != 0x80)
                )
                for n in ids
            )
            == best_scores[-1]
        )


def test_ids_match_sentencepiece_unigram_model(model, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    serialized = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    ).serialized_model_proto()
    proto = model_pb2.ModelProto.FromString(serialized)
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    unigram = load_piece_model(str(tmp_path / "unigram.model"))

    lines = [
        line
        for doc in given_documents("sf0.001")
        for line in doc["text"].splitlines(keepends=True)
    ]
    lines.append(EDGE_CASE_TEXTS[-1])
    actual_ids = unigram.encode(pa.array(lines)).to_pylist()
    reference_ids = reference.encode(lines)
    assert reference.decode(actual_ids) == lines
    # SentencePiece sums scores in single precision, so it occasionally picks a slightly worse segmentation.
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(actual_ids, reference_ids)]
        )
        > 0.98
    )
    for actual, expected in zip(actual_ids, reference_ids):
        assert (
            -1e-9
            <= unigram.scores[actual].sum() - unigram.scores[expected].sum()
            < 0.01
        )


def test_encode_decode_round_trip_is_lossless(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words("book", 200_000)),
        "a" * 5000,
        " " * 3000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (None, "one"), (3, "one")]), "piece_ids c1"
    )
    encoded_df = encode_pieces(docs, model)
    assert [
        ids for _, ids in rows(encoded_df.filter("doc_id < 2"), "doc_id", "piece_ids")
    ] == [None, []]
    assert rows(decode_pieces(encoded_df, model), "doc_id", "text", "c1") == rows(
        docs, "doc_id", "text", "c1"
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_duplicate_texts_in_batch_match_individual_encoding(spark, model):
    texts = ["two words", None, "two words", "", "other", None, "", "two words"]
    encoded_df = encode_pieces(documents(spark, texts).coalesce(1), model, verify=True)
    expected_ids = [
        model.encode(pa.array([text], pa.string())).to_pylist()[0] for text in texts
    ]
    assert rows(encoded_df, "doc_id", "piece_ids", "round_trip") == [
        (n, ids, True) for n, ids in enumerate(expected_ids)
    ]


def test_decode_handles_special_and_invalid_ids(spark, model):
    (hello_ids,) = model.encode(pa.array(["Hello"])).to_pylist()
    id_lists = [
        [1, *hello_ids, 2],
        [int(model.byte_ids[0xFF])],
        [*hello_ids, 0],
        [*hello_ids, None],
        [*hello_ids, -4],
        [*hello_ids, 10**6],
    ]
    decoded_df = decode_pieces(
        create_literal_df(
            spark, list(enumerate(id_lists)), "n int, piece_ids array<int>"
        ),
        model,
    )
    assert [text for _, text in rows(decoded_df)] == [
        "Hello",
        "\ufffd",
        *["Hello ⁇ "] * 4,
    ]


def test_piece_encoding_query_encodes_every_document(spark):
    result_rows = queries.piece_encoding(spark, get_test_data_dir("sf0.001")).collect()
    assert len(result_rows) == len(given_documents("sf0.001"))
    assert all(
        row.round_trip and row.n_pieces == len(row.piece_ids) > 0 for row in result_rows
    )
