import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxspark.llm import alignment, queries
from rxspark.llm.alignment import align_tokenizers, count_links
from rxspark.llm.corpus import get_tokenizer_path
from rxspark.llm.ragged import BatchCache
from rxspark.llm.token_pairs import TokenizerPair
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    given_documents,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows

pair = cache(queries.standard_tokenizer_pair)

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@cache
def libraries():
    byte_level = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def tokenised(text):
    """Encode the whole text with each reference tokenizer and return its tokens as `(id, start_byte, end_byte)`."""
    byte_level, sp_model = libraries()
    if not text:
        return [], []
    encoded = byte_level.encode(f" {text}", add_special_tokens=False)
    ids = encoded.ids, sp_model.encode(text)
    pieces = [
        (sp_model.is_byte(token_id), sp_model.id_to_piece(token_id))
        for token_id in ids[1]
    ]
    token_bytes = (
        [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens],
        [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte
                else piece.replace("▁", " ").encode()
            )
            for is_byte, piece in pieces
        ],
    )
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], []
    offsets = [list(accumulate(map(len, side), initial=0)) for side in token_bytes]
    return tuple(
        list(zip(token_ids, boundaries, boundaries[1:]))
        for token_ids, boundaries in zip(ids, offsets)
    )


def reference_token_links(a, b):
    index_by_offset = {
        offset: index
        for index, (_, start, end) in enumerate(b)
        for offset in range(start, end)
    }
    return [
        (id_a, b[index][0])
        for id_a, start, end in a
        for index in {index_by_offset[offset] for offset in range(start, end)}
    ]


def reference_alignment(texts):
    tokenizations = list(map(tokenised, texts))
    counts = Counter(
        link for a, b in tokenizations for link in reference_token_links(a, b)
    )
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for a, b in tokenizations:
        shared_ends, links = {end for *_, end in a} & {
            end for *_, end in b
        }, reference_token_links(a, b)
        serialized = (
            "".join(
                f"{token_id}{';' if end in shared_ends else ','}"
                for token_id, _, end in side
            )
            for side in (a, b)
        )
        groups = (side.split(";")[:-1] for side in serialized)
        weights = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            map(counts.get, links)
        )
        yield len(a), len(b), len(shared_ends), len(links), *weights, ";".join(
            map("|".join, zip(*groups))
        )


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    " ",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "It's they're  don't \n 12345 x   y　 　z\t\tend ",
    "def f(x):\n        return  x ** 2   # unbelievably tokenised",
    "=" * 3000,
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  \n\tas'1.é漢▁  \x85\x1c", " the", "ing"]), max_size=20
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = zip(
        *(side.to_pylist() for side in pair().encode(pa.array(texts, pa.string())))
    )
    expected = [
        [[token_id for token_id, *_ in side] for side in tokenised(text)]
        for text in texts
    ]
    assert [
        [np.frombuffer(ids, pair().id_type).tolist() for ids in sides]
        for sides in actual
    ] == expected


@pytest.mark.parametrize("broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 60, 0])
def test_alignments_match_brute_force(spark, like_a_cluster, broadcast_pairs):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "row pair count groups n_a ids_a rare_sum"
    )
    actual = align_tokenizers(docs, queries.standard_tokenizer_pair(), broadcast_pairs)
    assert rows(actual) == [
        (doc_id, *row) for doc_id, row in enumerate(reference_alignment(TEXTS))
    ]


def test_link_counts_match_brute_force(spark):
    counts = Counter(
        link for text in TEXTS for link in reference_token_links(*tokenised(text))
    )
    actual = count_links(documents(spark, TEXTS), queries.standard_tokenizer_pair())
    assert rows(actual) == sorted((*link, count) for link, count in counts.items())


def test_alignment_query_matches_brute_force(spark):
    docs = given_documents("sf0.001")
    expected = [
        (doc["doc_id"], *totals, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc, (*totals, groups) in zip(
            docs, reference_alignment(doc["text"] for doc in docs)
        )
    ]
    assert (
        rows(queries.tokenizer_alignment(spark, get_test_data_dir("sf0.001")))
        == expected
    )


def test_handles_null_and_duplicate_ids_and_long_text(spark):
    docs = documents(
        spark, [(None, "the"), (None, "the"), (1, " ".join(["the"] * 1_200_000))]
    )
    actual = align_tokenizers(docs, queries.standard_tokenizer_pair()).drop("groups")
    token_counts = [(None, 1), (None, 1), (1, 1_200_000)]
    assert rows(actual) == [
        (doc_id, n, n, n, n, n, n * 1_200_002) for doc_id, n in token_counts
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_handles_corpus_without_tokens(spark, texts):
    actual = align_tokenizers(
        documents(spark, texts), queries.standard_tokenizer_pair()
    )
    assert rows(actual) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "max_bytes, computed",
    [(1000, [b"a", b"bb", b"ccc"]), (0, [b"a", b"bb", b"ccc", b"a"])],
)
def test_batch_cache_computes_each_key_once_within_capacity(max_bytes, computed):
    requested_keys = []

    def compute_lengths(keys):
        requested_keys.extend(keys.to_pylist())
        return {"length": np.array([len(key) for key in keys.to_pylist()], int)}

    batch_cache = BatchCache(compute_lengths, max_bytes)
    for keys in ([b"a", b"bb", b"a"], [b"ccc", b"a"], []):
        cached, indices = batch_cache(pa.array(keys, pa.large_binary()))
        assert cached["length"].take(indices).to_pylist() == list(map(len, keys))
    assert requested_keys == computed


def test_first_tokenizer_must_be_byte_level():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            get_tokenizer_path("word_bpe_49k.json"),
            get_tokenizer_path("piece_bpe_32k.model"),
        )
