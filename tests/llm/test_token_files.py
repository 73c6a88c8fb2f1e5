import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from rxspark.llm import patched_frames, queries
from rxspark.llm.corpus import get_tokenizer_path
from rxspark.llm.token_files import (
    TextEncoder,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    given_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, cache_words=20), Tokenizer.from_str(
        tokenizer_json
    )


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def read_back(spark, folder):
    token_rows = rows(read_token_files(spark, folder), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in token_rows
    ]


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 150))),
    st.sampled_from([1, 50, 90, 100]),
    st.booleans(),
)
def test_block_encoding_round_trip(runs, percentile, near_max):
    rng = np.random.default_rng(0)
    values = np.array(
        [value for bits, n in runs for value in rng.integers(2**bits, size=n)],
        np.uint32,
    )
    values = ~values if near_max else values
    packed, sizes = patched_frames.encode_blocks(values, percentile)
    assert np.array_equal(
        patched_frames.decode_blocks(packed, np.cumsum(sizes) - sizes)[: len(values)],
        values,
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.array([1000, 1001] * 64)
    values[4] += 0x20000
    packed, _ = patched_frames.encode_blocks(values)
    header = (1000).to_bytes(4, "little") + bytes([1, 1, 3])
    assert packed.tobytes() == header + b"\xaa" * 16 + bytes([4]) + (0x10000).to_bytes(
        3, "little"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aB's 1.\t\n\x1c\u0301\u00a0Σ")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_word_cache_preserves_token_ids(encoders, texts):
    encoder, reference = encoders
    ids, counts = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_sharing_cache_entries_across_word_variants_preserves_token_ids(encoders):
    encoder, reference = encoders
    letters = [chr(code) for code in (*range(0x21, 0x370), *range(0x950, 0x960))]
    texts = [
        f"{letter}. J{letter}, {letter}I?! A{letter}a <|ENDOFTEXT|>."
        for letter in letters
    ]
    expected = [
        token
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
        for token in encoding.ids
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == expected


def test_batch_encoding_returns_correct_ids_per_word(encoders):
    encoder, reference = encoders
    words = [
        f"{chr(code)}qzx{chr(code)}" * (code % 4) + chr(code)
        for code in range(0x21, 0x370)
    ]
    ids, counts = encoder.encode(pa.array(words))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_token_files_store_all_ids_in_order_and_support_random_access(
    spark, tmp_path, like_a_cluster, vocabulary
):
    texts = (
        [" ".join(random_words(n, n * 3)) for n in range(60)]
        + EDGE_CASE_TEXTS
        + [" ".join(random_words("book", 200_000, 999))]
    )
    folder = str(tmp_path / "a folder [1]")
    expected = reference_token_ids(vocabulary, texts)
    records = [(n * n - 50, text) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(
        documents(spark, records[::-1]), "start ids n_tokens file"
    )
    manifest_df = write_token_files(
        docs, folder, vocabulary, end_id=1, file_tokens=1000
    )
    manifest = rows(manifest_df, "start", "file", "n_tokens")
    # Simulate the partial file left behind by a task that failed mid-write.
    Path(folder, "tokens/abandoned.pfor").write_bytes(b"half")

    offsets = accumulate(map(len, expected), initial=0)
    assert read_back(spark, folder) == [
        (start, n, ids) for start, (n, _), ids in zip(offsets, records, expected)
    ]
    token_stream = np.concatenate(expected)
    assert len(manifest) > 8
    for start, filename, n_tokens in manifest:
        with TokenFile(f"{folder}/tokens/{filename}") as file:
            for begin, end in (
                (0, 0),
                (n_tokens // 3, n_tokens // 2),
                (n_tokens - 1, n_tokens),
            ):
                assert np.array_equal(
                    file.read(begin, end), token_stream[start + begin : start + end]
                )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(f"{folder}/tokens/abandoned.pfor")
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, vocabulary, end_id=1)


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(
    spark, tmp_path, vocabulary
):
    write_token_files(
        documents(spark, [(None, "a"), (3, "b"), (3, "b")]),
        str(tmp_path),
        vocabulary,
        end_id=1,
    )
    a_ids, b_ids = reference_token_ids(vocabulary, "ab")
    assert read_back(spark, str(tmp_path)) == [
        (0, 3, b_ids),
        (2, 3, b_ids),
        (4, None, a_ids),
    ]


def test_manifest_failure_leaves_output_unreadable_and_allows_retry(
    spark, tmp_path, monkeypatch, vocabulary
):
    def failing_total_before(df, *_):
        return df.withColumn("total_before", raise_error("on purpose").cast("long"))

    docs = documents(spark, ["a", "b"])
    folder = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr("rxspark.llm.token_files.with_total_before", failing_total_before)
        write_token_files(docs, folder, vocabulary, end_id=1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_back(spark, folder)
    write_token_files(docs, folder, vocabulary, end_id=1)
    a_ids, b_ids = reference_token_ids(vocabulary, "ab")
    assert read_back(spark, folder) == [(0, 0, a_ids), (2, 1, b_ids)]


def test_empty_input_writes_no_token_files(spark, tmp_path, vocabulary):
    assert write_token_files(
        documents(spark, []), str(tmp_path), vocabulary, end_id=1
    ).isEmpty()
    assert read_back(spark, str(tmp_path)) == []


def test_round_trip_query_returns_offsets_and_checksums(spark, vocabulary):
    docs = given_documents("sf0.001")
    ids_by_doc = reference_token_ids(vocabulary, [doc["text"] for doc in docs])
    assert rows(queries.token_file_round_trip(spark, get_test_data_dir("sf0.001"))) == [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, start, token_ids in zip(
            docs, accumulate(map(len, ids_by_doc), initial=0), ids_by_doc
        )
    ]
