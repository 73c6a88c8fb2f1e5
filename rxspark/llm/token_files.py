"""Store token ids in compressed binary files that support random access during training.

A token folder contains `tokens/*.pfor` and the Parquet table `manifest`, which lists each file with its
global token offset. The manifest is committed last and atomically, and unlisted files (left behind by a
failed task or an interrupted run) are never read. The file layout is little-endian:

    the concatenated token ids of all documents, in `patched_frames` blocks
    int64 offset of each block, followed by the end offset of the last block
    for each document: int64 doc_id | int64 token count | uint8 whether it has a doc_id
    int64 block count | int64 document count | the eight magic bytes PFORTOK1

Tasks open the files through Arrow, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

import json
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from rxspark.llm import patched_frames
from rxspark.llm.batches import (
    Batches,
    get_arrow_schema,
    tuples_to_batches,
    slice_batches,
    batches_to_tuples,
    well_formed,
)
from rxspark.llm.patched_frames import BLOCK_SIZE
from rxspark.llm.words import lengths_to_offsets, concat_ranges
from rxspark.operators.ranking import with_total_before
from rxspark.runtime import ScratchSpace, get_shuffle_partitions
from rxspark.sources import files

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKEN_BATCH_SIZE = 1 << 20

# The concatenated token ids of a batch of texts, and the token count of each text.
EncodedTexts = tuple[np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 24,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the ids to a new folder in `doc_id` order.

    `tokenizer_path` is a `tokenizers` library file that only the driver needs to access. A file is
    closed soon after it reaches `file_tokens` ids, and documents are never split across files. Returns
    the manifest: `file`, `n_documents`, `n_tokens`, `n_bytes` and `start`.

    A null text is treated as empty and encodes to just `end_id`. Null `doc_id`s sort last. Rows with a
    duplicate `doc_id` are all written, ordered by text hash. Empty input produces no token files.
    A very long text is encoded in full, so its file can exceed `file_tokens`.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    files.ensure_directory(spark, f"{folder}/tokens")
    tokens_dir = files.qualify_path(spark, f"{folder}/tokens")
    schema = get_arrow_schema(_MANIFEST_SCHEMA)
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        if "encoder" not in broadcast_state.value:
            # Each task has one core, so the library's own threads would only contend for it.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        remaining = slice_batches(
            batches, "text", min(file_tokens, 4 * _TOKEN_BATCH_SIZE)
        )
        for file_index, first_batch in enumerate(remaining):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex[:12]}.pfor"
            file_system, path = files.resolve_arrow_path(f"{tokens_dir}/{file_name}")
            with file_system.open_output_stream(path) as stream:
                writer = _TokenFileWriter(stream, percentile)
                for batch in chain([first_batch], remaining):
                    ids, counts = broadcast_state.value["encoder"].encode(batch["text"])
                    writer.add(
                        batch["doc_id"],
                        np.insert(ids, np.cumsum(counts), end_id),
                        counts + 1,
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                file_stats = writer.finish()
            yield file_name, *file_stats

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchSpace(spark) as scratch:
        written_files = scratch.table(
            sorted_texts.mapInArrow(
                lambda batches: tuples_to_batches(write_partition(batches), schema),
                _MANIFEST_SCHEMA,
            )
        )
        manifest = with_total_before(
            written_files, ["file"], "n_tokens"
        ).withColumnRenamed("total_before", "start")
        with files.replacing(spark, f"{folder}/manifest") as staging_path:
            manifest.write.parquet(staging_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a token folder."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        files.literal_path(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    tokens_dir = files.qualify_path(spark, f"{folder}/tokens")
    schema = get_arrow_schema(_READ_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        for file_name, file_start in batches_to_tuples(batches):
            with TokenFile(f"{tokens_dir}/{file_name}") as file:
                doc_offsets = lengths_to_offsets(file.documents["n_tokens"])
                batch_starts = np.flatnonzero(
                    np.diff(doc_offsets[:-1] // _TOKEN_BATCH_SIZE, prepend=-1)
                ).tolist()
                for start, end in zip(
                    batch_starts, [*batch_starts[1:], len(file.documents)]
                ):
                    docs, ids = file.documents[start:end], file.read(
                        doc_offsets[start], doc_offsets[end]
                    ).astype("<u4")
                    byte_offsets = (
                        (doc_offsets[start : end + 1] - doc_offsets[start]) * 4
                    ).astype(np.int32)
                    packed = pa.Array.from_buffers(
                        pa.binary(),
                        len(docs),
                        [None, *map(pa.py_buffer, (byte_offsets, ids))],
                    )
                    doc_ids = pa.array(docs["doc_id"].copy(), mask=~docs["has_id"])
                    columns = [
                        doc_ids,
                        file_start + doc_offsets[start:end],
                        docs["n_tokens"].copy(),
                        packed,
                    ]
                    yield pa.record_batch(columns, schema=schema)

    manifest = read_manifest(spark, folder).select("file", "start")
    return manifest.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_partition, _READ_SCHEMA
    )


class TokenFile:
    """Random-access reader for a token file. Reading a range of ids fetches only the blocks that overlap it."""

    def __init__(self, address: str) -> None:
        file_system, path = files.resolve_arrow_path(address)
        self._file = file_system.open_input_file(path)
        footer_offset = self._file.size() - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0 or not (
            footer := self._file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        ).endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{address} is not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = self._file.read_at(index_size, footer_offset - index_size)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)` of this file."""
        offsets = self._block_starts[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        packed = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return patched_frames.decode_blocks(packed, offsets[:-1] - offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]


class TextEncoder:
    """Encodes texts with the `tokenizers` library, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, and up to `cache_words` short words are cached. If the
    tokenizer is also case-insensitive and splits off punctuation, 'Word,' shares a cache entry with 'word'.
    """

    _LONGEST_CACHED = 64
    _PROBES = ("one two", " One,\ttwo's\r\n\n3 4 ", "e \u0301\x0b! !\x0c\u03a3")
    _CLOSERS = ".,;:!?"
    # Latin letters. İ is excluded because its lowercase form ends in a combining mark.
    _LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"
    _PLAIN_WORD = f"^{_LETTERS}[{_CLOSERS}]*$"
    _WORDS_AT_ONCE = 256

    def __init__(self, definition: str, cache_words: int = 800_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._cache_words = cache_words
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        suffix = config["model"].get("end_of_word_suffix")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._by_word = all(
            self._encode([text]) == [b"".join(self._encode(text.split()))]
            for text in (*self._PROBES, *added_tokens)
        )
        samples = pa.array(
            [
                f"{stem}{punct}"
                for stem in ("Word", "CAFé", "I")
                for punct in (*self._CLOSERS, "?!.")
            ]
        )
        unsplit_ids, split_ids = (
            b"".join(self._encode(texts.to_pylist()))
            for texts in (samples, self._stems_and_closers(samples))
        )
        self._by_stem = unsplit_ids == split_ids and not any(
            re.match(self._PLAIN_WORD, token) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = well_formed(texts)
        if not self._by_word:
            return _concat_token_ids(self._encode(texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        ids, counts = _encode_distinct(
            words.flatten(),
            self._encode_by_stem if self._by_stem else self._encode_cached,
        )
        return ids, np.diff(
            np.cumulative_sum(counts, include_initial=True)[words.offsets.to_numpy()]
        )

    def _encode_by_stem(self, words: pa.Array) -> EncodedTexts:
        ids, counts = _encode_distinct(
            self._stems_and_closers(words), self._encode_cached
        )
        return ids, counts[::2] + counts[1::2]

    def _stems_and_closers(self, words: pa.Array) -> pa.Array:
        """Split each word into an ASCII-lowercased stem and its trailing punctuation.

        Words that do not match `_PLAIN_WORD` are returned unchanged, followed by an empty string.
        """
        is_plain = pc.match_substring_regex(words, self._PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_lengths, trimmed_lengths = (
            pc.binary_length(array).to_numpy()
            for array in (words, pc.ascii_rtrim(words, self._CLOSERS))
        )
        stem_lengths = np.where(is_plain, trimmed_lengths, word_lengths)
        offsets = np.cumulative_sum(
            np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel(),
            dtype=np.int32,
            include_initial=True,
        )
        parts = pa.Array.from_buffers(
            pa.string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), words.buffers()[2]],
        )
        return pc.if_else(is_plain.repeat(2), pc.ascii_lower(parts), parts)

    def _encode_cached(self, distinct_words: pa.Array) -> EncodedTexts:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > self._cache_words:
            # Evict the newest entries, since common words tend to be cached first.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        for index, word, ids in zip(
            cache_misses,
            words[cache_misses],
            self._encode_words(words[cache_misses].tolist()),
        ):
            encoded[index] = ids
            if (
                len(word) <= self._LONGEST_CACHED
                and len(self._known) < self._cache_words
            ):
                self._known[word] = ids
        return _concat_token_ids(encoded)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words. If tokens mark word ends, batch alphabetic words into one text, which halves the cost."""
        alphabetic_words = (
            list(filter(re.compile(self._LETTERS).fullmatch, words))
            if self._ends_word.any()
            else []
        )
        ids_by_word = {}
        for batch_start in range(0, len(alphabetic_words), self._WORDS_AT_ONCE):
            batch = alphabetic_words[batch_start : batch_start + self._WORDS_AT_ONCE]
            (packed,) = self._encode([" ".join(batch)])
            end_offsets = (
                4 * np.flatnonzero(self._ends_word.take(np.frombuffer(packed, "<u4")))
                + 4
            )
            if len(end_offsets) == len(batch):
                ids_by_word.update(
                    zip(
                        batch,
                        [
                            packed[start:end]
                            for start, end in pairwise([0, *end_offsets.tolist()])
                        ],
                    )
                )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._encode(remaining_words)))
        return list(map(ids_by_word.get, words))

    def _encode(self, texts: list[str]) -> list[bytes]:
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        id_lists = (
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]


def _concat_token_ids(packed: list[bytes]) -> EncodedTexts:
    return (
        np.frombuffer(b"".join(packed), "<u4"),
        np.fromiter(map(len, packed), np.int64, len(packed)) // 4,
    )


def _encode_distinct(
    texts: pa.Array, encode: Callable[[pa.Array], EncodedTexts]
) -> EncodedTexts:
    """Encode each distinct text once and map the results back to the input order."""
    dict_array = texts.dictionary_encode()
    (ids, counts), indices = (
        encode(dict_array.dictionary),
        dict_array.indices.to_numpy(),
    )
    starts = (np.cumsum(counts) - counts).take(indices)
    counts = counts.take(indices)
    return ids.take(concat_ranges(starts, counts)), counts


class _TokenFileWriter:
    """Streams ids to a token file, buffering only the index and the current partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes = [np.zeros(1, np.int64)]
        self._documents = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            counts,
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
        ]
        self._documents.append(
            np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write(full_blocks)

    def finish(self) -> tuple[int, int, int]:
        """Flush buffered ids, write the index and footer, and return the document, token and byte counts."""
        self._write(self._waiting)
        block_starts = np.cumsum(np.concatenate(self._block_sizes), dtype="<i8")
        documents = b"".join(self._documents)
        n_documents = len(documents) // _DOCUMENT_DTYPE.itemsize
        self._stream.write(block_starts.tobytes() + documents)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, n_documents, _MAGIC)
        )
        return n_documents, self.n_tokens, self._stream.tell()

    def _write(self, ids: np.ndarray) -> None:
        packed, sizes = patched_frames.encode_blocks(ids, self._percentile)
        self._stream.write(packed.tobytes())
        self._block_sizes.append(sizes)
