"""Encode texts with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Encoding is delegated to the respective libraries. If neither tokenizer can produce a token that spans
a word boundary, each distinct word is encoded only once, which gives the same ids as encoding the full text.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxspark.llm.batches import to_utf8_bytes, well_formed
from rxspark.llm.pieces import SPACE_MARKER
from rxspark.llm.ragged import (
    BatchCache,
    lengths_to_offsets,
    concat_segments,
    to_binary_array,
    sum_segments,
    from_binary_array,
)

# Passing this many words to the tokenizers at a time halves the encoding cost.
_WORDS_PER_CALL = 12

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

EncodeFn = Callable[[list[str]], list[list[int]]]


class TokenTable:
    """Lookup table from token id to its bytes, its byte length and whether it starts with a space."""

    def __init__(self, surfaces: list[bytes]) -> None:
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.fromiter(map(len, surfaces), np.int32)
        self.is_marked = np.array([surface.startswith(b" ") for surface in surfaces])

    def __len__(self) -> int:
        return len(self.lengths)


class TokenizerPair:
    """Two tokenizers, loaded from files that only the current process needs to access.

    Ids are stored as little-endian integers of `id_type`, whose maximum value is never a valid id.
    """

    def __init__(self, byte_level_path: str, piece_model_path: str) -> None:
        config = json.loads(Path(byte_level_path).read_text(encoding="utf-8"))
        if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{byte_level_path} is not a byte-level tokenizer")
        self._tokenizer = Tokenizer.from_file(byte_level_path)
        self._model = SentencePieceProcessor(piece_model_path)
        pieces = [
            _piece_to_bytes(self._model, piece_id)
            for piece_id in range(len(self._model))
        ]
        self.a = TokenTable(_decode_byte_level_vocab(self._tokenizer))
        self.b = TokenTable(pieces)
        self._known_words = BatchCache(self._encode_new)
        self.id_type = np.dtype(
            "<u2" if max(len(self.a), len(self.b)) < 1 << 16 else "<u4"
        )
        self._by_words = (
            config["pre_tokenizer"].get("use_regex", True)
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and not any(re.search(b"[^ ] ", piece) for piece in pieces)
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ids from A and B for each text prefixed with a space, treating special tokens as plain text.

        Texts that are null, empty, or do not round-trip through both tokenizers get no ids.
        """
        prefixed_texts = [
            b" " + text if text else b"" for text in to_utf8_bytes(well_formed(texts))
        ]
        data, text_offsets = from_binary_array(
            pa.array(prefixed_texts, pa.large_binary())
        )
        is_boundary = self._is_word_start(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        (cached, indices), bounds = self._known_words(
            to_binary_array(data, word_offsets)
        ), np.searchsorted(word_offsets, text_offsets)
        is_lossless = (
            sum_segments(cached["faults"].to_numpy().take(indices), bounds) == 0
        )
        indices, bounds = indices[
            is_lossless.repeat(np.diff(bounds))
        ], lengths_to_offsets(np.diff(bounds) * is_lossless)
        return [concat_segments(cached[side].take(indices), bounds) for side in "ab"]

    def _is_word_start(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets (including the end) of single spaces that are token boundaries in A and B."""
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_words:
            single_spaces = (
                np.flatnonzero(
                    (data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[2:] > 0x20)
                )
                + 1
            )
            is_start[single_spaces] = np.isin(
                data[single_spaces + 1], _WHITE_SPACE_LEAD_BYTES, invert=True
            )
        return is_start

    def _encode_new(self, words: pa.Array) -> dict[str, object]:
        a_ids, a_failed = self._encode_words(words, self._by_a, self.a)
        b_ids, b_failed = self._encode_words(words, self._by_b, self.b)
        return {"a": a_ids, "b": b_ids, "faults": (a_failed | b_failed).view(np.uint8)}

    def _by_a(self, texts: list[str]) -> list[list[int]]:
        # Each task has one core, so the library's own threads would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        return [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _by_b(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def _encode_words(
        self, words: pa.Array, encode: EncodeFn, token_table: TokenTable
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each word's ids and a mask of the words that fail to round-trip."""

        def encode_and_verify(
            texts: pa.Array,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            encoded = encode(texts.view(pa.large_string()).to_pylist())
            ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
            offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            decoded = concat_segments(token_table.surfaces.take(ids), offsets)
            return (
                ids,
                offsets,
                pc.not_equal(decoded, texts).to_numpy(zero_copy_only=False),
            )

        data, word_offsets = from_binary_array(words)
        is_chunk_start = ~self._is_word_start(data)[word_offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _, failed = encode_and_verify(
            to_binary_array(data, word_offsets[is_chunk_start])
        )
        if failed.any():
            ids, offsets, failed = encode_and_verify(words)
            return to_binary_array(ids, offsets), failed
        return to_binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_table.lengths.take(ids)), word_offsets
            ),
        ), np.zeros(len(words), bool)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Decode a byte-level vocabulary: visible Latin-1 bytes map to themselves, the rest to code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {chr(byte): bytes([byte]) for byte in range(256)}
    char_to_byte |= {
        chr(256 + index): bytes([byte]) for index, byte in enumerate(remapped_bytes)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )
