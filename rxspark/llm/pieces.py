"""SentencePiece encoding by unigram Viterbi search, and decoding.

See Kudo, "Subword Regularization" (ACL 2018). Each text is segmented into the pieces with the highest
total log score. The sentencepiece library is only used to read the model file. Texts are not normalised:
one leading space is added, spaces match the space marker in the pieces, and out-of-vocabulary characters
use byte fallback. Encoding is therefore lossless for every valid text, even one that contains the marker.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rxspark.llm import double_array
from rxspark.llm.batches import add_computed_columns, to_utf8_bytes, well_formed
from rxspark.llm.words import lengths_to_offsets, concat_ranges

SPACE_MARKER = "\u2581"

# Match the sentencepiece library: the unknown piece's decoded text, and its penalty below the minimum score.
_UNKNOWN_TEXT = " \u2047 "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: each id's surface form and log score, the 256 byte fallback ids, and a trie of the other pieces."""

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: double_array.DoubleArrayTrie
    spans_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Each distinct word is segmented only once, unless a piece spans words."""
        prefixed_texts = [
            b" " + text if text else b"" for text in to_utf8_bytes(well_formed(texts))
        ]
        text_offsets = lengths_to_offsets(map(len, prefixed_texts))
        data = b"".join(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_space = np.frombuffer(data, np.uint8) == 0x20
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, id_offsets = self._search(*_get_binary_buffers(words.dictionary))
        word_indices = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_indices]
        offsets = np.cumulative_sum(lengths, include_initial=True)[
            np.searchsorted(boundaries, text_offsets)
        ]
        flat_ids = ids[concat_ranges(id_offsets[word_indices], lengths)]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_ids, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 bytes are replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.surfaces) - 1
        data, offsets = _get_binary_buffers(
            self.surfaces.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
            )
        )
        offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        texts = [
            data[start:end].tobytes().removeprefix(b" ")
            for start, end in zip(offsets, offsets[1:])
        ]
        is_null = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.string(), mask=is_null
        )

    def _search(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words delimited by `offsets`, and return the flattened piece ids and their per-word offsets."""
        labels = np.insert(data.astype(np.int32), offsets, double_array.END_OF_KEY)
        starts, ends, ids, scores = self._lattice(labels)
        path = _viterbi_path(starts, ends, scores, len(labels))
        return ids[path], np.searchsorted(
            starts[path], offsets + np.arange(len(offsets))
        )

    def _lattice(self, labels: np.ndarray) -> list[np.ndarray]:
        """Build the lattice arcs: the start, end, id and score of every matching piece and fallback byte."""
        is_lead_byte = (labels & 0xC0) != 0x80
        char_starts = np.flatnonzero(is_lead_byte).astype(np.int32)
        arcs = []
        has_piece = labels == double_array.END_OF_KEY
        for length, starts, ids in double_array.matches(self.trie, labels, char_starts):
            arcs.append((starts, starts + length, ids, self.scores.take(ids)))
            if length <= 4:
                has_piece[starts[_utf8_char_lengths(labels[starts]) == length]] = True
        is_oov = ~has_piece[char_starts]
        fallback_starts = concat_ranges(
            char_starts[is_oov], np.diff(char_starts, append=len(labels))[is_oov]
        ).astype(np.int32)
        penalty = np.where(
            is_lead_byte[fallback_starts], self.scores.min() - _UNKNOWN_PENALTY, 0.0
        )
        arcs.append(
            (
                fallback_starts,
                fallback_starts + 1,
                self.byte_ids[labels[fallback_starts]],
                penalty,
            )
        )
        return [np.concatenate(column) for column in zip(*arcs)]


def load_piece_model(path: str, scores_are_ranks: bool = False) -> PieceModel:
    """Load a SentencePiece model, which must have byte fallback.

    Unigram model scores are log probabilities, whereas BPE model scores only rank the pieces.
    Set `scores_are_ranks` to convert ranks to log probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    surfaces, pieces, byte_ids = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(
                _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
            )
        else:
            surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
            if not processor.is_unused(piece_id):
                pieces[surfaces[-1]] = piece_id
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
    )
    if scores_are_ranks:
        ranked_ids = sorted(pieces.values(), key=lambda piece_id: -scores[piece_id])
        zipf_weights = 1 / np.arange(1, len(ranked_ids) + 1)
        scores[ranked_ids] = np.log(zipf_weights / zipf_weights.sum())
    return build_piece_model(
        surfaces, scores, pieces, [byte_ids[byte] for byte in range(256)]
    )


def build_piece_model(
    surfaces: list[bytes],
    scores: np.ndarray,
    pieces: dict[bytes, int],
    byte_ids: list[int],
) -> PieceModel:
    """Build a model from per-id surface forms and scores, the matchable pieces, and the byte fallback ids."""
    surface_array = pa.array([*surfaces, _UNKNOWN_TEXT.encode()], pa.large_binary())
    spans_words = any(b" " in piece.lstrip(b" ") for piece in pieces)
    return PieceModel(
        surface_array,
        scores,
        np.array(byte_ids, np.int32),
        double_array.build(pieces),
        spans_words,
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Replace `text` with `piece_ids`, without a shuffle. `verify` adds `round_trip`: whether they decode to the text.

    Null text yields null ids and empty text yields an empty array; long texts are never truncated. Rows
    are encoded independently, so null or duplicate document ids and empty tables pass through. Duplicate
    texts in the same batch, as produced by source mixing, are encoded once.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        dict_encoded = pc.dictionary_encode(texts, null_encoding="encode")
        ids = model.encode(dict_encoded.dictionary)
        columns = (
            [ids, pc.equal(model.decode(ids), dict_encoded.dictionary).fill_null(True)]
            if verify
            else [ids]
        )
        return [column.take(dict_encoded.indices) for column in columns]

    added_schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return add_computed_columns(
        docs, "text", added_schema, lambda: encode_batch, consume=True
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `piece_ids` with the decoded `text`. A null array yields null text.

    Control ids decode to an empty string. The unknown id, null ids and out-of-range ids decode to U+2047.
    """
    return add_computed_columns(
        df,
        "piece_ids",
        "text string",
        lambda: lambda ids: [model.decode(ids)],
        consume=True,
    )


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a newly created (unsliced) large-binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _utf8_char_lengths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return the arcs on the best paths through a lattice, in order. Ties prefer the longer last piece.

    Positions that no arc crosses split the lattice into independent segments. Step `n` relaxes the arcs
    leaving the `n`-th position of every segment at once, which is safe because their ends are distinct.
    """
    n_crossing = np.cumsum(
        np.bincount(starts + 1, minlength=n_positions)
        - np.bincount(ends, minlength=n_positions)
    )
    is_boundary = n_crossing == 0
    positions = np.arange(n_positions)
    steps = (positions - np.maximum.accumulate(np.where(is_boundary, positions, 0)))[
        starts
    ]
    arcs_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    best_scores = np.full(n_positions, -np.inf)
    backpointers = np.full(n_positions, -1)
    for step, arcs in enumerate(
        np.split(arcs_by_step, np.cumsum(np.bincount(steps))[:-1])
    ):
        path_scores = scores[arcs] + (best_scores[starts[arcs]] if step else 0)
        targets = ends[arcs]
        improved = np.flatnonzero(path_scores > best_scores[targets])
        best_scores[targets[improved]], backpointers[targets[improved]] = (
            path_scores[improved],
            arcs[improved],
        )

    on_path = np.zeros(n_positions, bool)
    frontier = np.flatnonzero(is_boundary & (backpointers >= 0))
    while len(frontier):
        on_path[frontier] = True
        frontier = starts[backpointers[frontier]]
        frontier = frontier[~is_boundary[frontier]]
    return backpointers[on_path]
