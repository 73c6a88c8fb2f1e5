"""Ragged array helpers for use in tasks, backed by Arrow binary arrays to avoid a Python object per value."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment delimited by `offsets`, without copying `items`."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def from_binary_array(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items of a binary or string array, and each value's offset. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    itemsize = np.dtype(dtype).itemsize
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(
            data or b"", dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
        ),
        (offsets - offsets[0]) // itemsize,
    )


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each segment delimited by `offsets`."""
    data, byte_offsets = from_binary_array(values)
    return to_binary_array(data, byte_offsets[offsets])


def split_words(
    text: bytes, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split `text` on any byte in `separators`, and return the non-empty words and their start offsets."""
    in_word = ~bytes_isin(text, separators)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return (
        to_binary_array(
            np.frombuffer(text.translate(None, separators), np.uint8),
            lengths_to_offsets(np.diff(boundaries)[::2]),
        ),
        boundaries[::2],
    )


def bytes_isin(text: bytes, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in `text` that are in `byte_set`."""
    return np.frombuffer(
        text.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


class BatchCache:
    """Per-key memoisation for a vectorised function of binary keys.

    Entries are never evicted, and none are added beyond `max_bytes`: frequent keys tend to appear
    early, and uncached keys are still computed only once per call.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], Mapping[str, object]],
        max_bytes: int = 24 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._results = []

    def __call__(self, keys: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return a batch of results and each key's row index in that batch."""
        n_cached = len(self._keys)
        dict_encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        results = pa.concat_batches(
            [
                *self._results,
                pa.record_batch(self._compute(dict_encoded.dictionary[n_cached:])),
            ]
        )
        if dict_encoded.dictionary.nbytes + results.nbytes <= self._max_bytes:
            self._keys, self._results = dict_encoded.dictionary, [results]
        return results, dict_encoded.indices[n_cached:].to_numpy()
