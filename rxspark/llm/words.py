"""Word and n-gram helpers: Spark column expressions, and hash arrays for use inside tasks."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

# Matches the same words as `bytes.split()` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def extract_words(text: Column | str) -> Column:
    """Return the words of a text, or an empty array if it is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words of a text."""
    return size(extract_words(text)).cast("long")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumsum([0, *lengths], dtype=np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


class TokenizedTexts:
    """Concatenated word hashes for a batch of texts. Text `t` spans positions `bounds[t]` to `bounds[t + 1]`."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        digests = [
            b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts
        ]
        self.bounds = lengths_to_offsets(len(digest) // 16 for digest in digests)
        self._lanes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start position of every n-gram of `length` words that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def run_hashes(
        self, starts: np.ndarray, length: int | np.ndarray, lane: int = 0
    ) -> np.ndarray:
        """Return 64-bit hashes of the n-grams of `length` words at `starts`. Lanes 0 and 1 are independent.

        This is a polynomial rolling hash over the word hashes, computed from prefix sums, so its cost
        does not depend on `length`.
        """
        hashes = self._lanes[lane]
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN, -1, 2**64), np.uint64)
        )
        return mix_hash64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingle_sets(self, length: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text of 1 to `length` words has one shingle."""
        word_counts = np.diff(self.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - length + 1, 1), 0
        )
        hashes = self.run_hashes(
            concat_ranges(self.bounds[:-1], shingle_counts),
            np.repeat(np.minimum(word_counts, length), shingle_counts),
        )
        offsets = lengths_to_offsets(shingle_counts)
        return [distinct(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
