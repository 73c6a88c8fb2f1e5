"""Substring deduplication with a count-min sketch prefilter.

1. Each block of the corpus builds a sketch of its windows, and the sketches are merged. The sketch is
   sharded by hash and the shard count grows with the corpus, so the error rate is constant at any scale
   and no machine ever holds more than a shard.
2. A count-min sketch never underestimates, so a window with an estimated count of one is unique. Only the
   remaining candidates are grouped, by a 128-bit hash of their words, to eliminate false positives.
3. The words covered by the confirmed duplicate windows are removed.

The prefilter shuffles four bytes per window, compared with about thirty for grouping. It also shuffles a row
per *partial sketch*: one block's keys in one shard. These shrink as the corpus grows, so they are processed
in batches. Beyond a terabyte, use larger blocks and shards so that row overhead does not outweigh the keys.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from rxspark.llm.batches import Batches, slice_batches
from rxspark.llm.blocks import BLOCK_BYTES, DocumentBlocks
from rxspark.llm.words import TokenizedTexts, concat_ranges
from rxspark.runtime import ScratchSpace, get_shuffle_partitions

_SKETCHES_SCHEMA = "shard long, block long, keys binary, repeated binary"
_ESTIMATES_SCHEMA = "block long, shard long, n_keys long, repeated binary"


class CountMinSketch:
    """A count-min sketch of 32-bit keys. Counters saturate at two, which is enough to detect duplicates."""

    # Odd multipliers for multiply-shift hashing, one for each row of counters.
    _ROW_HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

    def __init__(self, width: int) -> None:
        self._bits = min(32, max(1, (width - 1).bit_length()))
        self._rows = np.zeros((len(self._ROW_HASHES), 1 << self._bits), np.uint8)

    def merge(self, keys: np.ndarray, is_repeated: np.ndarray) -> None:
        """Merge in sparse sketches, given as their concatenated keys and a mask of the keys seen more than once."""
        for row, columns in self._cells(keys):
            sorted_columns = np.sort(columns)
            row[sorted_columns] = np.minimum(row[sorted_columns] + 1, 2)
            row[sorted_columns[1:][sorted_columns[1:] == sorted_columns[:-1]]] = 2
            row[columns[is_repeated]] = 2

    def is_repeated(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys with an estimated count above one."""
        return (
            np.minimum.reduce([row.take(columns) for row, columns in self._cells(keys)])
            > 1
        )

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, multiplier in zip(self._rows, self._ROW_HASHES):
            yield row, (keys * np.uint32(multiplier)) >> (32 - self._bits)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    counters_per_window: float = 4.0,
    shard_windows: int = 2_000_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once in the corpus.

    All occurrences are removed, even within one document, and duplicates are detected on the original text. Returns
    each input row with the deduplicated `text`, `n_words`, `n_removed` and `removed_spans` (see `DocumentBlocks.cut`).

    Null text stays null and has zero words. Rows are identified by position, so `doc_id` may be null, and
    identical rows count as duplicates of each other. An empty table yields an empty result. The remaining
    parameters size the sketch and the tasks, and never affect the result. Very long texts are never
    split; their block grows to fit.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        blocks = DocumentBlocks(docs, scratch, block_bytes)
        n_words = blocks.count_words()
        n_shards = max(get_shuffle_partitions(spark), n_words // shard_windows + 1)
        width = int(counters_per_window * n_words / n_shards)

        def build_sketches(block, rows, texts, side_input):
            addresses, counts = np.unique(
                _HashedWindows(texts, window_words).addresses(n_shards),
                return_counts=True,
            )
            shard_ids, key_counts = np.unique(addresses >> 32, return_counts=True)
            keys = _split(addresses.astype("<u4"), 4 * key_counts)
            return (
                shard_ids.astype(np.int64),
                np.full(len(shard_ids), block),
                keys,
                _pack_bitmaps(counts > 1, key_counts),
            )

        def find_candidates(block, rows, texts, side_input):
            windows = _HashedWindows(texts, window_words)
            is_candidate = windows.estimated_repeated(n_shards, side_input["estimates"])
            hashes = (lane[is_candidate].view(np.int64) for lane in windows.hashes)
            return (
                *hashes,
                np.full(is_candidate.sum(), block),
                windows.starts[is_candidate].astype(np.int32),
            )

        def find_duplicate_spans(block, rows, texts, side_input):
            windows = _HashedWindows(texts, window_words)
            starts = windows.starts[
                windows.estimated_repeated(n_shards, side_input["estimates"])
            ]
            starts = starts[~np.isin(starts, side_input["cleared"].to_numpy())]
            return starts, starts + window_words

        estimates = scratch.keep(
            _merge_and_estimate(blocks.scan(build_sketches, _SKETCHES_SCHEMA), width)
        )
        false_positives = scratch.keep(
            _find_false_positives(
                blocks.scan(
                    find_candidates,
                    "high long, low long, block long, start int",
                    estimates,
                )
            )
        )
    return blocks.cut(
        find_duplicate_spans,
        estimates.join(false_positives.hint("merge"), "block", "left"),
    )


class _HashedWindows:
    """The windows of one block: their start positions and the two 64-bit halves of their hashes."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        words = TokenizedTexts(texts)
        self.starts = words.run_starts(length)
        self.hashes = [words.run_hashes(self.starts, length, lane) for lane in (0, 1)]

    def addresses(self, n_shards: int) -> np.ndarray:
        """Return each window's sketch address: the shard id in the high 32 bits and the key in the low 32 bits."""
        return (self.hashes[0] % n_shards << 32) | (self.hashes[1] >> 32)

    def estimated_repeated(self, n_shards: int, estimates: pa.Array) -> np.ndarray:
        """Return a mask of the windows estimated to repeat. `estimates` has one bit per distinct address, in order."""
        flags = _unpack_bitmaps(
            estimates.field("repeated"), estimates.field("n_keys").to_numpy()
        )
        return flags[np.unique(self.addresses(n_shards), return_inverse=True)[1]]


def _split(data: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
    """Split an array's buffer into binary values with the given byte lengths."""
    offsets = np.cumulative_sum(n_bytes, dtype=np.int32, include_initial=True)
    return pa.Array.from_buffers(
        pa.binary(), len(n_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat_binary(values: pa.Array) -> bytes:
    """Concatenate binary values into a single bytes object."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_py()


def _pack_bitmaps(flags: np.ndarray, bit_counts: np.ndarray) -> pa.Array:
    """Pack boolean flags into byte-aligned bitmaps with the given bit counts."""
    positions, n_bytes = _bit_positions(bit_counts)
    padded = np.zeros(8 * n_bytes.sum(), bool)
    padded[positions] = flags
    return _split(np.packbits(padded), n_bytes)


def _unpack_bitmaps(bitmaps: pa.Array, bit_counts: np.ndarray) -> np.ndarray:
    """Unpack bitmaps with the given bit counts into a flat boolean array."""
    return (
        np.unpackbits(np.frombuffer(_concat_binary(bitmaps), np.uint8))
        .view(bool)
        .take(_bit_positions(bit_counts)[0])
    )


def _bit_positions(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_bytes = (bit_counts + 7) // 8
    return concat_ranges(8 * (np.cumsum(n_bytes) - n_bytes), bit_counts), n_bytes


def _concat_keys(sketches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of a batch of partial sketches, and the key count of each sketch."""
    key_counts = pc.binary_length(sketches["keys"]).to_numpy().astype(np.int64) // 4
    return np.frombuffer(_concat_binary(sketches["keys"]), "<u4"), key_counts


def _slice_by_shard(batches: Batches) -> Batches:
    """Slice partial sketches, sorted by shard, into size-bounded batches that each cover a single shard."""
    for batch in slice_batches(batches, "keys"):
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries.tolist()))


def _estimate_repeats(batches: Batches, width: int) -> Batches:
    """Merge partial sketches, sorted by shard, and yield for each a bitmap of its keys that are estimated to repeat."""

    def emit_estimates(sketches: pa.RecordBatch, merged: CountMinSketch) -> Batches:
        if sketches.num_rows:
            keys, key_counts = _concat_keys(sketches)
            columns = [
                sketches["block"],
                sketches["shard"],
                key_counts,
                _pack_bitmaps(merged.is_repeated(keys), key_counts),
            ]
            yield pa.record_batch(
                columns, names=["block", "shard", "n_keys", "repeated"]
            )

    for _, shard_batches in groupby(
        _slice_by_shard(batches), lambda sketches: sketches["shard"][0].as_py()
    ):
        merged, pending = CountMinSketch(width), []
        for sketches in shard_batches:
            keys, key_counts = _concat_keys(sketches)
            merged.merge(keys, _unpack_bitmaps(sketches["repeated"], key_counts))
            # Counts only increase, so only sketches with a new key need buffering, and hot windows do not accumulate.
            is_final = np.logical_and.reduceat(
                merged.is_repeated(keys), np.cumsum(key_counts) - key_counts
            )
            yield from emit_estimates(sketches.filter(is_final), merged)
            if not is_final.all():
                pending.append(sketches.filter(~is_final))
        for sketches in pending:
            yield from emit_estimates(sketches, merged)


def _merge_and_estimate(sketches: DataFrame, width: int) -> DataFrame:
    """Merge the sketches of each shard, and return per-block bitmaps of the keys that are estimated to repeat."""
    by_shard = sketches.repartition("shard").sortWithinPartitions("shard")
    estimates = by_shard.mapInArrow(
        lambda batches: _estimate_repeats(batches, width), _ESTIMATES_SCHEMA
    )
    sorted_estimates = sort_array(collect_list(struct("shard", "n_keys", "repeated")))
    return estimates.groupBy("block").agg(sorted_estimates.alias("estimates"))


def _find_false_positives(candidates: DataFrame) -> DataFrame:
    """Return, per block, the start positions of candidate windows that occur only once.

    Finding false positives rather than true duplicates avoids a join: partial aggregation reduces
    each window to one row per task, however often it occurs.
    """
    window_counts = candidates.groupBy("high", "low").agg(
        count("*").alias("n"),
        F.min("block").alias("block"),
        F.min("start").alias("start"),
    )
    return (
        window_counts.filter("n = 1")
        .groupBy("block")
        .agg(collect_list("start").alias("cleared"))
    )
