"""Passage deduplication with a sparse suffix array.

A *head* is an n-gram of `head_words` words. The *anchor* of a window of `min_words` words is the start
of its minimiser, the head with the smallest hash (Roberts et al., 2004). Identical windows are anchored
at the same word, so only the suffixes at anchors need sorting: about one in eighteen by default.

1. Heads are counted, and suffixes with a unique head are dropped.
2. The remaining suffixes are bucketed by head and sorted. Comparing neighbours extends the head match
   to the right, and comparing the reversed preceding text extends it to the left. Where the combined
   match reaches `min_words`, the later passage is a duplicate.
3. Hot heads, which are too frequent for one bucket, use an exact fallback: their windows are grouped by
   a 128-bit hash, which distributes distinct windows and combines identical ones before the shuffle.

Each suffix is truncated to the windows it anchors. Longer duplicates are assembled from the overlapping
matches of successive anchors.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, when

from rxspark.llm.batches import Batches, get_arrow_schema, batches_to_tuples
from rxspark.llm.blocks import BLOCK_BYTES, DocumentBlocks, merge_spans
from rxspark.llm.words import TokenizedTexts, concat_ranges
from rxspark.operators.skew import salted_join
from rxspark.runtime import ScratchSpace

_SPANS_SCHEMA = "block long, start int, end int"

# Per-block output for non-unique heads: suffixes to sort, windows to group, and spans already known to be duplicates.
_SCAN_RESULTS_SCHEMA = f"kind string, head long, low long, suffix binary, before binary, doc_id long, {_SPANS_SCHEMA}"

_LOCATION_COLUMNS = ("doc_id", "block", "start")
_SUFFIX_BATCH_SIZE = 20_000
_MAX_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int = 16,
    bucket_size: int = 1000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate passages of at least `min_words` words, keeping the first occurrence.

    A word is removed if it is in a window of `min_words` words that also starts earlier, either in a
    document with a smaller `doc_id` or in the same document. Returns each input row with the deduplicated
    `text`, `n_words`, `n_removed` and `removed_spans` (see `DocumentBlocks.cut`).

    Null text stays null and has zero words. A null `doc_id` sorts last, and ties on `doc_id` are broken
    by storage order. An empty table yields an empty result.
    Very long texts are never split; their block grows to fit.
    The remaining parameters only tune performance and never affect the result.
    """
    if not 1 <= head_words <= min_words:
        raise ValueError("head_words must be between 1 and min_words")
    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = DocumentBlocks(docs, scratch, block_bytes)
        doc_id_index = blocks.carried.position("doc_id")
        schema = get_arrow_schema(_SCAN_RESULTS_SCHEMA)

        def count_heads(block, rows, texts, side_input):
            heads, counts = np.unique(
                _Anchors(texts, min_words, head_words).heads, return_counts=True
            )
            return heads, np.full(len(heads), block), counts

        def find_candidates(block, rows, texts, side_input):
            anchors = _Anchors(texts, min_words, head_words)
            doc_ids = (
                rows.column(doc_id_index).cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
            )
            sortable_heads = side_input["sortable"].to_numpy()
            hot_heads = side_input["crowded"].to_numpy()
            parts = [
                anchors.suffixes(sortable_heads),
                *anchors.runs(hot_heads, doc_ids),
            ]
            for part in parts:
                part["doc_id"] = doc_ids[anchors.owners(part["start"])]
                part["block"] = np.full(len(part["start"]), block)
            return pa.concat_batches(
                [_build_null_padded_batch(part, schema) for part in parts]
            ).columns

        head_counts = scratch.table(
            blocks.scan(count_heads, "head long, block long, n long")
        )
        head_totals = scratch.table(
            head_counts.groupBy("head")
            .agg(F.sum("n").alias("total"), count("*").alias("blocks"))
            .filter("total > 1")
        )
        is_hot = col("total") > bucket_size
        heads_by_block = (
            salted_join(head_counts.drop("n"), head_totals, "head", "blocks")
            .groupBy("block")
            .agg(
                collect_list(when(~is_hot, col("head"))).alias("sortable"),
                collect_list(when(is_hot, col("head"))).alias("crowded"),
            )
        )
        candidates = scratch.table(
            blocks.scan(find_candidates, _SCAN_RESULTS_SCHEMA, heads_by_block)
        )
        duplicate_spans = (
            _find_repeated_spans(
                candidates.filter("kind = 'suffix'"), min_words, head_words
            )
            .unionByName(_find_duplicate_runs(candidates.filter("kind = 'run'")))
            .unionByName(
                candidates.filter("kind = 'span'").select("block", "start", "end")
            )
        )
        spans_by_block = scratch.keep(
            duplicate_spans.groupBy("block").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    return blocks.cut(
        lambda block, rows, texts, side_input: [
            field.to_numpy() for field in side_input["spans"].flatten()
        ],
        spans_by_block,
    )


class _Anchors:
    """The anchors of one block: their word `positions`, their hashed `heads`, and the windows each one anchors."""

    def __init__(self, texts: Sequence[bytes], min_words: int, head_words: int) -> None:
        self._texts = texts
        self._words = TokenizedTexts(texts)
        self._length = min_words
        starts = self._words.run_starts(min_words)
        head_starts = np.arange(max(0, self._words.bounds[-1] - head_words + 1))
        head_hashes = self._words.run_hashes(head_starts, head_words)
        # Pack the position into the low 32 bits so that ties on the hash resolve to the leftmost head.
        minimisers = _sliding_minimum(
            head_hashes >> 32 << 32 | head_starts.view(np.uint64),
            min_words - head_words + 1,
        )
        window_anchors = (minimisers[starts] & 0xFFFFFFFF).view(np.int64)
        first_indices = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        self.positions = window_anchors[first_indices]
        self.heads = head_hashes[self.positions].view(np.int64)
        self._first_run = starts[first_indices]
        self._n_runs = np.diff(first_indices, append=len(starts))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self._words.bounds, positions, side="right") - 1

    def suffixes(self, heads: np.ndarray) -> dict:
        """Return the suffix and the reversed left context of each anchor whose head is in `heads`.

        In both, every word is followed by exactly one space, so bytes that match up to a space are matching words.
        """
        mask = np.isin(self.heads, heads)
        joined_text = b" ".join(
            [b"", *filter(None, (b" ".join(text.split()) for text in self._texts)), b""]
        )
        space_offsets = np.flatnonzero(np.frombuffer(joined_text, np.uint8) == 0x20)
        starts = self._first_run[mask]
        anchors = self.positions[mask]
        ends = starts + self._n_runs[mask] - 1 + self._length
        start_offsets = space_offsets[starts].tolist()
        anchor_offsets = space_offsets[anchors].tolist()
        end_offsets = space_offsets[ends].tolist()
        return {
            "kind": ["suffix"] * len(anchors),
            "head": self.heads[mask],
            "suffix": [
                joined_text[anchor + 1 : end + 1]
                for anchor, end in zip(anchor_offsets, end_offsets)
            ],
            "before": [
                joined_text[start:anchor][::-1]
                for start, anchor in zip(start_offsets, anchor_offsets)
            ],
            "start": anchors,
        }

    def runs(self, heads: np.ndarray, doc_ids: np.ndarray) -> tuple[dict, dict]:
        """Deduplicate the block's windows anchored by `heads`, returning first occurrences and duplicate spans."""
        mask = np.isin(self.heads, heads)
        starts = concat_ranges(self._first_run[mask], self._n_runs[mask])
        high, low = (
            self._words.run_hashes(starts, self._length, lane).view(np.int64)
            for lane in (0, 1)
        )
        order = np.lexsort((starts, doc_ids[self.owners(starts)], low, high))
        starts, high, low = starts[order], high[order], low[order]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first_starts, (duplicate_starts, duplicate_ends) = starts[
            is_first
        ], merge_spans(starts[~is_first], starts[~is_first] + self._length)
        hashes = {"head": high[is_first], "low": low[is_first]}
        return (
            {
                "kind": ["run"] * len(first_starts),
                **hashes,
                "start": first_starts,
                "end": first_starts + self._length,
            },
            {
                "kind": ["span"] * len(duplicate_starts),
                "start": duplicate_starts,
                "end": duplicate_ends,
            },
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_null_padded_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(columns["start"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _find_repeated_spans(
    suffixes: DataFrame, min_words: int, head_words: int
) -> DataFrame:
    """Build the sparse suffix array, and return the duplicate span around each suffix's anchor, if any."""
    schema = get_arrow_schema(_SPANS_SCHEMA)

    def compare_suffixes(batches: Batches) -> Batches:
        for rows in _batch_by_bucket(batches):
            heads, right_contexts, left_contexts, *location_columns = zip(*rows)
            doc_ids, blocks, anchors = map(np.array, location_columns)
            corpus_order = np.lexsort((anchors, blocks, doc_ids))
            min_extension, max_extension = _left_extension_bounds(
                heads,
                right_contexts,
                left_contexts,
                corpus_order,
                min_words,
                head_words,
            )
            is_duplicate = max_extension >= 0
            span_bounds = (anchors - max_extension)[is_duplicate], (
                anchors - min_extension + min_words
            )[is_duplicate]
            yield pa.record_batch([blocks[is_duplicate], *span_bounds], schema=schema)

    buckets = suffixes.select(
        "head", "suffix", "before", *_LOCATION_COLUMNS
    ).repartition("head")
    return buckets.sortWithinPartitions("head", "suffix").mapInArrow(
        compare_suffixes, _SPANS_SCHEMA
    )


def _batch_by_bucket(batches: Batches) -> Iterator[list[tuple]]:
    rows = []
    for _, bucket in groupby(batches_to_tuples(batches), itemgetter(0)):
        rows.extend(bucket)
        if len(rows) >= _SUFFIX_BATCH_SIZE:
            yield rows
            rows = []
    if rows:
        yield rows


def _left_extension_bounds(
    heads: Sequence[int],
    right_contexts: Sequence[bytes],
    left_contexts: Sequence[bytes],
    corpus_order: np.ndarray,
    min_words: int,
    head_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum number of words a duplicate window extends left of each anchor, or -1 if none.

    A window that starts `extension` words before its anchor is shared by the suffixes that match that many
    words to the left and the rest of the window to the right. Matching suffixes are contiguous in each
    sort order, so a pair of group ids identifies the window and no two suffixes are compared twice.
    """
    n_rows = len(heads)
    left_order = np.array(
        sorted(range(n_rows), key=lambda row: (heads[row], left_contexts[row]))
    )
    right_lcp = _common_prefix_lengths(right_contexts)
    left_lcp = _common_prefix_lengths([left_contexts[row] for row in left_order])
    min_extension = np.full(n_rows, -1)
    max_extension = np.full(n_rows, -1)
    left_group_ids = np.empty(n_rows, np.int64)
    for extension in range(min_words - head_words + 1):
        left_group_ids[left_order] = np.cumsum(left_lcp < extension)
        window_ids = (
            np.cumsum(right_lcp < min_words - extension) * (n_rows + 1) + left_group_ids
        )
        is_duplicate = np.ones(n_rows, bool)
        is_duplicate[
            corpus_order[np.unique(window_ids[corpus_order], return_index=True)[1]]
        ] = False
        min_extension[is_duplicate & (min_extension < 0)] = extension
        max_extension[is_duplicate] = extension
    return min_extension, max_extension


def _common_prefix_lengths(texts: Sequence[bytes]) -> np.ndarray:
    """Return the length in words of the longest common prefix (LCP) of each text and its predecessor."""
    lengths = [0]
    for previous, current in zip(texts, texts[1:]):
        n_bytes = min(len(previous), len(current))
        differing_bits = (
            int.from_bytes(previous[:n_bytes]) ^ int.from_bytes(current[:n_bytes])
        ).bit_length()
        lengths.append(previous.count(b" ", 0, n_bytes - (differing_bits + 7) // 8))
    return np.array(lengths)


def _find_duplicate_runs(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. The anti join is keyed on location to avoid hot keys."""
    first_occurrences = windows.groupBy("head", "low").agg(
        F.min(struct(*_LOCATION_COLUMNS)).alias("place")
    )
    first_locations = first_occurrences.select("place.block", "place.start")
    return windows.select("block", "start", "end").join(
        first_locations, ["block", "start"], "left_anti"
    )
