"""Token alignment between two tokenizers, for cross-vocabulary distillation or model transfer.

Each text is first fully encoded by both tokenizers. An *anchor* is a byte offset, verified from token
lengths, at which both tokenizers end one token and start a space-marked token. Anchors split the two
id sequences into windows that can be aligned independently. Most windows are common words, so the
alignment of each distinct pair of id tuples is computed once and cached.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from rxspark.llm.batches import (
    Batches,
    add_computed_columns,
    get_arrow_schema,
    share,
    slice_batches,
)
from rxspark.llm.ragged import (
    BatchCache,
    lengths_to_offsets,
    concat_segments,
    to_binary_array,
    sum_segments,
    from_binary_array,
)
from rxspark.llm.tallies import KeyCounts, is_top_within_budget, aggregate_counts
from rxspark.llm.token_pairs import TokenizerPair
from rxspark.runtime import ScratchSpace

# Broadcast the counts of at most this many of the most frequent id pairs. The rest are looked up with a join.
MAX_BROADCAST_PAIRS = 1 << 21

_SLICE_BYTES = 2 << 20
_TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNMENT_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _TOTAL_COLUMNS), "groups string"]
)

# An id pair is packed into one long, with tokenizer B's id in this many low bits.
_ID_BITS = 32
_PAIR_COUNTS_SCHEMA = "pair long, count long"

# Delimiters in `groups`: between ids of one tokenizer, between the two tokenizers, and between groups.
_SEPARATORS = ",|;"


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Align the two tokenizations of each full text and score its links by corpus frequency.

    Tokens are split into groups at the boundaries both tokenizers share, and two tokens are linked if
    their byte ranges overlap. Returns `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, `n_links`,
    `n_best` (links whose id pair is the most frequent for its B id, including ties), `count_sum` (the
    sum of the corpus counts of its links' id pairs) and the ids as `groups`, such as `1,2|3;4|5,6`.

    Texts that are null, empty or not encodable by either tokenizer get zero counts and no groups. Every
    input row is counted and produces one output row, even if its `doc_id` is null or duplicated. Other
    columns are ignored, and empty input gives an empty result. `broadcast_pairs` never affects the result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        encoded_df = scratch.keep(
            _encode(docs, tokenizers).withColumn("row", monotonically_increasing_id())
        )
        # Each window partition (one B id) is bounded by the size of A's vocabulary.
        max_count = F.max("count").over(
            Window.partitionBy(col("pair") % (1 << _ID_BITS))
        )
        counts_df = scratch.table(
            _count_pairs(encoded_df, tokenizers).withColumn(
                "is_best", col("count") == max_count
            )
        )
        is_common = is_top_within_budget(counts_df, lit(1), broadcast_pairs)
        common_pairs = counts_df.filter(is_common).toArrow().sort_by("pair")
        aligner_bc = share(
            docs.sparkSession,
            _AlignmentSummarizer(
                tokenizers, *(column.to_numpy() for column in common_pairs)
            ),
        )
        if (rare_df := counts_df.filter(~is_common)).isEmpty():
            encoded_df = encoded_df.withColumns(
                {"rare_best": lit(0), "rare_sum": lit(0)}
            )
        else:
            rare_aggs = count_if("is_best").alias("rare_best"), F.sum("count").alias(
                "rare_sum"
            )
            links_df = _map_token_ids(
                encoded_df,
                "pairs array<long>",
                lambda *ids: aligner_bc.value.rare_links(*ids),
            )
            links_df = links_df.select("row", explode("pairs").alias("pair"))
            encoded_df = encoded_df.join(
                scratch.keep(
                    links_df.join(rare_df, "pair").groupBy("row").agg(*rare_aggs)
                ),
                "row",
                "left",
            )
    aligned_df = _map_token_ids(
        encoded_df, _ALIGNMENT_SCHEMA, lambda *ids: aligner_bc.value.align(*ids)
    )
    n_best = expr("n_best + coalesce(rare_best, 0)")
    count_sum = expr("count_sum + coalesce(rare_sum, 0)")
    return aligned_df.withColumns({"n_best": n_best, "count_sum": count_sum}).select(
        "doc_id", *_TOTAL_COLUMNS, "groups"
    )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the translation table of a corpus: the `count` of links between each `id_a` and `id_b`."""
    counts_df = _count_pairs(_encode(docs, tokenizers), tokenizers)
    return counts_df.selectExpr(
        f"int(pair >> {_ID_BITS}) AS id_a",
        f"int(pair % {1 << _ID_BITS}) AS id_b",
        "count",
    )


def _encode(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    tokenizers_bc = share(docs.sparkSession, tokenizers)
    added_ddl = "ids_a binary, ids_b binary"
    return add_computed_columns(
        docs.select("doc_id", "text"),
        "text",
        added_ddl,
        lambda: tokenizers_bc.value.encode,
        consume=True,
    )


def _count_pairs(encoded_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    aligner_bc = share(encoded_df.sparkSession, _WindowAligner(tokenizers))
    schema = get_arrow_schema(_PAIR_COUNTS_SCHEMA)

    def count_partition(batches: Batches) -> Batches:
        batch_counts = (
            aligner_bc.value.tally(*batch.columns)
            for batch in slice_batches(batches, "ids_a", _SLICE_BYTES)
        )
        return (
            pa.record_batch(list(counts), schema=schema)
            for counts in aggregate_counts(batch_counts)
        )

    partial_counts_df = encoded_df.select("ids_a", "ids_b").mapInArrow(
        count_partition, _PAIR_COUNTS_SCHEMA
    )
    return partial_counts_df.groupBy("pair").agg(F.sum("count").alias("count"))


def _map_token_ids(
    encoded_df: DataFrame, added_ddl: str, compute: Callable[[pa.Array, pa.Array], list]
) -> DataFrame:
    """Replace `ids_a` and `ids_b` with the columns in `added_ddl`, which `compute` derives from them."""
    passthrough_schema = encoded_df.drop("ids_a", "ids_b").schema.toNullable()
    schema = get_arrow_schema(
        output_ddl := f"{passthrough_schema.toDDL()}, {added_ddl}"
    )

    def map_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids_a", _SLICE_BYTES):
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *compute(batch["ids_a"], batch["ids_b"]),
            ]
            yield pa.record_batch(columns, schema=schema)

    return encoded_df.mapInArrow(map_partition, output_ddl)


class _Alignment(NamedTuple):
    """Concatenated windows: each tokenizer's ids, each link's two token indices, and each window's link offset."""

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    edges: np.ndarray

    def pairs(self) -> np.ndarray:
        """Return the packed id pair of each link."""
        return self.a.take(self.link_a).astype(np.int64) << _ID_BITS | self.b.take(
            self.link_b
        )


class _WindowAligner:
    """Splits texts into windows at their anchors and aligns each window."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._sides = (tokenizers.a, tokenizers.b)
        self._id_type = tokenizers.id_type
        self._no_id, self._links = np.iinfo(self._id_type).max, BatchCache(self._link)

    def tally(self, ids_a: pa.Array, ids_b: pa.Array) -> KeyCounts:
        """Return the linked id pairs in a batch of texts, with their counts."""
        cached, cache_indices = self._links(self._split(ids_a, ids_b)[0])
        window_counts = np.bincount(cache_indices)
        pairs, offsets = from_binary_array(
            cached["pairs"].take(used_indices := np.flatnonzero(window_counts)),
            np.int64,
        )
        return pa.array(pairs), window_counts[used_indices].repeat(np.diff(offsets))

    def _link(self, windows: pa.Array) -> dict[str, object]:
        alignment = self._align(windows)
        return {"pairs": to_binary_array(alignment.pairs(), alignment.edges)}

    def _split(self, ids_a: pa.Array, ids_b: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a batch's windows, each as two sentinel-terminated id tuples, and each text's window offset."""
        sides, is_anchor = [], True
        for packed_ids, vocab in zip((ids_a, ids_b), self._sides):
            ids, text_offsets = from_binary_array(packed_ids, self._id_type)
            is_word_start = np.append(vocab.is_marked.take(ids), True)
            is_word_start[text_offsets] = True
            word_starts = np.flatnonzero(is_word_start)
            byte_offsets = lengths_to_offsets(vocab.lengths.take(ids)).take(word_starts)
            is_word_boundary = np.zeros(byte_offsets[-1] + 1, bool)
            is_word_boundary[byte_offsets] = True
            is_anchor &= is_word_boundary
            sides.append((ids, word_starts, byte_offsets))
        split_points = [
            word_starts[is_anchor.take(byte_offsets)]
            for _, word_starts, byte_offsets in sides
        ]
        id_tuples = [
            to_binary_array(ids, offsets)
            for (ids, *_), offsets in zip(sides, split_points)
        ]
        empty, sentinel = (
            pa.scalar(value, pa.large_binary())
            for value in (b"", b"\xff" * self._id_type.itemsize)
        )
        return pc.binary_join_element_wise(
            *id_tuples, empty, sentinel
        ), np.searchsorted(split_points[-1], text_offsets)

    def _align(self, windows: pa.Array) -> _Alignment:
        """Link the tokens in each window. Every offset where a token of either tokenizer ends terminates exactly one link."""
        flat_ids, _ = from_binary_array(windows, self._id_type)
        is_sentinel = flat_ids == self._no_id
        in_b = np.cumsum(is_sentinel) % 2 == 1
        a = flat_ids[~is_sentinel & ~in_b]
        b = flat_ids[~is_sentinel & in_b]
        offsets_a, offsets_b = (
            lengths_to_offsets(vocab.lengths.take(ids))
            for vocab, ids in zip(self._sides, (a, b))
        )
        boundary_flags = np.zeros(offsets_a[-1] + 1, np.uint8)
        boundary_flags[offsets_a] |= 1
        boundary_flags[offsets_b] |= 2
        boundaries = np.flatnonzero(boundary_flags)
        start_flags = boundary_flags.take(boundaries[:-1])
        window_offsets = lengths_to_offsets(
            np.diff(np.flatnonzero(is_sentinel), prepend=-1)[::2] - 1
        )
        link_a, link_b = (
            np.cumsum(start_flags & side_bit > 0) - 1 for side_bit in (1, 2)
        )
        return _Alignment(
            a,
            b,
            link_a,
            link_b,
            np.searchsorted(boundaries, offsets_a.take(window_offsets)),
        )


class _AlignmentSummarizer(_WindowAligner):
    """Summarizes text alignments using the corpus's sorted common `pairs`, their `counts` and `is_best` flags."""

    def __init__(
        self,
        tokenizers: TokenizerPair,
        pairs: np.ndarray,
        counts: np.ndarray,
        is_best: np.ndarray,
    ) -> None:
        super().__init__(tokenizers)
        self._pairs = np.append(pairs, 2**63 - 1)
        self._counts = np.append(counts, 0)
        self._is_best = np.append(is_best, False)
        id_strings = (
            f"{token_id}{separator}"
            for token_id in range(max(map(len, self._sides)))
            for separator in _SEPARATORS
        )
        self._spellings, self._descriptions = pa.array(
            id_strings, pa.large_binary()
        ), BatchCache(self._describe)

    def align(self, ids_a: pa.Array, ids_b: pa.Array) -> list:
        """Return each text's `_TOTAL_COLUMNS` and groups. Rare pairs are not yet included in `n_best` or `count_sum`."""
        windows, text_offsets = self._split(ids_a, ids_b)
        cached, cache_indices = self._descriptions(windows)
        groups = pc.binary_replace_slice(
            concat_segments(cached["groups"].take(cache_indices), text_offsets),
            -1,
            2**62,
            b"",
        )
        totals = (
            sum_segments(cached[name].to_numpy().take(cache_indices), text_offsets)
            for name in _TOTAL_COLUMNS
        )
        return [*totals, groups.view(pa.large_string())]

    def rare_links(self, ids_a: pa.Array, ids_b: pa.Array) -> list:
        """Return, for each text, the id pair of every link that is not among the common pairs."""
        windows, text_offsets = self._split(ids_a, ids_b)
        cached, cache_indices = self._links(windows)
        pairs, text_offsets = from_binary_array(
            concat_segments(cached["pairs"].take(cache_indices), text_offsets), np.int64
        )
        is_rare = self._counts.take(self._find(pairs)) == 0
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[text_offsets].astype(np.int32),
                pairs[is_rare],
            )
        ]

    def _describe(self, windows: pa.Array) -> dict[str, object]:
        a, b, link_a, link_b, window_offsets = alignment = self._align(windows)
        is_new_a, is_new_b = (
            np.diff(link, prepend=-1) > 0 for link in (link_a, link_b)
        )
        is_group_start = is_new_a & is_new_b
        pair_indices = self._find(alignment.pairs())
        link_metrics = (
            is_new_a,
            is_new_b,
            is_group_start,
            np.ones(len(pair_indices), bool),
            self._is_best[pair_indices],
            self._counts[pair_indices],
        )
        totals = {
            name: sum_segments(values, window_offsets)
            for name, values in zip(_TOTAL_COLUMNS, link_metrics)
        }

        # Order each group's A ids before its B ids, and select the separator that follows each id.
        group_offsets_a = np.append(link_a[is_group_start], len(a))
        group_offsets_b = np.append(link_b[is_group_start], len(b))
        string_indices = np.empty(len(a) + len(b), np.int64)
        string_indices[
            np.arange(len(a)) + group_offsets_b[:-1].repeat(np.diff(group_offsets_a))
        ] = a
        string_indices[
            np.arange(len(b)) + group_offsets_a[1:].repeat(np.diff(group_offsets_b))
        ] = b
        string_indices *= len(_SEPARATORS)
        string_indices[
            group_offsets_a[1:] + group_offsets_b[:-1] - 1
        ] += _SEPARATORS.index("|")
        string_indices[
            group_offsets_a[1:] + group_offsets_b[1:] - 1
        ] += _SEPARATORS.index(";")
        return totals | {
            "groups": concat_segments(
                self._spellings.take(string_indices),
                lengths_to_offsets(totals["n_a"] + totals["n_b"]),
            )
        }

    def _find(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's index among the common pairs. Missing pairs map to the final zero-count sentinel."""
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs.take(indices) == pairs, indices, len(self._pairs) - 1
        )
