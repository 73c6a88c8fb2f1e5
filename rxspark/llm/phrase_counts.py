"""Exact counts of all frequent phrases, using Apriori pruning and broadcast double-array tries.

1. Hash every phrase to a bucket and count the buckets (Park, Chen and Yu, 1995). A phrase can be frequent
   only if its bucket and the buckets of all its subphrases are frequent (Agrawal and Srikant, 1994).
2. Phrases that pass this bucket filter are the candidates. They are added to one trie per language from
   progressively larger splits of the corpus, so that a common phrase is not emitted by every task.
3. Each task traverses the tries from all word positions at once, level by level, and bincounts the
   accepting states. The partial counts are then summed across the corpus.

The filter and the tries are bounded in size. If a corpus has more candidates than fit, the tries keep the
most widespread, and the final pass emits the rest as strings to be aggregated in a shuffle.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from rxspark.llm import double_array
from rxspark.llm.batches import (
    Batches,
    get_arrow_schema,
    to_utf8_bytes,
    share,
    slice_batches,
)
from rxspark.llm.ragged import (
    WHITE_SPACE,
    lengths_to_offsets,
    bytes_isin,
    split_words,
    from_binary_array,
)
from rxspark.llm.tallies import is_top_within_budget
from rxspark.llm.words import mix_hash64
from rxspark.runtime import ScratchSpace, get_shuffle_partitions
from rxspark.sources.literals import empty

# These characters split a text into segments. A phrase never spans more than one segment.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SLICE_BYTES = 2 << 20
_MAX_KEY_LENGTH = 255
_CANDIDATES_PER_SHARD = 1 << 16

# Maximum size of the first split scanned for candidates, and the growth factor for subsequent splits.
_FIRST_SHARE_BYTES = 16 << 20
_SPLIT_GROWTH_FACTOR = 8

# Prose has about one phrase per two bytes, which puts the mean bucket count at a tenth of `min_count`.
_BUCKET_COUNTS_PER_BYTE = 5
_BUCKETS_PER_FILTER_BIT = 128
_BUCKETS_PER_SHARD = 1 << 24

_SHARD_COUNTS_SCHEMA = "shard long, tally binary"
_CANDIDATES_SCHEMA = "lang binary, phrase binary"
_COUNTS_SCHEMA = f"{_SHARD_COUNTS_SCHEMA}, {_CANDIDATES_SCHEMA}, count long"


def count_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sieve_bits: int = 1 << 28,
    trie_bytes: int = 16 << 20,
    nominating_bytes: int = 1 << 31,
) -> DataFrame:
    """Count, for each `lang`, every phrase of up to `max_words` words that occurs at least `min_count` times.

    A-Z are lowercased. Phrases may overlap but never span `PHRASE_DELIMITERS`. Returns `lang`, `phrase`
    (joined by single spaces), `n_words` and `count`. The empty phrase holds the total word count.

    The other parameters limit broadcast size and never affect the result: the bucket filter has up to
    `sieve_bits` bits, and the tries hold up to `trie_bytes` of phrases, taken from a sample of about
    `nominating_bytes` of text from the whole corpus.

    A null `lang` is treated as 'und' and a null text as empty. Long texts are not truncated, duplicate rows
    are each counted, no other column is read, and empty input gives an empty result.
    """
    if min(min_count, max_words, sieve_bits) < 1:
        raise ValueError("min_count, max_words and sieve_bits must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(
        coalesce("lang", lit("und")).cast("binary").alias("lang"), "text"
    )
    n_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 1
    bucket_filter = share(
        spark, _build_bucket_filter(texts, n_bytes, min_count, max_words, sieve_bits)
    )
    with ScratchSpace(spark) as scratch:
        candidates = empty(spark, f"{_CANDIDATES_SCHEMA}, candidate long")
        for split in _make_growing_splits(texts, n_bytes, nominating_bytes):
            with _broadcast_tries(candidates) as tries:
                new_candidates = scratch.table(
                    _generate_candidates(split, bucket_filter, tries)
                )
            candidates = scratch.table(
                _add_top_candidates(candidates, new_candidates, trie_bytes)
            )
        with _broadcast_tries(candidates) as tries:
            partial_counts = scratch.table(_count(texts, bucket_filter, tries))
            trie_counts = (
                _sum_shard_counts(partial_counts, tries)
                .join(candidates, "candidate")
                .drop("candidate")
            )
            overflow_counts = (
                partial_counts.filter("shard IS NULL")
                .groupBy("lang", "phrase")
                .agg(F.sum("count").alias("count"))
            )
            frequent_phrases = scratch.keep(
                overflow_counts.unionByName(trie_counts).filter(
                    col("count") >= min_count
                )
            )
    bucket_filter.destroy()
    n_words_expr = (
        "if(length(phrase) = 0, 0, size(split(string(phrase), ' '))) AS n_words"
    )
    return frequent_phrases.selectExpr(
        "string(lang) AS lang", "string(phrase) AS phrase", n_words_expr, "count"
    )


class _Pieces:
    """Tokenized texts in one language. `continues` marks the words in the same segment as the previous word."""

    def __init__(self, lang: bytes, texts: pa.Array) -> None:
        text = b"\n".join(to_utf8_bytes(texts)).lower()
        self.lang = lang
        self.words, starts = split_words(text, WHITE_SPACE + PHRASE_DELIMITERS)
        self.continues = np.ones(len(starts) + 1, bool)
        self.continues[
            np.searchsorted(
                starts, np.flatnonzero(bytes_isin(text + b"\n", PHRASE_DELIMITERS))
            )
        ] = False

    @classmethod
    def of(cls, batches: Batches) -> Iterator["_Pieces"]:
        """Tokenize batches of `lang` and `text` rows, yielding one instance per batch slice and language."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for lang in batch["lang"].unique():
                yield cls(
                    lang.as_py(), batch["text"].filter(pc.equal(batch["lang"], lang))
                )

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n up to `max_words`, yield the n-gram hash at every position and a mask of n-grams within one segment."""
        encoded = self.words.dictionary_encode()
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        word_hashes = (
            word_hashes ^ np.uint64(xxhash.xxh3_64_intdigest(self.lang))
        ).take(encoded.indices.to_numpy())
        ngram_hashes = word_hashes
        is_phrase = np.ones(len(word_hashes), bool)
        yield ngram_hashes, is_phrase
        for offset in range(1, max_words):
            ngram_hashes = mix_hash64(ngram_hashes[:-1]) + word_hashes[offset:]
            is_phrase = is_phrase[:-1] & self.continues[offset:-1]
            yield ngram_hashes, is_phrase

    def spell(self, starts: np.ndarray, n_words: int) -> pa.Array:
        """Return the space-joined phrases of `n_words` words that begin at `starts`."""
        words = (self.words.take(starts + offset) for offset in range(n_words))
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text as trie labels, and the start offset of each word.

        Each word is followed by a space, and each segment by `END_OF_KEY`.
        """
        data, offsets = from_binary_array(self.words)
        separator_lengths = 2 - self.continues[1:]
        starts = offsets + lengths_to_offsets(separator_lengths)
        labels = np.zeros(starts[-1], np.int16)
        labels[starts[1:] - 1] = double_array.END_OF_KEY
        labels[starts[1:] - separator_lengths] = ord(" ")
        labels[labels == 0] = data
        return labels, starts[:-1]


@dataclass(frozen=True)
class _BucketFilter:
    """A bitmap of frequent hash buckets. If there are more buckets than bits, several buckets share a bit."""

    bits: np.ndarray
    n_bits: int
    n_buckets: int
    max_words: int

    def passes(self, tokens: _Pieces) -> np.ndarray:
        """Return a mask of the phrases that may be frequent, indexed by `[n_words - 1, start position]`."""
        mask = np.zeros((self.max_words, len(tokens.words)), bool)
        for level, (hashes, is_phrase) in enumerate(tokens.hashes(self.max_words)):
            starts = np.flatnonzero(is_phrase)
            if level:
                starts = starts[
                    mask[level - 1].take(starts) & mask[level - 1].take(starts + 1)
                ]
            bit_indices = (hashes.take(starts) % self.n_buckets % self.n_bits).view(
                np.int64
            )
            mask[level, starts] = (
                self.bits.take(bit_indices >> 6) >> (bit_indices & 63) & 1
            )
        return mask


def _build_bucket_filter(
    texts: DataFrame, n_bytes: int, min_count: int, max_words: int, sieve_bits: int
) -> _BucketFilter:
    """Build the filter by counting phrases per bucket. Tasks emit sparse, compressed partial counts per bucket shard."""
    n_buckets = min(
        _BUCKET_COUNTS_PER_BYTE * n_bytes // min_count + 1,
        _BUCKETS_PER_FILTER_BIT * sieve_bits,
    )
    shard_size = min(
        _BUCKETS_PER_SHARD,
        math.ceil(n_buckets / get_shuffle_partitions(texts.sparkSession)),
    )
    n_bits = min(sieve_bits, n_buckets)
    count_cap = min(min_count, 2**31 - 1)
    schema = get_arrow_schema(_SHARD_COUNTS_SCHEMA)

    def count_buckets(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            hashes = [
                ngram_hashes[is_phrase]
                for tokens in _Pieces.of([batch])
                for ngram_hashes, is_phrase in tokens.hashes(max_words)
            ]
            buckets, counts = np.unique(
                np.concatenate(hashes) % n_buckets, return_counts=True
            )
            shards, slots = np.divmod(buckets.view(np.int64), shard_size)
            shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
            sparse_counts = np.array(
                [np.diff(slots, prepend=0), np.minimum(counts, count_cap)], np.uint32
            )
            sparse_counts[0, shard_starts] = slots[shard_starts]
            packed = [
                compress(sparse_counts[:, start:end].tobytes())
                for start, end in pairwise([*shard_starts, len(slots)])
            ]
            yield pa.record_batch([shards[shard_starts], packed], schema=schema)

    def find_frequent_bits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shard_size, np.uint32)
        decompress = zstandard.ZstdDecompressor().decompress
        for packed in (
            packed for batch in batches for packed in batch["tally"].to_pylist()
        ):
            slot_deltas, counts = np.frombuffer(decompress(packed), np.uint32).reshape(
                2, -1
            )
            slots = np.cumsum(slot_deltas, dtype=np.int64)
            totals[slots] = np.minimum(totals[slots] + counts, count_cap)
        yield pa.record_batch(
            {
                "bit": (
                    np.flatnonzero(totals == count_cap) + key[0].as_py() * shard_size
                )
                % n_bits
            }
        )

    frequent_bits = (
        texts.mapInArrow(count_buckets, _SHARD_COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(find_frequent_bits, "bit long")
    )
    packed = frequent_bits.groupBy(expr("bit >> 6 AS place")).agg(
        expr("bit_or(1L << int(bit & 63)) AS mask")
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        mask_indices, masks = scratch.table(packed).toArrow()
    bits = np.zeros(n_bits // 64 + 1, np.int64)
    bits[mask_indices.to_numpy()] = masks.to_numpy()
    return _BucketFilter(bits, n_bits, n_buckets, max_words)


@dataclass(frozen=True)
class _CandidateTries:
    """The tries of all languages in one double array, each rooted at the state for its language prefix.

    The value of an accepting state is an index into `candidates` and `levels`, which holds `n_words - 1`.
    """

    arrays: double_array.DoubleArrayTrie
    candidates: np.ndarray
    levels: np.ndarray

    def search(
        self, tokens: _Pieces, sieve: _BucketFilter
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the candidate index of each trie match, and the unmatched phrases that pass the bucket filter."""
        unmatched_mask = sieve.passes(tokens)
        matched_indices = np.zeros(0, np.int32)
        root = double_array.find_prefix_state(
            self.arrays, f"{tokens.lang.hex().upper()}:".encode()
        )
        if root is not None and len(tokens.words):
            labels, starts = tokens.labels()
            _, match_starts, values = zip(
                *double_array.matches(self.arrays, labels, starts, root)
            )
            word_positions = np.zeros(len(labels), np.int32)
            matched_indices = np.concatenate(values)
            word_positions[starts] = np.arange(len(starts))
            unmatched_mask[
                self.levels.take(matched_indices),
                word_positions.take(np.concatenate(match_starts)),
            ] = False
        unmatched_phrases = [
            tokens.spell(np.flatnonzero(is_unmatched), level + 1)
            for level, is_unmatched in enumerate(unmatched_mask)
        ]
        return matched_indices, pa.concat_arrays(unmatched_phrases)


@contextmanager
def _broadcast_tries(candidates: DataFrame) -> Iterator[Broadcast]:
    """Build and broadcast the tries, destroying the broadcast when the block ends.

    The candidates are collected to the driver, so they must already be limited in size.
    """
    key_expr = "concat(binary(hex(lang) || ':'), phrase, binary(' '))"
    candidate_ids, keys = (
        column.combine_chunks()
        for column in candidates.selectExpr("candidate", key_expr).toArrow()
    )
    levels = pc.count_substring(keys, " ").to_numpy().astype(np.uint8) - 1
    tries = _CandidateTries(
        double_array.build_trie(*from_binary_array(keys)),
        candidate_ids.to_numpy(),
        levels,
    )
    yield (tries_broadcast := share(candidates.sparkSession, tries))
    tries_broadcast.destroy()


def _make_growing_splits(
    texts: DataFrame, n_bytes: int, max_bytes: int
) -> list[DataFrame]:
    """Hash-partition the texts, or a sample of about `max_bytes`, into splits of increasing size."""
    upper_bounds = [min(n_bytes, max_bytes)]
    while upper_bounds[0] > _FIRST_SHARE_BYTES:
        upper_bounds.insert(0, upper_bounds[0] // _SPLIT_GROWTH_FACTOR)
    split_key = pmod(xxhash64("text"), lit(n_bytes))
    return [
        texts.filter((split_key >= low) & (split_key < high))
        for low, high in pairwise([0, *upper_bounds])
    ]


def _generate_candidates(
    texts: DataFrame, sieve: Broadcast, tries: Broadcast
) -> DataFrame:
    """Return phrases that pass the bucket filter but are not in the tries, with a `count` of the slices containing each."""
    schema = get_arrow_schema(_CANDIDATES_SCHEMA)

    def find_new_candidates(batches: Batches) -> Batches:
        for tokens in _Pieces.of(batches):
            phrases = tries.value.search(tokens, sieve.value)[1].unique()
            yield pa.record_batch(
                [pa.repeat(tokens.lang, len(phrases)), phrases], schema=schema
            )

    return (
        texts.mapInArrow(find_new_candidates, _CANDIDATES_SCHEMA)
        .groupBy("lang", "phrase")
        .count()
    )


def _add_top_candidates(
    candidates: DataFrame, new_candidates: DataFrame, max_bytes: int
) -> DataFrame:
    """Add the new candidates with the highest `count` that fit within `max_bytes`, and reassign all `candidate` ids."""
    size = length("lang") + length("phrase")
    remaining_bytes = max_bytes - (candidates.select(F.sum(size)).first()[0] or 0)
    eligible = new_candidates.filter(size <= _MAX_KEY_LENGTH)
    combined = candidates.drop("candidate").union(
        eligible.filter(is_top_within_budget(eligible, size, remaining_bytes)).drop(
            "count"
        )
    )
    return combined.withColumn("candidate", monotonically_increasing_id())


def _count(texts: DataFrame, sieve: Broadcast, tries: Broadcast) -> DataFrame:
    """Return partial counts: a compressed `tally` per `shard` of candidates, and a `count` per `phrase` not in the tries."""
    schema = get_arrow_schema(_COUNTS_SCHEMA)

    def make_phrase_batch(
        lang: bytes, phrases: pa.Array, counts: object
    ) -> pa.RecordBatch:
        nulls = pa.nulls(len(phrases))
        return pa.record_batch(
            [nulls, nulls, pa.repeat(lang, len(phrases)), phrases, counts],
            schema=schema,
        )

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(tries.value.candidates), np.int64)
        for tokens in _Pieces.of(batches):
            matched_indices, unmatched_phrases = tries.value.search(tokens, sieve.value)
            counts += np.bincount(matched_indices, minlength=len(counts))
            yield make_phrase_batch(
                tokens.lang, *unmatched_phrases.value_counts().flatten()
            )
            yield make_phrase_batch(tokens.lang, pa.array([b""]), [len(tokens.words)])
        for shard_start in range(0, len(counts), _CANDIDATES_PER_SHARD):
            packed = zstandard.compress(
                counts[shard_start : shard_start + _CANDIDATES_PER_SHARD].tobytes(),
                level=1,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_start, "tally": packed}], schema
            )

    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _sum_shard_counts(partial_counts: DataFrame, tries: Broadcast) -> DataFrame:
    """Sum the per-task shard counts into a total `count` for each `candidate`."""

    def sum_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            zstandard.decompress(packed)
            for batch in batches
            for packed in batch["tally"].to_pylist()
        )
        counts = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        yield pa.record_batch(
            {
                "candidate": tries.value.candidates[key[0].as_py() :][: len(counts)],
                "count": counts,
            }
        )

    shard_counts = partial_counts.filter("shard IS NOT NULL").select("shard", "tally")
    return shard_counts.groupBy("shard").applyInArrow(
        sum_shard, "candidate long, count long"
    )
