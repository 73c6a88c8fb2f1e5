"""Corpus-wide counting helpers: map-side aggregation before the shuffle, and frequency cutoffs under a size budget."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2

KeyCounts = tuple[pa.Array, np.ndarray]

_BINS_PER_DOUBLING = 8


def aggregate_counts(
    partial_counts: Iterable[KeyCounts], max_bytes: int = 32 << 20
) -> Iterator[KeyCounts]:
    """Sum counts by key, flushing partial sums to keep the buffer within roughly `max_bytes`."""
    buffer = []
    for key_counts in partial_counts:
        buffer.append(key_counts)
        if _size(buffer) > max_bytes:
            buffer = [_merge_counts(buffer)]
            if _size(buffer) > max_bytes // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def is_top_within_budget(counts: DataFrame, size: Column, budget: int) -> Column:
    """Return a predicate selecting the rows with the highest `count` whose total `size` fits within `budget`.

    The cutoff comes from a histogram with a few hundred logarithmic bins, which avoids a global sort
    and never splits rows with equal counts.
    """
    bin_col = floor(log2("count") * _BINS_PER_DOUBLING)
    total_size = 0
    for bin_id, bin_size in sorted(
        counts.groupBy(bin_col).agg(F.sum(size)).collect(), reverse=True
    ):
        total_size += bin_size
        if total_size > budget:
            return bin_col > bin_id
    return lit(True)


def _size(partial_counts: list[KeyCounts]) -> int:
    return sum(keys.nbytes + counts.nbytes for keys, counts in partial_counts)


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = zip(*partial_counts)
    dict_encoded = pa.concat_arrays(keys).dictionary_encode()
    return dict_encoded.dictionary, np.bincount(
        dict_encoded.indices.to_numpy(), np.concatenate(counts)
    ).astype(np.int64)
