"""Exact candidate filtering for set similarity joins, based on each set's rarest shingles.

Implements the positional prefix filter of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008), applied to a shingle's whole posting list so pairs are never materialised.

Each set's shingles are ranked by descending frequency. The overlap of two sets is at most the rank, in
either set, of their rarest shared shingle. A rank therefore bounds the size of a matching set at
rank * (1 + threshold) / threshold - size shingles (the `room` column), which prunes pages that share
only boilerplate.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, desc, row_number, xxhash64

from rxspark.llm.batches import Batches, slice_batches
from rxspark.operators.skew import salted_join
from rxspark.runtime import ScratchSpace


def assign_blocking_keys(
    shingle_sets: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the blocking keys (`place`) of each `node`, with an upper bound on each key's node count (`guests`).

    `shingle_sets` has one row per `node`, with its `shingles` as packed 64-bit hashes and a `label`. Any two
    nodes with different labels and a Jaccard similarity of at least `threshold` share a key. Shingles with
    identical posting lists map to the same key. A node without a key cannot match a node with another label.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    postings = shingle_sets.select("node", "shingles").mapInArrow(
        _explode_shingles, "node long, shingle long"
    )
    shared_shingles = scratch.table(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    prefixes = scratch.table(
        salted_join(postings, shared_shingles, "shingle", "holders")
        .withColumn("rank", rank.cast("long"))
        .join(
            shingle_sets.selectExpr(
                "node", "label", "octet_length(shingles) div 8 AS size"
            ),
            "node",
        )
        .filter(f"rank * {denominator} >= size * {numerator}")
        .selectExpr(
            "shingle",
            "node",
            "label",
            "size",
            f"rank * {numerator + denominator} div {numerator} - size AS room",
        )
    )
    blocking_keys = scratch.table(
        prefixes.groupBy("shingle")
        .agg(
            bit_xor(xxhash64("node")).alias("place"),
            count("*").alias("guests"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed AND least_size <= most_room")
    )
    candidates = salted_join(prefixes, blocking_keys, "shingle", "guests").filter(
        "size <= most_room AND least_size <= room"
    )
    return scratch.table(candidates.select("node", "place", "guests").distinct())


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        packed_shingles = batch["shingles"].to_pylist()
        nodes = (
            batch["node"]
            .to_numpy()
            .repeat([len(shingles) // 8 for shingles in packed_shingles])
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "shingle": np.frombuffer(b"".join(packed_shingles), np.int64),
            }
        )
