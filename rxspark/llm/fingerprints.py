"""Document fingerprints: sketches of the shingle hashes that fall below a fixed fraction of the hash range.

All texts use the same threshold, so shingles are sampled consistently across texts. A sketch grows
with its text, and the union of sketches is the sketch of the union. Unlike fixed-size MinHash, it can
therefore estimate the containment of a short document in a much longer one, or in an entire
source. See Broder, "On the resemblance and containment of documents" (1997).
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from rxspark.llm.batches import to_utf8_bytes, compute_slice_bounds
from rxspark.llm.words import TokenizedTexts
from rxspark.operators.skew import salted_join
from rxspark.runtime import ScratchSpace


def fingerprint(text: Column | str, scale: int = 8, shingle_words: int = 5) -> Column:
    """Sketch a text by sampling one in `scale` shingles. Only sketches with the same parameters are comparable.

    Returns a struct of sorted `hashes` and a `digest` of all shingles, which distinguishes texts too
    short to have any sampled hash. A text with fewer than `shingle_words` words is a single shingle. Null,
    empty and blank texts have no shingles and share the same fingerprint. Long texts are not truncated.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1")
    max_hash = 2**64 // scale - 1

    @arrow_udf("struct<hashes: array<long>, digest: long>")
    def sketch(texts: pa.Array) -> pa.Array:
        hashes, digests = [], []
        for row_slice in compute_slice_bounds(texts):
            for shingles in TokenizedTexts(
                to_utf8_bytes(texts[row_slice])
            ).shingle_sets(shingle_words):
                hashes.append(shingles[shingles <= max_hash].view("int64"))
                digests.append(xxhash.xxh3_64_intdigest(shingles) >> 1)
        columns = [
            pa.array(hashes, pa.list_(pa.int64())),
            pa.array(digests, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["hashes", "digest"])

    return sketch(text)


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint as 16 hex digits per hash, or as '=' followed by its digest if it has no hashes."""
    hashes = array_join(
        transform(sketch["hashes"], lambda value: lpad(F.hex(value), 16, "0")), ""
    )
    digest = concat(lit("="), F.hex(sketch["digest"]))
    return lower(when(size(sketch["hashes"]) > 0, hashes).otherwise(digest))


def merge(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of two texts' shingles."""
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    return struct(
        hashes.alias("hashes"),
        when(left["digest"] == right["digest"], left["digest"]).alias("digest"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. If neither has hashes, return 1 if the digests match, else 0."""
    return _overlap_ratio(
        left, right, size(array_union(left["hashes"], right["hashes"]))
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles in `reference`. With no hashes, fall back as in `estimate_jaccard`."""
    return _overlap_ratio(query, reference, size(query["hashes"]))


def merge_fingerprints(sketches: DataFrame, *group_by: str) -> DataFrame:
    """Merge the `fingerprint` column per group. Returns one row per `hash`, as a group's sketch size is unbounded."""
    return sketches.select(
        *group_by, explode("fingerprint.hashes").alias("hash")
    ).distinct()


def estimate_corpus_containment(
    sketches: DataFrame, corpus_hashes: DataFrame
) -> DataFrame:
    """Estimate the containment of each document (`doc_id`, `fingerprint`) in a corpus from `merge_fingerprints`.

    Returns `doc_id`, `n_hashes` and `containment`, which is null for documents with no sampled hashes.
    Rows with the same `doc_id`, including null, are treated as one document.
    """
    hashes = sketches.select(
        "doc_id", explode_outer("fingerprint.hashes").alias("hash")
    ).distinct()
    with ScratchSpace(sketches.sparkSession) as scratch:
        hashes = scratch.table(hashes)
        hash_counts = hashes.groupBy("hash").agg(count("*").alias("uses"))
        known_hashes = (
            corpus_hashes.select("hash").distinct().withColumn("is_known", lit(True))
        )
        hash_stats = scratch.table(hash_counts.join(known_hashes, "hash", "left"))
        flagged = salted_join(
            hashes.filter("hash IS NOT NULL"), hash_stats, "hash", "uses"
        )
        flagged = flagged.unionByName(
            hashes.filter("hash IS NULL"), allowMissingColumns=True
        )
        containment_ratio = try_divide(count("is_known"), count("hash")).alias(
            "containment"
        )
        return scratch.keep(
            flagged.groupBy("doc_id").agg(
                count("hash").alias("n_hashes"), containment_ratio
            )
        )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    n_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(n_shared, denominator),
        (left["digest"] == right["digest"]).cast("double"),
        lit(0.0),
    )
