"""Near-duplicate detection: MinHash LSH candidates, a sequential Bayesian filter, and exact Jaccard verification.

Candidate pairs are never materialised as rows. Documents are grouped into *tiles* of bounded size, and a
task compares the members of a tile, skipping pairs that it has already connected.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share an LSH *bucket* with another node are grouped into *families*, keyed by the smallest
   node in their buckets. Each family is split into *shards*, and each shard is linked together with the
   family's most central node. This resolves most groups, however large, at a cost that scales with their size.
3. A bucket whose nodes still span different components and shards is split into *cells* and filtered by
   signature only. Nodes in its largest component are not compared with each other. The remaining candidate
   pairs are then verified in one tile per pair of shards, so no candidate is skipped.

Boilerplate or templated text can fill a bucket with documents that are not near-duplicates. Before step 3,
the exact `prefix_filter` therefore removes from oversized buckets the nodes that cannot have a match there,
and moves those whose matches depend on rare shingles into small buckets. Cost can still grow superlinearly
for a large group of documents that fall just below the threshold and have no rare shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rxspark.llm.batches import add_computed_columns, to_utf8_bytes, map_groups
from rxspark.llm.minhash import MinHashFilter
from rxspark.llm.prefix_filter import assign_blocking_keys
from rxspark.llm.words import TokenizedTexts, lengths_to_offsets
from rxspark.operators.components import connected_components
from rxspark.operators.skew import salted_join
from rxspark.runtime import ScratchSpace, broadcast_if_small

SHARD_NODES = 128
CELL_NODES = 1024

# Composite key that identifies and orders rows, even if `doc_id` is null or duplicated.
_ROW_KEY_COLUMNS = ("position", "text_hash")
_IS_FIRST_ROW = "position = first.position AND text_hash = first.text_hash"

# Minimum weight of a node, in shingles, when sizing shards. A longer node counts as more than one node.
_NODE_SHINGLES = 8192

# Up to this size, nodes that share a shingle get their own bucket. Otherwise they stay in the oversized bucket.
_SMALL_PROBE_COUNT = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
    shard_nodes: int = SHARD_NODES,
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Transitively group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are n-grams of `shingle_words` words with A-Z lowercased; a shorter text is a single shingle.
    For each input row, returns `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in its group),
    `kept` (whether it is that document) and `group_size` in rows. There are no false positives. A pair exactly
    at the threshold is missed with a probability of about `miss_probability` (see `MinHashFilter`).

    A null or blank text has no shingles and matches nothing. Each row is evaluated on its own text, so
    duplicate rows get identical results. A null `doc_id` sorts last. Empty input gives an empty result.
    Long texts are not truncated. `shard_nodes` and `cell_nodes` control task size and never affect the
    result.
    """
    minhash_filter = MinHashFilter(threshold, miss_probability)
    groups = _group(
        docs, shingle_words, threshold, minhash_filter, shard_nodes, cell_nodes
    )
    component_id = col("first.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return groups.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Return one row, with all its columns, for each group found by `find_near_duplicates`.

    Keeps the row with the smallest `doc_id`, and only one copy if that row is duplicated. The texts are
    shuffled only if the keys of the dropped rows are too large to broadcast.
    """
    groups = _group(
        docs, shingle_words, threshold, MinHashFilter(threshold, miss_probability)
    )
    drop_candidates = groups.filter("group_size > 1 OR n_shingles = 0")
    is_first = expr(_IS_FIRST_ROW)
    duplicate_keys = (
        drop_candidates.filter(is_first)
        .groupBy(*_ROW_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_ROW_KEY_COLUMNS)
    )
    dropped_keys = (
        drop_candidates.filter(~is_first)
        .select(*_ROW_KEY_COLUMNS)
        .distinct()
        .union(duplicate_keys)
    )
    rows = docs.select(*_row_key(), struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(dropped_keys), list(_ROW_KEY_COLUMNS), "left_anti"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(duplicate_keys), list(_ROW_KEY_COLUMNS), "left_semi"
            ).dropDuplicates(list(_ROW_KEY_COLUMNS))
        )
    return deduplicated.select("row.*")


def _row_key() -> list:
    position = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [position.alias("position"), xxhash64("text").alias("text_hash")]


def _group(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    minhash_filter: MinHashFilter,
    shard_nodes: int = SHARD_NODES,
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Return each row's key, `doc_id` and `n_shingles`, with the `first` row of its group and the `group_size`."""

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        return TokenizedTexts(
            [text.lower() for text in to_utf8_bytes(texts)]
        ).shingle_sets(shingle_words)

    def compute_signatures(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts)
        signatures = [row.tobytes() for row in minhash_filter.sign(shingle_sets)]
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            signatures,
        ]

    def serialize_shingle_sets(texts: pa.Array) -> list:
        return [[shingles.tobytes() for shingles in compute_shingle_sets(texts)]]

    texts = docs.select(*_row_key(), "doc_id", "text")
    row_id = struct(*_ROW_KEY_COLUMNS, "doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        with_signatures = add_computed_columns(
            texts,
            "text",
            "n_shingles long, digest binary, signature binary",
            lambda: compute_signatures,
            consume=True,
        )
        with_signatures = scratch.table(with_signatures)
        non_blank = with_signatures.filter("n_shingles > 0")
        nodes = scratch.table(
            non_blank.groupBy("digest", "n_shingles", "signature")
            .agg(F.min(row_id).alias("first"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )

        members = scratch.table(_find_shared_buckets(nodes, minhash_filter, scratch))
        shards = scratch.table(_assign_shards(members, nodes, shard_nodes, scratch))
        candidate_texts = texts.drop("doc_id").join(
            broadcast_if_small(shards.select(*_ROW_KEY_COLUMNS)),
            list(_ROW_KEY_COLUMNS),
            "left_semi",
        )
        sharded_texts = (
            shards.hint("merge")
            .join(candidate_texts, list(_ROW_KEY_COLUMNS))
            .drop(*_ROW_KEY_COLUMNS)
        )
        with_shingles = add_computed_columns(
            sharded_texts,
            "text",
            "shingles binary",
            lambda: serialize_shingle_sets,
            consume=True,
        )
        candidates = scratch.table(with_shingles.dropDuplicates(["node"]))

        labels = scratch.table(
            _link_within_shards(candidates, minhash_filter, threshold)
        )
        unresolved = _refine_unresolved_buckets(
            members, labels, candidates, threshold, cell_nodes, scratch
        )
        cross_shard_nodes = _filter_candidate_pairs(
            _cells(unresolved.join(labels.select("node", "signature"), "node")),
            minhash_filter,
        )
        tiles = cross_shard_nodes.join(labels.select("node", "label"), "node").join(
            candidates, "node"
        )
        merged_labels = connected_components(
            _link_across_shards(tiles, minhash_filter, threshold)
        ).toDF("label", "component")

        components = _skew_safe_left_join(
            labels.select("node", "label"), merged_labels, "label", scratch
        )
        components = components.select(
            "node", coalesce("component", "label").alias("component")
        )
        node_components = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        node_components = scratch.table(
            node_components.select("digest", "copies", "first", "component")
        )
        groups = scratch.table(
            node_components.groupBy("component").agg(
                F.min("first").alias("first"),
                F.sum("copies").alias("group_size"),
                count("*").alias("nodes"),
            )
        )
        groups_by_digest = scratch.table(
            salted_join(node_components.drop("first"), groups, "component", "nodes")
        )
        grouped_rows = salted_join(
            non_blank.drop("signature"), groups_by_digest, "digest", "copies"
        )
        blank_rows = with_signatures.filter("n_shingles = 0").withColumns(
            {"first": row_id, "group_size": lit(1).cast("long")}
        )
        columns = [*_ROW_KEY_COLUMNS, "doc_id", "n_shingles", "first", "group_size"]
        return scratch.keep(
            grouped_rows.select(columns).union(blank_rows.select(columns))
        )


def _skew_safe_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Left-join materialised rows to a lookup table with one row per key, salting skewed join keys."""
    lookup_with_counts = (
        rows.groupBy(key).agg(count("*").alias("rows")).join(lookup, key, "left")
    )
    return salted_join(rows, scratch.table(lookup_with_counts), key, "rows")


def _find_shared_buckets(
    nodes: DataFrame, minhash_filter: MinHashFilter, scratch: ScratchSpace
) -> DataFrame:
    """Return `bucket` and `node` for LSH buckets with multiple nodes, with each bucket's `size` and `smallest` node."""
    bucket = xxhash64(
        "band",
        expr(
            f"substring(signature, band * {minhash_filter.band_rows} + 1, {minhash_filter.band_rows})"
        ),
    )
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(minhash_filter.n_bands - 1)))
    )
    banded = banded.select(bucket.alias("bucket"), "node")
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("smallest")
    )
    return salted_join(
        banded, scratch.table(buckets.filter("size > 1")), "bucket", "size"
    )


def _assign_shards(
    members: DataFrame, nodes: DataFrame, shard_nodes: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each family into `parts` shards, and pick the node with the most bucket collisions as its `hub`."""
    node_stats = members.groupBy("node").agg(
        F.min("smallest").alias("family"), F.sum("size").alias("reach")
    )
    family_nodes = scratch.table(node_stats.join(nodes, "node"))
    shards_needed = F.sum(greatest("n_shingles", lit(_NODE_SHINGLES))) / (
        _NODE_SHINGLES * shard_nodes
    )
    hub = F.max(struct("reach", "node"))["node"]
    families = family_nodes.groupBy("family").agg(
        count("*").alias("size"), ceil(shards_needed).alias("parts"), hub.alias("hub")
    )
    shard = xxhash64("family", pmod(xxhash64("node"), "parts"))
    return salted_join(family_nodes, scratch.table(families), "family", "size").select(
        "node",
        "signature",
        "family",
        "parts",
        "hub",
        shard.alias("shard"),
        "first.position",
        "first.text_hash",
    )


def _link_within_shards(
    candidates: DataFrame, minhash_filter: MinHashFilter, threshold: float
) -> DataFrame:
    """Link the nodes of each shard and its hub. Returns `node`, `shard`, `signature` and a component `label`."""

    def label_components(tile: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, nodes, shards, signatures, shingle_sets = zip(*rows)
        roots = _link(
            np.arange(len(nodes)),
            np.array(nodes),
            signatures,
            shingle_sets,
            minhash_filter,
            threshold,
        )
        for node, shard, signature, root in zip(nodes, shards, signatures, roots):
            if shard == tile:
                yield node, shard, signature, nodes[root]

    family_shards = expr(
        "transform(sequence(0L, parts - 1), part -> xxhash64(family, part))"
    )
    tile = explode(
        when(col("node") == col("hub"), family_shards).otherwise(array("shard"))
    )
    # Sort the hub first so that its component gets the same label, the hub's id, in every tile.
    tiles = candidates.select(
        tile.alias("tile"),
        expr("node != hub AS follows"),
        "node",
        "shard",
        "signature",
        "shingles",
    )
    return map_groups(
        tiles,
        ["follows", "node"],
        "node long, shard long, signature binary, label long",
        label_components,
    )


def _refine_unresolved_buckets(
    members: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    threshold: float,
    cell_nodes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the result of `_find_unresolved_buckets` after splitting oversized buckets with the prefix filter."""
    labelled = scratch.table(
        members.select("bucket", "node").join(labels.drop("signature"), "node")
    )
    unresolved = _find_unresolved_buckets(labelled, cell_nodes, scratch)
    if not (oversized := unresolved.filter("loose_chunks > 1")).isEmpty():
        nodes = scratch.table(oversized.select("node", "shard", "label").distinct())
        blocking_keys = assign_blocking_keys(
            candidates.join(nodes, "node"), threshold, scratch
        )
        is_small = col("guests") <= min(_SMALL_PROBE_COUNT, cell_nodes)
        rebucketed = (
            blocking_keys.filter(is_small)
            .selectExpr("place AS bucket", "node")
            .join(nodes, "node")
        )
        remaining = oversized.join(blocking_keys.filter(~is_small), "node", "left_semi")
        refined = (
            unresolved.filter("loose_chunks = 1")
            .unionByName(remaining)
            .select(labelled.columns)
            .unionByName(rebucketed)
        )
        unresolved = _find_unresolved_buckets(
            scratch.table(refined), cell_nodes, scratch
        )
    return unresolved


def _find_unresolved_buckets(
    labelled: DataFrame, cell_nodes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of buckets that span multiple components and shards, with each bucket's chunk counts.

    The largest component, `main_label`, is split into `main_chunks` chunks, and the other nodes into `loose_chunks`.
    """
    shard_bounds = [F.min("shard").alias("low"), F.max("shard").alias("high")]
    buckets = (
        labelled.groupBy("bucket", "label")
        .agg(count("*").alias("size"), *shard_bounds)
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "label")).alias("largest"),
            (F.min("low") != F.max("high")).alias("spans_shards"),
        )
        .filter("spans_shards AND size > largest.size")
        .selectExpr(
            "bucket",
            "size",
            "largest.label AS main_label",
            f"ceil(largest.size / {cell_nodes}) AS main_chunks",
            f"ceil((size - largest.size) / {cell_nodes}) AS loose_chunks",
        )
    )
    return scratch.table(
        salted_join(labelled, scratch.table(buckets), "bucket", "size")
    )


def _cells(members: DataFrame) -> DataFrame:
    """Assign the members of unresolved buckets to cells, one per pair of chunks.

    Loose chunks are numbered first and paired with every chunk. Main chunks are paired only with loose chunks.
    """
    is_main = col("label") == col("main_label")
    node_hash = xxhash64("node", "bucket")
    chunk = when(
        is_main, col("loose_chunks") + pmod(node_hash, "main_chunks")
    ).otherwise(pmod(node_hash, "loose_chunks"))
    n_paired_chunks = col("loose_chunks") + when(is_main, 0).otherwise(
        col("main_chunks")
    )
    cell = xxhash64("bucket", least("chunk", "partner"), greatest("chunk", "partner"))
    side = when(col("chunk") == col("partner"), col("node")).otherwise(col("chunk"))
    return (
        members.withColumn("chunk", chunk)
        .withColumn(
            "partner", explode(sequence(lit(0).cast("long"), n_paired_chunks - 1))
        )
        .select(
            cell.alias("cell"),
            side.alias("side"),
            "node",
            "label",
            "shard",
            "signature",
        )
    )


def _filter_candidate_pairs(
    cells: DataFrame, minhash_filter: MinHashFilter
) -> DataFrame:
    """Return each `node` with candidates that pass the MinHash filter, and the `other_shards` that contain them."""

    def filter_cell(cell: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        *id_columns, packed_signatures = zip(*rows)
        sides, nodes, labels, shards = map(np.array, id_columns)
        signatures = _to_signature_matrix(packed_signatures)
        bands, (shard_ids, shard_indices) = minhash_filter.bands(signatures), np.unique(
            shards, return_inverse=True
        )
        has_candidate = np.zeros((len(nodes), len(shard_ids)), bool)
        for i in range(1, len(nodes)):
            should_compare = (
                (sides[:i] != sides[i])
                & (labels[:i] != labels[i])
                & (shards[:i] != shards[i])
            )
            if should_compare.any() and len(
                candidates := minhash_filter.survivors(
                    signatures, bands, i, np.flatnonzero(should_compare)
                )
            ):
                has_candidate[i, shard_indices[candidates]] = has_candidate[
                    candidates, shard_indices[i]
                ] = True
        for i in np.flatnonzero(has_candidate.any(axis=1)):
            yield nodes[i], shard_ids[has_candidate[i]]

    candidate_shards = map_groups(
        cells, ["side"], "node long, other_shards array<long>", filter_cell
    )
    return candidate_shards.groupBy("node").agg(
        array_distinct(flatten(collect_set("other_shards"))).alias("other_shards")
    )


def _link_across_shards(
    candidates: DataFrame, minhash_filter: MinHashFilter, threshold: float
) -> DataFrame:
    """Link cross-shard candidates, using one tile per pair of shards. Returns pairs of labels to merge."""

    def find_label_merges(tile: int, rows: Iterator[tuple]) -> set[tuple]:
        labels, shards, signatures, shingle_sets = zip(*rows)
        roots = _link(
            np.array(labels),
            np.array(shards),
            signatures,
            shingle_sets,
            minhash_filter,
            threshold,
        )
        return {
            (label, root)
            for label, root in zip(labels, roots.tolist())
            if label != root
        }

    tile = xxhash64(least("shard", "other"), greatest("shard", "other"))
    tiles = candidates.withColumn("other", explode("other_shards"))
    tiles = tiles.select(tile.alias("tile"), "label", "shard", "signature", "shingles")
    return map_groups(tiles, ["shard"], "label long, root long", find_label_merges)


def _link(
    labels: np.ndarray,
    sides: np.ndarray,
    packed_signatures: tuple[bytes, ...],
    packed_sets: tuple[bytes, ...],
    minhash_filter: MinHashFilter,
    threshold: float,
) -> np.ndarray:
    """Compare a tile's nodes across different sides, and merge matching components under their smallest label."""
    signatures = _to_signature_matrix(packed_signatures)
    shingle_sets = [np.frombuffer(packed, np.uint64) for packed in packed_sets]
    bands = minhash_filter.bands(signatures)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    for i in range(1, len(labels)):
        candidates = np.flatnonzero((labels[:i] != labels[i]) & (sides[:i] != sides[i]))
        candidates = minhash_filter.survivors(signatures, bands, i, candidates)
        batch_size = 1
        # One match per component is enough, so verify a single candidate first and the rest in growing batches.
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                batch_size * 16,
            )
            matched_labels = labels[
                batch[
                    _meets_jaccard_threshold(
                        shingle_sets[i],
                        [shingle_sets[j] for j in batch],
                        min_similarity,
                    )
                ]
            ]
            if len(matched_labels):
                is_merged = np.isin(labels, [*matched_labels, labels[i]])
                labels[is_merged] = labels[is_merged].min()
                candidates = candidates[~is_merged[candidates]]
    return labels


def _meets_jaccard_threshold(
    shingles: np.ndarray, other_sets: list[np.ndarray], min_similarity: Fraction
) -> np.ndarray:
    """Return a mask of the sorted sets whose Jaccard similarity with `shingles` is at least `min_similarity`.

    The comparison uses integer arithmetic, so it is exact.
    """
    offsets = lengths_to_offsets(map(len, other_sets))
    flattened = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, flattened), mode="clip") == flattened
    )
    n_shared = np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
    return (
        n_shared * min_similarity.denominator
        >= (len(shingles) + np.diff(offsets) - n_shared) * min_similarity.numerator
    )


def _to_signature_matrix(signatures: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
