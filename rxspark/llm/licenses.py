"""License detection using only DataFrame functions: MinHash LSH retrieves templates and containment verifies them.

Texts are split into overlapping windows of shingles, and templates into pieces short enough to fit
entirely in one window wherever they occur. This puts a lower bound on the Jaccard similarity between a
window and a piece it contains, regardless of text and template length, and that bound determines the
number of bands. Windows with too few template shingles to contain a piece are not hashed.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from rxspark.llm.license_templates import ALL_TEMPLATES
from rxspark.runtime import broadcast_if_small, checkpoint, collect_bounded

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 4
PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1
MAX_TEMPLATE_SHINGLES = 1_000_000

# Templates up to this length use one row per band instead of two, which would require too many bands.
_SHORT_TEMPLATE_SHINGLES = 2

# A match must fit in a single span of at most 1.5 times the template length plus this many shingles.
SPAN_SLACK = 32

# Number of span start positions tried per template length of text.
_SPAN_STARTS = 8

# Templates above this length are indexed with fewer pieces. This only affects the index size.
_DENSELY_INDEXED_SHINGLES = 64


def count_required_bands(
    piece_shingles: int, min_containment: float, rows: int, miss_probability: float
) -> int:
    """Return the number of LSH bands needed to miss a matching window and piece with at most `miss_probability`."""
    min_shared = _min_shared_shingles(piece_shingles, min_containment)
    similarity = min_shared / (WINDOW_SHINGLES + piece_shingles - min_shared)
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows)))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = ALL_TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Detect license notices in each document. `templates` maps each license to notices of at least three words.

    Words are lowercased runs of letters and digits. A text matches a template if a single span contains
    at least `min_containment` of the template's three-word shingles, including a majority of those with
    a digit, which distinguishes license versions. One changed word affects up to three shingles, so a
    full license tolerates many edits, while a one-line notice must match almost verbatim. If the shingles
    are contiguous, the false negative rate is at most `miss_probability`. A match is dropped when a
    match with higher containment covers all of its shingles.

    Returns `doc_id`, the sorted `licenses`, and `matches` with the highest `containment` per `license`.
    Both arrays are empty for null, empty or unlicensed text. Texts are not truncated. Rows with the same
    `doc_id`, including null, are merged into one row with all their matches. Empty input gives an empty result.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    notices = _build_notices(docs, templates)
    pieces = checkpoint(_split_into_pieces(notices))
    min_sizes = (
        pieces.select(explode("shingles"), F.size("shingles").alias("size"))
        .groupBy("col")
        .min("size")
    )
    min_sizes = collect_bounded(min_sizes, MAX_TEMPLATE_SHINGLES, "shingles")
    band_counts = {}
    for rows, size in pieces.select("rows", F.size("shingles")).distinct().collect():
        band_counts[rows] = max(
            band_counts.get(rows, 0),
            count_required_bands(size, min_containment, rows, miss_probability),
        )

    piece_bands = coalesce(
        *(
            when(col("rows") == rows, _band_keys(rows, count))
            for rows, count in band_counts.items()
        )
    )
    lsh_index = (
        _add_minhash_signature(pieces, band_counts)
        .select(explode(piece_bands).alias("band"), "template")
        .distinct()
    )
    window_bands = concat(
        *(_band_keys(rows, count) for rows, count in band_counts.items())
    )

    candidate_docs = checkpoint(
        _find_candidate_docs(
            docs,
            {
                shingle: _min_shared_shingles(size, min_containment)
                for shingle, size in min_sizes
            },
        )
    )
    windows = candidate_docs.select("row", explode("windows").alias("shingles"))
    candidate_pairs = (
        _add_minhash_signature(windows, band_counts)
        .select("row", explode(window_bands).alias("band"))
        .join(broadcast_if_small(lsh_index), "band")
        .select("row", "template")
        .distinct()
    )
    shingle_exprs = "array_distinct(shingles) AS wanted", "size(shingles) AS length"
    template_shingles = broadcast_if_small(
        notices.selectExpr("template", "license", "numbered", *shingle_exprs)
    )

    def meets_containment(shingles: Column) -> Column:
        return F.size(shingles) / F.size("wanted") >= min_containment

    verified = (
        candidate_pairs.join(
            candidate_docs.filter("size(known) > 0").select("row", "known", "places"),
            "row",
        )
        .join(template_shingles, "template")
        .filter(
            meets_containment(col("known"))
            & meets_containment(array_intersect("known", "wanted"))
        )
        .withColumn(
            "found",
            explode(array_distinct(F.filter(_shingles_per_span(), meets_containment))),
        )
        .filter(
            "size(numbered) = 0 OR 2 * size(array_intersect(found, numbered)) > size(numbered)"
        )
        .withColumn("containment", F.size("found") / F.size("wanted"))
        .groupBy("row")
        .agg(collect_list(struct("license", "containment", "found")).alias("hits"))
    )
    return _aggregate_hits(
        candidate_docs.select("row", "doc_id").join(verified, "row", "left")
    )


def _min_shared_shingles(piece_shingles: int, min_containment: float) -> int:
    return math.ceil(min_containment * piece_shingles - 1e-9)


def _shingles_per_span() -> Column:
    """Return the `wanted` shingles found in each span. Spans start at the first such shingle in each stride of the text."""
    occurrences = (
        "filter(arrays_zip(known, places), one -> array_contains(wanted, one.known))"
    )
    span_length = f"int(length + length div 2 + {SPAN_SLACK})"
    stride = f"greatest(length div {_SPAN_STARTS}, 1)"
    span = f"filter(slice(seen, at + 1, {span_length}), other -> other.places < head.places + {span_length})"
    is_span_start = (
        f"NOT head.places div {stride} <=> get(seen, at - 1).places div {stride}"
    )
    span_shingles = f"array_compact(transform(seen, (head, at) -> if({is_span_start}, array_intersect(wanted, {span}.known), NULL)))"
    return expr(f"flatten(transform(array({occurrences}), seen -> {span_shingles}))")


def _to_shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """Replace `text` with its `words` and hashed `shingles`, both in text order."""
    words = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    shingle_words = ", ".join(
        f"words[at + {offset}]" for offset in range(SHINGLE_WORDS)
    )
    start_words = f"slice(words, 1, greatest(size(words) - {SHINGLE_WORDS - 1}, 0))"
    shingles = expr(
        f"transform({start_words}, (word, at) -> xxhash64({shingle_words}))"
    )
    return rows.select(*keep, _evaluate_once(words).alias("words")).withColumn(
        "shingles", _evaluate_once(shingles)
    )


def _evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row. The optimizer may otherwise inline it at every reference."""
    return explode_outer(array(value))


def _build_notices(
    docs: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if not license_texts:
        raise ValueError("there are no templates")
    rows = [
        struct(
            lit(template_id).alias("template"),
            lit(name).alias("license"),
            lit(text).alias("text"),
        )
        for template_id, (name, text) in enumerate(license_texts)
    ]
    templates_df = docs.sparkSession.range(0, 1, 1, 1).select(inline(array(*rows)))
    has_digit = (
        rf"exists(slice(words, at + 1, {SHINGLE_WORDS}), word -> word RLIKE r'\d')"
    )
    digit_shingles = expr(
        f"array_distinct(filter(shingles, (shingle, at) -> {has_digit}))"
    )
    notices = _to_shingles(templates_df, "template", "license").withColumn(
        "numbered", digit_shingles
    )
    if short_notice := notices.filter("size(shingles) = 0").first():
        raise ValueError(
            f"a template of {short_notice.license} has fewer than {SHINGLE_WORDS} words"
        )
    return notices


def _split_into_pieces(notices: DataFrame) -> DataFrame:
    """Split each notice into sliding windows of `PIECE_SHINGLES` shingles. A shorter notice becomes a single piece.

    Long notices use back-to-back pieces: a text that meets the containment threshold also meets it for some piece.
    """
    last_start = greatest(F.size("shingles") - PIECE_SHINGLES + 1, lit(1))
    stride = when(
        F.size("shingles") > _DENSELY_INDEXED_SHINGLES, PIECE_SHINGLES
    ).otherwise(1)
    start = explode(
        array_union(sequence(lit(1), last_start, stride), array(last_start))
    )
    piece = array_distinct(F.slice("shingles", col("start"), PIECE_SHINGLES))
    band_rows = when(F.size("shingles") <= _SHORT_TEMPLATE_SHINGLES, 1).otherwise(2)
    return (
        notices.withColumn("start", start)
        .select("template", piece.alias("shingles"))
        .withColumn("rows", band_rows)
    )


def _find_candidate_docs(
    docs: DataFrame, required_counts: Mapping[int, int]
) -> DataFrame:
    """Return each document's `row` ID, `doc_id`, template shingles (`known`), their positions (`places`) and `windows`.

    `required_counts` maps each template shingle to the fewest shared shingles needed to match any piece
    containing it. A shingle therefore contributes at most 1 / count of a match, and a window is kept
    only if these weights sum to at least one.
    """

    def build_in_predicate(shingle_expr: str, limit: int) -> str:
        return f"{shingle_expr} IN ({', '.join(f'{value}L' for value, count in required_counts.items() if count <= limit)})"

    *lower_counts, max_count = sorted(set(required_counts.values()))
    positions = expr(
        f"array_compact(transform(shingles, (shingle, at) -> if({build_in_predicate('shingle', max_count)}, at, NULL)))"
    )
    scale = math.lcm(*lower_counts, max_count)
    overlap = WINDOW_SHINGLES - WINDOW_STRIDE
    cases = "".join(
        f"WHEN {build_in_predicate('shingles[other]', count)} THEN {scale // count} "
        for count in lower_counts
    )
    weight = f"CASE WHEN other >= number * {WINDOW_STRIDE} + {WINDOW_SHINGLES} THEN 0 {cases}ELSE {scale // max_count} END"
    meets_threshold = f"aggregate(slice(places, rank + 1, {max_count}), 0, (total, other) -> total + {weight}) >= {scale}"
    covering_ids = f"sequence(greatest(at - {overlap}, 0) div {WINDOW_STRIDE}, at div {WINDOW_STRIDE})"
    window_ids = f"array_distinct(flatten(transform(places, (at, rank) -> filter({covering_ids}, number -> {meets_threshold}))))"
    window = f"slice(shingles, int(number) * {WINDOW_STRIDE} + 1, {WINDOW_SHINGLES})"
    return (
        _to_shingles(docs, "doc_id")
        .withColumn("places", _evaluate_once(positions))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "places",
            expr("transform(places, at -> shingles[at]) AS known"),
            expr(f"transform({window_ids}, number -> {window}) AS windows"),
        )
    )


def _add_minhash_signature(
    rows: DataFrame, band_counts: Mapping[int, int]
) -> DataFrame:
    """Add the MinHash signature of `shingles` as `minima`, with enough hashes for every band size."""
    n_hashes = max(band_rows * count for band_rows, count in band_counts.items())
    min_hash = "array_min(transform(shingles, shingle -> xxhash64(seed, shingle)))"
    return rows.withColumn(
        "minima",
        _evaluate_once(expr(f"transform(sequence(1, {n_hashes}), seed -> {min_hash})")),
    )


def _band_keys(rows: int, count: int) -> Column:
    band_hashes = ", ".join(f"minima[band * {rows} + {row}]" for row in range(rows))
    return expr(
        f"transform(sequence(0, {count - 1}), band -> xxhash64(band, {band_hashes}))"
    )


def _aggregate_hits(scanned: DataFrame) -> DataFrame:
    """Drop `hits` subsumed by a hit with higher containment, then aggregate the rest by document."""
    is_subsumed = "other.containment > hit.containment AND size(array_except(hit.found, other.found)) = 0"
    retained_hits = expr(
        f"filter(hits, hit -> NOT exists(hits, other -> {is_subsumed}))"
    )
    best_per_license = (
        scanned.select("doc_id", inline_outer(retained_hits))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )
    match = when(col("license").isNotNull(), struct("license", "containment"))
    matches = best_per_license.groupBy("doc_id").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return matches.select("doc_id", col("matches.license").alias("licenses"), "matches")
