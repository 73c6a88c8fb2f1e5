"""Fuzzy-match dispensing list entries to practices, tolerating typos, abbreviations and old addresses.

Entries and practices each generate about three dozen *blocking keys*, such as the name with one letter
deleted plus the postcode. An entry is scored against every candidate (a practice's name, address and
postcode) that shares a key with it. In oversized blocks, candidates at the entry's address or within one
typo of its postcode are scored first, and candidates are pruned only if they cannot reach its best score
so far. Only an entry with no close match is compared with the whole block, which costs time but not recall.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from rxspark.functions import text
from rxspark.operators.newest import get_latest_records
from rxspark.operators.skew import salted_join
from rxspark.plans.dimensions.dispensing import get_latest_dispensing_list
from rxspark.plans.dimensions.practices import filter_practice_records
from rxspark.runtime import broadcast_if_small, checkpoint
from rxspark.sources.tables import load

# Generic words that source lists add, omit and abbreviate inconsistently.
NAME_STOPWORDS = (
    "the and dr drs surgery surg clinic practice prac medical med health hlth centre center ctr family group partners"
).split()
ADDRESS_STOPWORDS = "road rd street st lane ln avenue ave close cl drive".split()

ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöùúûüŵýÿŷ"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuwyyy"

# Weight of each field in the match score (0 to 1), and the minimum score for a match.
FIELD_WEIGHTS = {"name": 0.5, "address": 0.3, "postcode": 0.2}
MIN_SCORE = 0.8

# Similarity assigned when one string is a shortened or reordered form of the other.
_REWORDED_SIMILARITY = 0.9

# A block with more candidates than this is oversized (`crowded`). This affects performance only, not results.
MAX_BLOCK_SIZE = 50

# Each blocking key is a hash of some of a row's fields, and is omitted if any of them is null.
_BUILDING_KEY_SQL = "'building|' || parts.address || '|' || parts.postcode"
_EXACT_KEYS_SQL = f"""transform(
    array_compact(array(
        'all|' || parts.full_name || '|' || parts.address || '|' || parts.postcode,
        'full name|' || parts.full_name || '|' || parts.postcode,
        'name|' || parts.name,
        {_BUILDING_KEY_SQL},
        'start|' || left(parts.name, 4) || '|' || parts.postcode,
        'start|' || left(parts.name, 4) || '|' || parts.address,
        'end|' || right(parts.name, 4) || '|' || parts.postcode,
        'end|' || right(parts.name, 4) || '|' || parts.address,
        'words|' || array_join(sort_array(split(parts.name, ' ')), ' ') || '|' || parts.postcode)),
    key -> xxhash64(key))"""

# The name and each of its single-character deletions, combined with the postcode. Two names that
# differ by one substitution, deletion, insertion or transposition share one of these keys.
_TYPO_KEYS_SQL = """if(
    parts.name IS NULL OR parts.postcode IS NULL,
    array(),
    transform(
        sequence(0, length(parts.name)),
        at -> xxhash64(left(parts.name, at) || substr(parts.name, at + 2), parts.postcode)))"""

# The prefix or suffix of each field, in all eight combinations. A wrong character leaves either the prefix
# or the suffix intact, so one of these keys still matches when every field has a typo.
_AFFIX_EXPRS = (
    ("left(parts.name, 2)", "right(parts.name, 2)"),
    ("left(parts.address, 4)", "right(parts.address, 4)"),
    ("left(parts.postcode, 2)", "right(parts.postcode, 3)"),
)
_AFFIX_COMBINATIONS_SQL = ", ".join(
    f"'{index}|' || " + " || '|' || ".join(affixes)
    for index, affixes in enumerate(product(*_AFFIX_EXPRS))
)
_AFFIX_KEYS_SQL = (
    f"transform(array_compact(array({_AFFIX_COMBINATIONS_SQL})), key -> xxhash64(key))"
)

# Join keys that an entry and a candidate share if their addresses are equal, their postcodes are at most one
# edit apart, or one postcode is a prefix of the other. A prefix joins only to a full postcode, never to a prefix.
_LOCATION_KEYS_SQL = """array_distinct(array_compact(concat(
    array('address|' || {own}.address, 'whole {own}|' || {own}.postcode),
    flatten(transform(
        sequence(0, coalesce(length({own}.postcode), 0)),
        at -> array(
            'postcode|' || left({own}.postcode, at) || substr({own}.postcode, at + 2),
            'whole {other}|' || nullif(left({own}.postcode, at), {own}.postcode)))))))"""


def match_entries_to_practices(
    entries: DataFrame,
    org_records: DataFrame,
    min_score: float = MIN_SCORE,
    max_holders: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Match each entry to its best-scoring `practice`, using all current and historical names and addresses.

    `status` is 'exact' if name and postcode are equal ignoring case and whitespace, and 'fuzzy' for any
    other match that reaches `min_score`. 'address_only' is a weaker match that needs manual review: the
    name does not match, but the practice is the only one at that address. `practice` is null if the
    status is 'ambiguous' (several practices tie) or 'unmatched'. Equal scores, such as for the old and
    new codes of one surgery, are resolved in favour of the most recently listed practice.
    """
    practice_variants = (
        filter_practice_records(org_records)
        .groupBy("practice", "name", "address", "postcode")
        .agg(F.max("folder").alias("last_seen"))
    )
    # Practices with identical normalised fields get identical scores, so deduplicate to the most recent one.
    candidates = practice_variants.select(
        _parts().alias("parts"), "practice", "last_seen", lit(False).alias("shared")
    )
    candidates = get_latest_records(
        candidates, ["parts"], ["last_seen", "practice"], shared=_is_tied("last_seen")
    )
    keyed_entries = checkpoint(
        _with_match_keys(entries.select("row_id", _parts().alias("parts")))
    )
    keyed_candidates = _with_match_keys(candidates).withColumnRenamed("parts", "known")
    keyed_candidates = checkpoint(
        keyed_candidates.join(
            broadcast_if_small(keyed_entries.select("key").distinct()),
            "key",
            "left_semi",
        )
    )
    best_matches = _find_best_candidates(
        keyed_entries, keyed_candidates, min_score, max_holders
    )

    status = (
        when(col("shared"), "ambiguous")
        .when(isnull("score"), "unmatched")
        .when(_is_exact_match(), "exact")
        .when(col("fits"), "fuzzy")
        .otherwise("address_only")
    )
    return entries.join(best_matches, "row_id", "left").select(
        *entries.columns,
        when(status != "ambiguous", col("practice")).alias("practice"),
        col("known.full_name").alias("matched_name"),
        col("known.postcode").alias("matched_postcode"),
        "score",
        status.alias("status"),
    )


def _find_best_candidates(
    asked: DataFrame, candidates: DataFrame, min_score: float, max_holders: int
) -> DataFrame:
    """Score each entry in `asked` against the candidates in its blocks that could win or tie, and keep the best."""
    untied_last_seen = when(~_is_tied("last_seen"), F.max("last_seen")).alias(
        "alone_in"
    )
    block_stats = checkpoint(
        candidates.groupBy("key").agg(count("*").alias("holders"), untied_last_seen)
    )
    candidates = checkpoint(
        salted_join(candidates, block_stats, "key", "holders").withColumn(
            "crowded", col("holders") > max_holders
        )
    )
    is_sole_occupant = expr(
        f"key = xxhash64({_BUILDING_KEY_SQL}) AND last_seen <=> alone_in AS sole_occupant"
    )
    pair_columns = [
        "row_id",
        "parts",
        "known",
        "practice",
        "last_seen",
        "shared",
        is_sole_occupant,
    ]

    def score_and_filter(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("score", _match_score(col("parts"), col("known")))
        return pairs.withColumn(
            "fits", _is_exact_match() | (col("score") >= min_score)
        ).filter("fits OR sole_occupant")

    def with_best_score(matches: DataFrame) -> DataFrame:
        best_scores = matches.filter("fits").select(
            "row_id", col("score").alias("best")
        )
        return asked.join(best_scores, "row_id", "left").fillna({"best": 0.0})

    def with_location_keys(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.withColumn(
            "place", explode(expr(_LOCATION_KEYS_SQL.format(own=own, other=other)))
        )

    small_block_pairs = asked.join(candidates.filter("NOT crowded"), "key")
    best_matches = checkpoint(
        _select_best_matches(
            score_and_filter(small_block_pairs.select(pair_columns).distinct())
        )
    )

    oversized_blocks = candidates.filter("crowded")
    # With no null fields, only a candidate equal on every field can score 1, and its 'all' block is not oversized.
    can_win_or_tie = expr(
        "best < 1 OR parts.address || parts.postcode IS NULL OR NOT (has.address AND has.postcode)"
    )
    entry_locations = with_location_keys(
        with_best_score(best_matches), "parts", "known"
    )
    candidate_locations = with_location_keys(oversized_blocks, "known", "parts")
    is_duplicate_pair = expr(
        "coalesce(parts.postcode = known.postcode AND place != 'postcode|' || parts.postcode, false)"
    )
    location_pairs = _tiled_pairs(
        entry_locations, candidate_locations, can_win_or_tie, max_holders, "place"
    ).filter(~is_duplicate_pair)
    best_matches = checkpoint(
        _select_best_matches(
            best_matches.unionByName(
                score_and_filter(location_pairs.select(pair_columns))
            )
        )
    )

    fallback_pairs = _tiled_pairs(
        with_best_score(best_matches),
        oversized_blocks,
        col("best") <= _max_score_without_location_match(),
        max_holders,
    )
    return _select_best_matches(
        best_matches.unionByName(score_and_filter(fallback_pairs.select(pair_columns)))
    )


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    """Keep the top-ranked match for each entry, setting `shared` if another practice ties with it."""
    rank_columns = ["fits", "score", "last_seen"]
    return get_latest_records(
        scored_pairs,
        ["row_id"],
        [*rank_columns, "practice", "known"],
        shared=_is_tied(*rank_columns),
    )


def _tiled_pairs(
    asked: DataFrame, crowd: DataFrame, wanted: Column, tile_size: int, *also_on: str
) -> DataFrame:
    """Join entries (`asked`) to candidates (`crowd`) on the blocking key and `also_on`, filtered by `wanted`.

    `wanted` may reference `has`, which flags the candidate's non-null fields. Candidates are salted into
    tiles and each entry is replicated to every tile, so that no single task processes a whole oversized block.
    """
    join_keys = ["key", *also_on]
    non_null_flags = expr(
        "struct(known.address IS NOT NULL AS address, known.postcode IS NOT NULL AS postcode)"
    )
    crowd = crowd.withColumn("has", non_null_flags)
    tile_counts = checkpoint(
        crowd.groupBy(*join_keys, "has").agg(
            ceil(count("*") / tile_size).alias("tiles")
        )
    )
    salted_candidates = crowd.join(tile_counts, [*join_keys, "has"]).withColumn(
        "tile", expr("pmod(xxhash64(known), tiles)")
    )
    filtered_entries = (
        asked.join(tile_counts, join_keys)
        .filter(wanted)
        .repartition(asked.sparkSession.sparkContext.defaultParallelism)
    )
    replicated_entries = filtered_entries.withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    ).drop("tiles")
    return replicated_entries.join(salted_candidates, [*join_keys, "has", "tile"])


def _max_score_without_location_match() -> Column:
    """Return an upper bound on the score of a candidate with no shared location key, given its `has` flags."""
    # Insertions give the highest edit similarity: one character for an address, two for a postcode.
    max_similarities = {
        "address": expr(
            f"greatest(length(parts.address) / (length(parts.address) + 1), {_REWORDED_SIMILARITY}D)"
        ),
        "postcode": expr(
            "coalesce(length(parts.postcode) / (length(parts.postcode) + 2), 0)"
        ),
    }
    weighted_sum = total_weight = lit(FIELD_WEIGHTS["name"])
    for field, similarity in max_similarities.items():
        weight = (col("parts")[field].isNotNull() & col("has")[field]).cast(
            "int"
        ) * FIELD_WEIGHTS[field]
        weighted_sum = weighted_sum + weight * similarity
        total_weight = total_weight + weight
    # Add a tolerance because scores may be rounded up.
    return weighted_sum / total_weight + 1e-6


def _is_exact_match() -> Column:
    return expr(
        "coalesce(parts.full_name = known.full_name AND parts.postcode = known.postcode, false)"
    )


def _is_tied(*rank_columns: str) -> Column:
    """Return whether a group's top rows by `rank_columns` represent more than one practice."""
    practice_hash = xxhash64("practice")
    max_hash, min_hash = (
        max_by(practice_hash, struct(*rank_columns, tiebreaker))
        for tiebreaker in (practice_hash, bitwise_not(practice_hash))
    )
    return (max_hash != min_hash) | max_by("shared", struct(*rank_columns, "shared"))


def _words(value: str, stopwords: list[str]) -> Column:
    """Lowercase a text column, strip accents and punctuation, and remove stopwords unless nothing else remains."""
    normalized = translate(lower(value), ACCENTED_CHARS + "'’", UNACCENTED_CHARS)
    tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    without_stopwords = array_join(array_except(tokens, lit(stopwords)), " ")
    return coalesce(
        text.trim_to_null(without_stopwords), text.trim_to_null(array_join(tokens, " "))
    )


def _parts() -> Column:
    """Return a struct of the row's normalised name, address and postcode."""
    return struct(
        _words("name", NAME_STOPWORDS).alias("name"),
        _words("address", ADDRESS_STOPWORDS).alias("address"),
        text.postcode_key("postcode").alias("postcode"),
        text.name_key("name").alias("full_name"),
    )


def _with_match_keys(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per blocking `key` derived from its `parts`.

    The explode multiplies the row count, so even a small input is first repartitioned across all cores.
    """
    keys = array_distinct(
        concat(expr(_EXACT_KEYS_SQL), expr(_TYPO_KEYS_SQL), expr(_AFFIX_KEYS_SQL))
    )
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    ).withColumn("key", explode(keys))


def _text_similarity(one: Column, other: Column) -> Column:
    """Return Levenshtein similarity from 0 to 1, with a floor of 0.9 if one string shortens or reorders the other."""
    edit_similarity = 1 - levenshtein(one, other) / greatest(length(one), length(other))
    left_tokens = split(one, " ")
    right_tokens = split(other, " ")
    is_token_subset = size(array_intersect(left_tokens, right_tokens)) == least(
        size(left_tokens), size(right_tokens)
    )
    return greatest(
        edit_similarity,
        when(
            is_token_subset | one.startswith(other) | other.startswith(one),
            _REWORDED_SIMILARITY,
        ),
    )


def _match_score(entry: Column, candidate: Column) -> Column:
    """Return the weighted mean similarity of the fields present on both sides. A null name has similarity 0."""
    similarities = {
        field: _text_similarity(entry[field], candidate[field])
        for field in FIELD_WEIGHTS
    }
    # A misspelled stopword is not removed, so also compute the edit distance between the full names.
    full_name_distance = levenshtein(entry["full_name"], candidate["full_name"])
    name_similarity = greatest(
        similarities["name"],
        1
        - full_name_distance / least(length(entry["name"]), length(candidate["name"])),
    )
    # Stopwords only break ties between otherwise identical names.
    similarities["name"] = coalesce(
        0.98 * name_similarity + 0.02 * (full_name_distance == 0).cast("int"), lit(0.0)
    )
    weighted_sum = sum(
        coalesce(similarities[field] * weight, lit(0.0))
        for field, weight in FIELD_WEIGHTS.items()
    )
    total_weight = sum(
        similarities[field].isNotNull().cast("int") * weight
        for field, weight in FIELD_WEIGHTS.items()
    )
    return F.round(weighted_sum / total_weight, 6)


def dispensing_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry in the latest dispensing list to its most likely practice."""
    org_records = load(spark, data_dir, "org_records")
    return match_entries_to_practices(
        get_latest_dispensing_list(org_records), org_records
    )
