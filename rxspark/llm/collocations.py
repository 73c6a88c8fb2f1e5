"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    isnull,
    struct,
)

from rxspark.llm.phrase_counts import count_phrases
from rxspark.operators.ranking import with_position
from rxspark.runtime import ScratchSpace

# Scores are Dice coefficients, stored as integers scaled by this factor.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    top: int | None = None,
) -> DataFrame:
    """Rank each language's phrases of two to `max_words` words that occur at least `min_count` times.

    A phrase with count `a` can be split into a prefix with count `l` and a suffix with count `r`. Its
    `score` is the minimum of 2a / (l + r) over all splits, in integer millionths; ties use the earliest
    split. A phrase is dropped if a longer frequent phrase containing it has at least
    `absorbed_percent` percent of its count. All arithmetic is exact.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (the language's word count) and `score`, limited to
    the `top` phrases per language if set. Score ties are broken by descending `a`, then by phrase byte order.
    See `count_phrases` for tokenization and the handling of nulls, long texts, duplicate rows and empty input.
    """
    counts = count_phrases(docs, min_count, max_words)
    phrases = counts.filter("n_words >= 2").withColumnRenamed("count", "a")
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.table(_drop_subsumed_phrases(phrases, absorbed_percent))
        scored = scratch.table(_find_weakest_splits(candidates, counts))
        with_sort_keys = scored.withColumns(
            {"weakness": -col("score"), "rarity": -col("a")}
        )
        ranked = with_position(
            with_sort_keys, ["lang"], ["weakness", "rarity", "phrase"]
        )
    if top is not None:
        ranked = ranked.filter(col("position") <= top)
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    return ranked.join(totals, "lang").selectExpr(
        "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(phrases: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside a longer phrase.

    A phrase is never more frequent than its subphrases, so only phrases one word longer need to be checked.
    """
    subphrases = array(_subphrase("n_words - 1"), _subphrase("1 - n_words"))
    exploded = phrases.filter("n_words > 2").select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    superphrase_counts = exploded.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    not_subsumed = isnull("longer") | (
        _to_wide_decimal("longer") * 100 < _to_wide_decimal("a") * threshold_percent
    )
    return (
        phrases.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    splits = phrases.withColumn("k", explode(expr("sequence(1, n_words - 1)")))
    score = call_function(
        "div",
        _to_wide_decimal("a") * (2 * SCORE_SCALE),
        _to_wide_decimal("l") + _to_wide_decimal("r"),
    )
    return (
        splits.withColumns(
            {"first": _subphrase("k"), "rest": _subphrase("k - n_words")}
        )
        .join(
            counts.selectExpr("lang", "phrase AS first", "count AS l"),
            ["lang", "first"],
        )
        .join(
            counts.selectExpr("lang", "phrase AS rest", "count AS r"), ["lang", "rest"]
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
    )


def _subphrase(n_words_expr: str) -> Column:
    """Return the first `n_words_expr` words of `phrase`, or the last words if the SQL expression is negative."""
    return expr(f"substring_index(phrase, ' ', {n_words_expr})")


def _to_wide_decimal(column: str) -> Column:
    return col(column).cast("decimal(20,0)")
