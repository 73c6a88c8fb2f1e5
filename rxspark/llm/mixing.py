"""Resample sources to target mixture weights using entropy balancing.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all sampling rates that give each
source its target word count, those with the lowest relative entropy to one copy per document are

    rate = min(max_copies, exp(source tilt * document size)).

The tilts minimize the convex dual, whose gradient is the expected word count minus the target. Each Newton
step computes the gradient and Hessian in one Spark aggregation. Rates depend only on source and size, so
the solver runs on counts per (source, size) stratum instead of the texts. Rounding ranks only the document
hashes (`draw`) to find each stratum's cutoff for an extra copy, which avoids shuffling the texts.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from rxspark.llm.batches import map_groups
from rxspark.llm.words import word_count
from rxspark.runtime import (
    ScratchSpace,
    broadcast_if_small,
    collect_bounded,
    get_shuffle_partitions,
)
from rxspark.sources.literals import create_literal_df

# Per-source weights are configuration, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 200

Source = str | None

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the copies per document so that sources follow `weights` and total `volume` times the corpus size.

    `weights` is either a mapping from `source` to weight (0 if missing), or a sequence cycled over the
    sources in code point order, nulls last. `size` is a document's token count and defaults to its word count.
    Returns each input row with `size`, `source_size`, `target` (see `compute_capped_targets`), `rate` and
    `copies`, which is the rate rounded up or down. A source deviates from its target by at most half its
    largest document, and typically by half its smallest. Results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Documents with no words or null text have size 0 and get
    no copies. Duplicate rows and null IDs are handled like any other row. Empty input gives an empty result.
    Documents are never split or truncated, so a very long one can shift its source off target by up to its size.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    spark = docs.sparkSession
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    key_cols = [
        _source_key().alias("key"),
        size.alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ]
    # One stratum can hold a third of all rows, so bucket it by the leading bits of the draw to limit skew.
    bucket = shiftright("draw", 64 - get_shuffle_partitions(spark).bit_length())

    with ScratchSpace(spark) as scratch:
        draws = scratch.table(
            docs.groupBy(*key_cols)
            .agg(count("*").alias("n"))
            .withColumn("cell", bucket)
        )
        strata = scratch.table(draws.groupBy("key", "size").agg(F.sum("n").alias("n")))
        totals = strata.groupBy("key").agg(
            expr("sum(n * size) AS size"), expr("min(nullif(size, 0)) AS least")
        )
        sources = sorted(
            collect_bounded(totals, MAX_SOURCES, "sources"),
            key=lambda row: (not row.key, row.key),
        )
        if isinstance(weights, Mapping):
            source_weights = [
                weights.get(row.key[1:] if row.key else None, 0) for row in sources
            ]
        else:
            source_weights = [weight for weight, _ in zip(cycle(weights), sources)]
        targets = compute_capped_targets(
            [row.size for row in sources], source_weights, volume, max_copies
        )
        duals = {
            row.key: _Dual.of(row.size, row.least, target, max_copies)
            for row, target in zip(sources, targets)
        }
        _solve_duals(strata, duals, max_copies)

        source_stats = [
            (row.key, row.size, target) for row, target in zip(sources, targets)
        ]
        source_stats = create_literal_df(
            spark, source_stats, "key string, source_size long, target double"
        )
        allocations = scratch.table(
            _allocate_extra_copies(_compute_sampling_rates(strata, duals, max_copies))
        )
        sampling_plan = scratch.keep(
            allocations.drop("extra").join(
                _find_cutoff_draws(draws, allocations), ["key", "size"], "left"
            )
        )

    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    joined = docs.select(*key_cols, struct(*passthrough_cols).alias("row")).join(
        broadcast_if_small(sampling_plan), ["key", "size"], "left"
    )
    flagged = joined.withColumn("is_extra", expr("coalesce(draw <= last_draw, false)"))
    if not sampling_plan.dropna(subset="tied_extra").isEmpty():
        is_tied = expr("tied_extra IS NOT NULL AND draw = last_draw")
        tie_rank = row_number().over(Window.partitionBy("key", "size").orderBy("draw"))
        flagged = flagged.filter(~is_tied).union(
            joined.filter(is_tied).withColumn("is_extra", tie_rank <= col("tied_extra"))
        )
    copies = expr("floor(rate) + bigint(is_extra) AS copies")
    return flagged.join(broadcast(source_stats), "key", "left").select(
        "row.*", *_ADDED_COLUMNS[:-1], copies
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1).cast("long"), "copies"))
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_copies: int
) -> list[float]:
    """Allocate `volume * sum(sizes)` by weight, capping each source at `max_copies * size` and redistributing the excess."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_budget = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [0.0] * len(sizes)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        target = min(
            remaining_budget * exact_weights[i] / remaining_weight,
            max_copies * sizes[i],
        )
        targets[i], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - exact_weights[i],
        )
    return targets


def _source_key() -> Column:
    """Return a non-null join key for `source`: an empty string if null, otherwise the source prefixed with "="."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


@dataclass
class _Dual:
    """Solver state for one source's tilt, bracketed by `low` and `high`."""

    target: float
    tilt: float
    low: float
    high: float

    @staticmethod
    def of(
        size: int, min_doc_size: int | None, target: float, max_copies: int
    ) -> "_Dual":
        """Initialize the tilt to 0, or directly to the solution if the source is excluded or capped at `max_copies`."""
        if target <= 0 or target >= max_copies * size:
            limit = math.inf if target > 0 else -math.inf
            return _Dual(target, limit, limit, limit)
        # At this tilt, even the smallest document reaches the source's required average rate.
        tilt_bound = math.log(target / size) / min_doc_size
        return _Dual(target, 0.0, min(0.0, tilt_bound), max(0.0, tilt_bound))

    def step(self, expected_size: float, curvature: float) -> None:
        """Take a Newton step on the log of the expected size, falling back to bisection if it leaves the bracket."""
        if abs(expected_size - self.target) <= max(0.01, 1e-12 * self.target):
            self.low = self.high = self.tilt
            return
        self.low, self.high = (
            (self.tilt, self.high)
            if expected_size < self.target
            else (self.low, self.tilt)
        )
        newton_tilt = (
            self.tilt
            + math.log(self.target / expected_size) * expected_size / curvature
            if expected_size and curvature
            else math.nan
        )
        self.tilt = (
            newton_tilt
            if self.low <= newton_tilt <= self.high
            else (self.low + self.high) / 2
        )


def _compute_sampling_rates(
    strata: DataFrame, duals: Mapping[str, _Dual], max_copies: int
) -> DataFrame:
    """Return the strata of the sources in `duals` with their sampling `rate`."""
    tilts = [(key, dual.tilt) for key, dual in duals.items()]
    tilts = create_literal_df(strata.sparkSession, tilts, "key string, tilt double")
    rate = expr(f"if(size = 0, 0, least(exp(tilt * size), {max_copies}))")
    return strata.join(broadcast(tilts), "key").select(
        "key", "size", "n", rate.alias("rate")
    )


def _solve_duals(
    strata: DataFrame, duals: Mapping[str, _Dual], max_copies: int
) -> None:
    """Update all tilts in place until they converge. Sums use decimals so that they do not depend on row order."""
    expected_size = expr("sum(cast(rate * n * size AS decimal(38, 9)))")
    curvature = expr(
        f"sum(cast(if(rate < {max_copies}, rate * n * size * size, 0) AS decimal(38, 9)))"
    )
    for _ in range(MAX_NEWTON_STEPS):
        unconverged = {key: dual for key, dual in duals.items() if dual.low < dual.high}
        if not unconverged:
            return
        for key, *sums in (
            _compute_sampling_rates(strata, unconverged, max_copies)
            .groupBy("key")
            .agg(expected_size, curvature)
            .collect()
        ):
            duals[key].step(*map(float, sums))
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _find_cutoff_draws(draws: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find each stratum's `last_draw` that gets an extra copy, by locating its bucket and then ranking within it.

    Duplicate rows share a draw. If only some rows tied at the cutoff get an extra copy, `tied_extra` is their count.
    """

    def filter_to_cutoff(counts: DataFrame, *keys: str) -> DataFrame:
        preceding_count = F.sum("n").over(
            Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        ) - col("n")
        return counts.withColumn("extra", col("extra") - preceding_count).filter(
            "extra BETWEEN 1 AND n"
        )

    bucket_keys = ["key", "size", "cell"]
    bucket_counts = (
        draws.groupBy(*bucket_keys)
        .agg(F.sum("n").alias("n"))
        .join(allocations.filter("extra > 0"), ["key", "size"])
    )
    cutoffs = filter_to_cutoff(
        draws.join(
            filter_to_cutoff(bucket_counts, *bucket_keys).select(*bucket_keys, "extra"),
            bucket_keys,
        ),
        *bucket_keys,
        "draw",
    )
    return cutoffs.selectExpr(
        "key", "size", "draw AS last_draw", "nullif(extra, n) AS tied_extra"
    )


def _allocate_extra_copies(strata: DataFrame) -> DataFrame:
    """Compute how many documents in each stratum get an `extra` copy beyond the floor of the rate.

    Uses error diffusion: each source's strata are processed in descending size order, carrying the rounding
    error (in words) forward. The scan reads one row per distinct size, regardless of how large the source is.
    """

    def diffuse_rounding_error(key: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        residual = 0.0
        for _, size, n, rate in rows:
            residual += rate % 1 * n * size
            extra = min(n, max(0, round(residual / size))) if rate % 1 else 0
            residual -= extra * size
            yield key, size, rate, extra

    with_sort_key = strata.selectExpr("key", "-size AS descending", "size", "n", "rate")
    return map_groups(
        with_sort_key,
        ["descending"],
        "key string, size long, rate double, extra long",
        diffuse_rounding_error,
    )
