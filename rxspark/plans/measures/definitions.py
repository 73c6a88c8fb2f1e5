"""Data-driven measure definitions: adding a measure requires a new table row and no code changes."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxspark.functions.amounts import SPENDING_COLUMNS
from rxspark.runtime import collect_bounded

MAX_MEASURES = 10_000
MAX_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Measure:
    """Definition of a ratio computed per organisation and month.

    The numerator sums `metric` over drugs matching any of `numerator_prefixes`. The denominator does
    the same for `denominator_prefixes` or, if `scheme` is set, is the population weighted by that
    scheme. The published value is rounded to `places` decimal places.
    """

    measure_id: str
    metric: str
    numerator_prefixes: Sequence[str]
    denominator_prefixes: Sequence[str] = ()
    scheme: str | None = None
    places: int = 3

    def __post_init__(self) -> None:
        if self.measure_id is None:
            raise ValueError("a measure has no id")
        if self.metric not in SPENDING_COLUMNS:
            raise ValueError(
                f"measure {self.measure_id}: metric {self.metric!r} is not one of {', '.join(SPENDING_COLUMNS)}"
            )
        if self.places not in range(MAX_DECIMAL_PLACES + 1):
            raise ValueError(
                f"measure {self.measure_id}: places must be from 0 to {MAX_DECIMAL_PLACES}, not {self.places}"
            )


def load_measures(measure_defs: DataFrame) -> list[Measure]:
    """Collect and validate the measure definitions. Null prefixes and null lists match nothing."""
    measures = [
        Measure(
            row.measure_id,
            row.metric,
            _drop_null_prefixes(row.numerator_prefixes),
            _drop_null_prefixes(row.denominator_prefixes),
            row.scheme,
            row.places,
        )
        for row in collect_bounded(measure_defs, MAX_MEASURES, "measure definitions")
    ]
    duplicate_ids = [
        measure_id
        for measure_id, count in Counter(m.measure_id for m in measures).items()
        if count > 1
    ]
    if duplicate_ids:
        raise ValueError(f"measures defined more than once: {', '.join(duplicate_ids)}")
    return sorted(measures, key=lambda measure: measure.measure_id)


def _drop_null_prefixes(prefixes: Iterable[str | None] | None) -> tuple[str, ...]:
    return tuple(prefix for prefix in prefixes or () if prefix is not None)
