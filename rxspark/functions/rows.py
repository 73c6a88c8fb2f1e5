"""Column expressions that explode rows or look up literal values without a join."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Emit one row for each mapping of column names to columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def explode_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row for each label whose condition is true, and no rows if none match."""
    labels = (
        when(condition, array(lit(label))).otherwise(array())
        for label, condition in conditions.items()
    )
    return explode(concat(*labels))


def map_lookup(key_col: str, mapping: Mapping[str, Any]) -> Column:
    """Look up the value of `key_col` in a small literal map; null if the key is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)),
        col(key_col),
    )
