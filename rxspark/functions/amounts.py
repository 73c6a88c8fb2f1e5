"""Column expressions for sums, ratios and amount formatting.

Money is summed as decimals, so totals do not depend on row order; only ratios are doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nullif,
    try_divide,
    when,
)

from rxspark.functions import ColumnOrName, column

MONEY_TYPE = "decimal(18,5)"
MONEY_TOTAL_TYPE = "decimal(28,5)"

SPENDING_COLUMNS = ("items", "actual_cost", "quantity")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Sums of `*_cost` columns are cast to `MONEY_TOTAL_TYPE`."""
    return [
        (
            F.sum(name).cast(MONEY_TOTAL_TYPE)
            if name.endswith("_cost")
            else F.sum(name)
        ).alias(name)
        for name in names
    ]


def row_count() -> Column:
    """Count the rows in a group, aliased as `row_count`."""
    return count("*").alias("row_count")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match `condition`; 0 if there are none."""
    return coalesce(F.sum(when(condition, column(value))), lit(0))


def fixed(amount: ColumnOrName, places: int = 2) -> Column:
    """Format a decimal to exactly `places` decimal places, rounding half away from zero, without separators."""
    return column(amount).cast(f"decimal(38,{places})").cast("string")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; null if the denominator is null or 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage; null if the denominator is null or 0."""
    return safe_divide(column(numerator).cast("double") * 100, denominator)


def rounded_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round to the nearest integer, rounding half away from zero.

    Integer division keeps the result exact, whereas floating-point error could misround values near .5.
    """
    abs_denominator = nullif(F.abs(denominator), lit(0))
    magnitude = call_function(
        "div", F.abs(numerator) * 2 + abs_denominator, abs_denominator * 2
    )
    return when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)
