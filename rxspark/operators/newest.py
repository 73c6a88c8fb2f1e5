"""Deduplicate rows by keeping the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from rxspark.functions import ColumnOrName

# Rows from landed files are ordered by month folder, then by arrival order.
ARRIVAL_ORDER = ("folder", "row_id")


def get_latest_records(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName] = ARRIVAL_ORDER,
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` value for each key.

    Named `aggregates` are computed over all rows of the key and replace any column of the same name.

    This uses an aggregation rather than a window, so each task shuffles only one row per key. The
    key columns are taken from the selected row to force a new shuffle in a downstream join, which
    adaptive query execution needs in order to split a skewed key on the other side of that join.
    """
    record_columns = [name for name in rows.columns if name not in aggregates]
    latest_record = max_by(struct(*record_columns), struct(*order)).alias("_winner")
    extra_aggregates = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(*key)
        .agg(latest_record, *extra_aggregates)
        .select("_winner.*", *aggregates)
    )
