"""Row numbers, ranks, running totals and lag values that scale to skewed groups.

A window function sorts each group in a single task. These operators range-partition the data into
slices of roughly equal size instead, so a group with most of the rows still uses all executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rxspark.runtime import broadcast_if_small, checkpoint

_SLICE_KEY = ["_group", "_slice"]


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`.

    If `group_cols` is empty, the whole DataFrame is one group. `order_cols` should be unique within a
    group, because tied rows land in the same slice and are numbered arbitrarily.
    """
    sliced_df = _slice(df, group_cols, order_cols)
    position = expr("_before + _row - _first + 1").alias("position")
    return sliced_df.join(
        _compute_slice_offsets(sliced_df, lit(1), group_cols), _SLICE_KEY
    ).select(*df.columns, position, "group_size")


def with_total_before(
    df: DataFrame, order_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Add `total_before`, the running total of `amount_col` excluding the current row."""
    sliced_df = _slice(df, [], order_cols)
    slice_running_total = F.sum(amount_col).over(
        Window.partitionBy(*_SLICE_KEY).orderBy("_row")
    )
    total_before = (col("_before") + slice_running_total - col(amount_col)).alias(
        "total_before"
    )
    return sliced_df.join(
        _compute_slice_offsets(sliced_df, col(amount_col), []), _SLICE_KEY
    ).select(*df.columns, total_before)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Add `rank` by ascending `value_col` within each group, with gaps after ties, and `group_size`.

    `tie_breaker` only spreads a skewed value across slices. The group and value columns must not be null.
    """
    numbered_df = with_position(df, group_cols, [value_col, tie_breaker])
    rank_keys = [*group_cols, value_col]
    ranks_df = checkpoint(
        numbered_df.groupBy(*rank_keys).agg(F.min("position").alias("rank"))
    )
    return numbered_df.join(ranks_df, rank_keys).select(
        *df.columns, "rank", "group_size"
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` within each (non-null) group; null for the group's first row."""
    numbered_df = with_position(df, group_cols, order_cols)
    lagged_df = numbered_df.select(
        *group_cols,
        (col("position") + 1).alias("position"),
        col(value_col).alias("previous")
    )
    return numbered_df.join(lagged_df, [*group_cols, "position"], "left").select(
        *df.columns, "previous"
    )


def _slice(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows into slices, numbering them consecutively within each as `_row`.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same slices.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    slice_cols = {
        "_group": struct(*group_cols or [lit(0)]),
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(slice_cols))


def _compute_slice_offsets(
    sliced_df: DataFrame, amount: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `amount` over the preceding slices in each group. The windows process only one row per slice."""
    group_window = Window.partitionBy("_group")
    offsets_df = (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(F.sum(amount).alias("_size"), F.min("_row").alias("_first"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
    )
    # Without group columns there is exactly one row per partition, which is always safe to broadcast.
    return broadcast_if_small(offsets_df) if group_cols else broadcast(offsets_df)
