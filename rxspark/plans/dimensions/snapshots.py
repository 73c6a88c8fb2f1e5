"""Detect changes between organisation file snapshots, ignoring identical redeliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from rxspark.functions.amounts import row_count, sum_where
from rxspark.runtime import broadcast_if_small, checkpoint
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

_SNAPSHOT_KEYS = ["source_id", "folder"]


def compare_snapshots(records: DataFrame) -> DataFrame:
    """Count the rows `added` and `removed` in each source's folder relative to the previous folder.

    Snapshots are compared exactly, as multisets over all columns except `row_id`. Each row counts
    +1 in its own snapshot and -1 in the next, so a single aggregation diffs every pair of
    consecutive snapshots and unchanged rows cancel out.
    """
    value_columns = [
        name for name in records.columns if name not in (*_SNAPSHOT_KEYS, "row_id")
    ]
    source_window = Window.partitionBy("source_id").orderBy("folder")
    snapshots = broadcast_if_small(
        records.groupBy(*_SNAPSHOT_KEYS)
        .agg(row_count())
        .withColumn("previous_folder", lag("folder").over(source_window))
        .withColumn("next_folder", lead("folder").over(source_window))
    )
    signed_rows = records.join(snapshots, _SNAPSHOT_KEYS).selectExpr(
        "source_id",
        *value_columns,
        "stack(2, folder, 1, next_folder, -1) AS (folder, vote)"
    )
    net_counts = (
        signed_rows.dropna(subset="folder")
        .groupBy(*_SNAPSHOT_KEYS, *value_columns)
        .agg(F.sum("vote").alias("balance"))
    )
    net_count = col("balance")
    diff_counts = net_counts.groupBy(*_SNAPSHOT_KEYS).agg(
        sum_where(net_count > 0, net_count).alias("added"),
        sum_where(net_count < 0, -net_count).alias("removed"),
    )
    return diff_counts.join(snapshots, _SNAPSHOT_KEYS).selectExpr(
        *_SNAPSHOT_KEYS,
        "row_count",
        "previous_folder",
        "added",
        "removed",
        "added + removed > 0 AS changed"
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each organisation snapshot with the previous one, and store only those that changed."""
    records = load(spark, data_dir, "org_records")
    changes = checkpoint(compare_snapshots(records))
    changed_snapshots = records.join(
        broadcast_if_small(changes.filter("changed").select(*_SNAPSHOT_KEYS)),
        _SNAPSHOT_KEYS,
        "left_semi",
    )
    Warehouse(spark, output_dir).table(
        "changed_snapshots", records.schema, _SNAPSHOT_KEYS
    ).replace(changed_snapshots)
    return changes
