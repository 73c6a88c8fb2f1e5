"""Sessionize file arrivals so that downstream tables are refreshed once per delivery instead of once per file.

A *wave* is a session of one folder's files with no gap longer than the session gap (`quiet_seconds`). It is
*settled* once the stream has seen any file created more than the session gap after the wave's last file.

Spark's state store holds one small row per folder and time bucket, with buckets as wide as the session gap.
A bucket cannot span two waves, so files are pre-aggregated before the shuffle and a late file can still
merge two waves. Each wave's timeout is checked against the latest event time after every micro-batch, because
Spark's event-time timers would require a watermark, which drops late files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rxspark.functions import paths
from rxspark.functions.amounts import sum_columns
from rxspark.plans.ingest.ledger import log_table
from rxspark.plans.ingest.prescribing import (
    bootstrap_warehouse,
    import_prescribing,
    is_pending_extract,
    prescribing_table,
)
from rxspark.plans.spending.summaries import hierarchy_totals, summaries_table
from rxspark.runtime import checkpoint, collect_bounded
from rxspark.sources.importers import MAX_FOLDERS, PRESCRIBING
from rxspark.sources.landing import resolve_landing_path
from rxspark.sources.storage import Warehouse
from rxspark.sources.versions import VersionedTable
from rxspark.streaming.arrivals import log_at_start, start, get_state_dir, stream_table

SESSION_GAP_SECONDS = 3600

_QUERY_NAME = "settled_deliveries"
_FOLDER_KEYS = ["source_id", "folder"]
_WAVE_SCHEMA = "source_id string, folder string, first_at timestamp, last_at timestamp, files bigint"

# Receives waves that are newly settled or have changed since settling. They may be redelivered after a restart.
RefreshCallback = Callable[[DataFrame], object]


def aggregate_time_buckets(stored_files: DataFrame, quiet_seconds: int) -> DataFrame:
    """Aggregate a batch or streaming listing of landed files by folder and time bucket (the `stretch` column)."""
    if quiet_seconds < 1:
        raise ValueError("the quiet period must be at least a second")
    return (
        stored_files.filter("store = 'landing'")
        .withColumns(
            {"source_id": paths.landed_source("path"), "folder": paths.folder("path")}
        )
        .dropna(subset="source_id")
        .withColumn(
            "stretch",
            expr(
                f"unix_seconds(created_at) - pmod(unix_seconds(created_at), {quiet_seconds})"
            ),
        )
        .groupBy(*_FOLDER_KEYS, "stretch")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("files"),
            *sum_columns("size_bytes"),
        )
    )


def sessionize_waves(time_buckets: DataFrame, quiet_seconds: int) -> DataFrame:
    """Merge time buckets into waves, flagging whether each wave `reopened` its folder and whether it has `settled`."""
    session_gap_micros = quiet_seconds * 10**6
    folder_window = Window.partitionBy(*_FOLDER_KEYS).orderBy("stretch")
    max_event_micros = time_buckets.agg(F.max(unix_micros("last_at"))).first()[0] or 0
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(folder_window)
    )
    return (
        time_buckets.withColumn("reopens", gap_micros > session_gap_micros)
        .withColumn("wave", count_if("reopens").over(folder_window))
        .groupBy(*_FOLDER_KEYS, "wave")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns("files", "size_bytes"),
        )
        .withColumns(
            {
                "reopened": col("wave") > 0,
                "settled": unix_micros("last_at")
                < max_event_micros - session_gap_micros,
            }
        )
        .drop("wave")
    )


def waves_table(
    warehouse: Warehouse, keep_versions: int | None = None
) -> VersionedTable:
    """Return the table of `sessionize_waves` results."""
    schema = f"{_WAVE_SCHEMA}, size_bytes bigint, reopened boolean, settled boolean"
    return warehouse.versioned_table("live/waves", schema, keep=keep_versions)


def watch_deliveries(
    stored_files: DataFrame,
    warehouse: Warehouse,
    refresh: RefreshCallback | None = None,
    quiet_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates the waves table from the file listing and passes settled waves to `refresh`.

    A wave is marked as refreshed only after the callback returns, which gives at-least-once semantics across
    restarts. The session gap is part of the stream's state: changing it reprocesses the listing from the start.
    """
    table = waves_table(warehouse, keep_versions)
    query_name = f"{_QUERY_NAME}/{quiet_seconds}s"
    refreshed_table = warehouse.table(
        f"{get_state_dir(_QUERY_NAME)}/refreshed", _WAVE_SCHEMA
    )

    def process_batch(time_buckets: DataFrame, _: int) -> None:
        table.replace(sessionize_waves(checkpoint(time_buckets), quiet_seconds))
        if refresh:
            pending_waves = checkpoint(
                table.read()
                .filter("settled")
                .join(refreshed_table.read(), refreshed_table.schema.names, "left_anti")
            )
            if not pending_waves.isEmpty():
                refresh(pending_waves)
                refreshed_table.append(pending_waves)

    return start(
        aggregate_time_buckets(stored_files, quiet_seconds),
        process_batch,
        warehouse,
        query_name,
        every,
        mode="complete",
    )


def make_refresh_callback(landing: str, warehouse: Warehouse) -> RefreshCallback:
    """Return a callback that loads each settled extract folder in full and then refreshes the summaries once.

    A folder is reloaded if it receives more files. A folder that was rejected, or is blocked by a rejected one, is
    retried whenever another extract folder settles. Folders loaded before the stream's first run are skipped.
    """
    was_pending = is_pending_extract(log_at_start(warehouse, _QUERY_NAME))

    def is_in_wave_folders(waves: DataFrame) -> Column:
        prescribing_folders = (
            waves.filter(col("source_id") == PRESCRIBING).select("folder").distinct()
        )
        return paths.folder("path").isin(
            [
                row.folder
                for row in collect_bounded(prescribing_folders, MAX_FOLDERS, "folders")
            ]
        )

    def refresh(pending_waves: DataFrame) -> None:
        if not pending_waves.filter(col("source_id") == PRESCRIBING).isEmpty():
            is_pending = is_pending_extract(log_table(warehouse).read())
            needs_retry = is_pending & is_in_wave_folders(
                waves_table(warehouse).read().filter("settled")
            )
            import_prescribing(
                landing,
                warehouse,
                was_pending & (is_in_wave_folders(pending_waves) | needs_retry),
            )
            summaries_table(warehouse).refresh(
                prescribing_table(warehouse), hierarchy_totals
            )

    return refresh


def stream_settled_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
    quiet_seconds: int = SESSION_GAP_SECONDS,
    summaries: bool = False,
    refresh: RefreshCallback | None = None,
) -> DataFrame:
    """Sessionize newly listed files into waves by folder, and flag waves inactive for longer than `quiet_seconds`.

    `refresh` is called with waves that are newly settled or have changed since settling. Setting `summaries`
    instead uses a built-in callback that loads the settled prescribing months and refreshes the stored summaries.
    """
    warehouse = Warehouse(spark, output_dir)
    if summaries:
        if refresh:
            raise ValueError("give either summaries or a refresh step")
        bootstrap_warehouse(data_dir, warehouse)
        refresh = make_refresh_callback(
            resolve_landing_path(spark, data_dir), warehouse
        )
    listing = stream_table(spark, "stored_files", data_dir, files_per_batch)
    watch_deliveries(
        listing, warehouse, refresh, quiet_seconds, every, keep_versions
    ).awaitTermination()
    return waves_table(warehouse).read()
