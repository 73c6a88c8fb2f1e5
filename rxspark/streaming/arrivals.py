"""Helpers for streaming input files and starting queries that checkpoint to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rxspark.plans.ingest.ledger import log_table
from rxspark.sources.importers import PRESCRIBING
from rxspark.sources.landing import stream_options
from rxspark.sources.storage import KeyedTable, Warehouse
from rxspark.sources.tables import SCHEMAS, get_table_path


def stream_table(
    spark: SparkSession, table: str, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of the Parquet files added to its directory."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **stream_options(files_per_batch)
    )
    return reader.parquet(get_table_path(data_dir, table))


def get_state_dir(stream_name: str) -> str:
    """Return the warehouse-relative directory for the checkpoint and other state a stream needs to resume."""
    return f"checkpoints/{stream_name}"


def log_at_start(warehouse: Warehouse, stream_name: str) -> DataFrame:
    """Return a snapshot of the import log's prescribing records, taken when the stream was first started."""
    import_log = log_table(warehouse)
    snapshot = warehouse.table(
        f"{get_state_dir(stream_name)}/log_at_start", import_log.schema
    )
    snapshot.create(import_log.read().filter(col("source_id") == PRESCRIBING))
    return snapshot.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`, resuming from the stream's checkpoint.

    The query processes all available data and then stops, unless `trigger_interval` sets a processing-time
    trigger such as '1 hour'. When `mode` is 'complete', each batch contains the full aggregation result.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.path(get_state_dir(stream_name)))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_upsert_stream(
    table: KeyedTable,
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into `table` on each micro-batch."""
    return start(
        stream_df,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        stream_name,
        trigger_interval,
    )
