"""Streaming ingestion of monthly extracts.

A month's files may span several micro-batches. The first batch with rows for a month overwrites that
month and later batches append to it, so each batch writes only its own rows. Rows and log records are
staged under the batch ID and then moved into place, so replaying a batch after a restart is idempotent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rxspark.functions.amounts import SPENDING_COLUMNS, row_count, sum_columns
from rxspark.plans.ingest.ledger import log_table, next_records
from rxspark.plans.ingest.prescribing import (
    bootstrap_warehouse,
    parse_and_validate_lines,
    is_pending_extract,
    build_log_entries,
    prescribing_table,
    with_ids,
)
from rxspark.plans.spending.summaries import AMOUNTS_SCHEMA
from rxspark.runtime import run_concurrently
from rxspark.sources.extracts import format_rejected_lines
from rxspark.sources.importers import PRESCRIBING
from rxspark.sources.landing import number_lines, get_source_tree, stream_lines
from rxspark.sources.storage import MonthlyTable, Warehouse
from rxspark.sources.trees import FileTree
from rxspark.streaming.arrivals import log_at_start, start, get_state_dir

# How often a long-running stream polls for files whose names Spark treats as hidden.
UNHIDE_INTERVAL_SECONDS = 600

_QUERY_NAME = "extracts"
_STATE_DIR = get_state_dir(_QUERY_NAME)
_SUMMARY_SCHEMA = f"month date, pct string, {AMOUNTS_SCHEMA}"


def ccg_summary_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table of totals by month and CCG, which the stream keeps in sync with the prescribing table."""
    return warehouse.monthly_table("ccg_summary", _SUMMARY_SCHEMA)


def ingest_extracts(
    landing: str,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads detailed extracts from `landing`, refreshes their monthly summaries and logs them.

    Folders loaded before the stream's first run are ignored. Unlike in the batch import, an invalid
    line does not block its month: it is written to `quarantine/streamed_lines`.
    """
    (tree, is_pending), _ = run_concurrently(
        warehouse.spark,
        lambda: unhide_extracts(landing, warehouse),
        lambda: ccg_summary_table(warehouse).refresh(
            prescribing_table(warehouse), _aggregate_by_ccg
        ),
    )
    pending_lines = stream_lines(tree, is_pending, files_per_batch)
    return start(
        pending_lines,
        partial(_load_batch, tree, warehouse),
        warehouse,
        _QUERY_NAME,
        every,
    )


def unhide_extracts(landing: str, warehouse: Warehouse) -> tuple[FileTree, Column]:
    """Make extracts with hidden file names visible to the stream. Return the file tree and the pending-path filter."""
    is_pending = is_pending_extract(log_at_start(warehouse, _QUERY_NAME))
    tree = get_source_tree(
        warehouse.spark,
        landing,
        PRESCRIBING,
        copies=warehouse.path(f"{_STATE_DIR}/revealed"),
    )
    tree.reveal(is_pending)
    return tree, is_pending


def _aggregate_by_ccg(prescribing: DataFrame) -> DataFrame:
    return prescribing.groupBy("month", "pct").agg(
        row_count(), *sum_columns(*SPENDING_COLUMNS)
    )


def _load_batch(
    tree: FileTree, warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    parsed = parse_and_validate_lines(number_lines(batch, tree))
    batch_column = {"batch": lit(batch_id).cast("long")}
    accepted = parsed.filter("accepted")
    rejected = format_rejected_lines(parsed.filter("NOT accepted")).withColumns(
        batch_column
    )
    batch_totals_table = warehouse.table(
        f"{_STATE_DIR}/totals", f"{_SUMMARY_SCHEMA}, batch bigint", ["batch"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: batch_totals_table.replace_partitions(
            _aggregate_by_ccg(accepted).withColumns(batch_column)
        ),
        lambda: warehouse.table(
            "quarantine/streamed_lines", rejected.schema, ["batch"]
        ).replace_partitions(rejected),
    )
    batch_totals = batch_totals_table.read()
    batch_ranges = batch_totals.groupBy("month").agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")
    )
    first_batch_by_month = {
        row.month: row.first
        for row in batch_ranges.filter(col("last") == batch_id).collect()
    }
    if not first_batch_by_month:
        return
    affected_months = list(first_batch_by_month)
    new_months = [
        month for month, first in first_batch_by_month.items() if first == batch_id
    ]
    table = prescribing_table(warehouse)
    staging_dir = warehouse.path(f"{_STATE_DIR}/staged/{batch_id}")
    totals = (
        batch_totals.filter(col("month").isin(affected_months))
        .groupBy("month", "pct")
        .agg(*sum_columns("row_count", *SPENDING_COLUMNS))
    )
    log_entries, *_ = run_concurrently(
        warehouse.spark,
        lambda: build_log_entries(accepted),
        lambda: table.add_to_months(
            partial(with_ids, table, accepted, affected_months, new_months),
            f"{staging_dir}/rows",
            affected_months,
            new_months,
        ),
        lambda: ccg_summary_table(warehouse).replace_months(totals, affected_months),
    )
    _log_once(warehouse, log_entries, f"{staging_dir}/log")


def _log_once(warehouse: Warehouse, entries: DataFrame, staging_dir: str) -> None:
    log = log_table(warehouse)
    log.append_once(partial(next_records, log, entries), staging_dir)


def stream_monthly_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the extracts under `<data_dir>/landing` and return the totals by month and CCG."""
    warehouse = Warehouse(spark, output_dir)
    bootstrap_warehouse(data_dir, warehouse)
    query = ingest_extracts(f"{data_dir}/landing", warehouse, files_per_batch, every)
    while not query.awaitTermination(UNHIDE_INTERVAL_SECONDS):
        unhide_extracts(f"{data_dir}/landing", warehouse)
    return ccg_summary_table(warehouse).read()
