"""The import log, which tracks imported files and determines which are still pending.

Imports are tracked per monthly folder, not per file. A source's log is *faulty* if it has a record without
a file name. Its import state is then unreliable, so the source is excluded from history and pending files.
"""

import time
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rxspark.functions import months, paths
from rxspark.operators.newest import get_latest_records
from rxspark.operators.ranking import with_position
from rxspark.runtime import broadcast_if_small
from rxspark.sources.importers import IMPORTERS, PRESCRIBING, match_importers
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import SCHEMAS, load, load_or_empty

# `log_id` breaks ties, so records from the same second stay in append order.
IMPORT_ORDER = ("imported_at", "log_id")

DEFAULT_MARK_TIME = datetime(2017, 8, 1, tzinfo=UTC)


def log_table(warehouse: Warehouse) -> ParquetTable:
    """Return the warehouse's append-only import log. A missing log reads as empty."""
    return warehouse.table("import_log.parquet", SCHEMAS["import_log"])


def adopt_log(data_dir: str, warehouse: Warehouse) -> ParquetTable:
    """Return the warehouse's log, initialising it from the data directory's log if it does not exist yet."""
    log = log_table(warehouse)
    log.create(load_or_empty(warehouse.spark, data_dir, "import_log"))
    return log


def next_records(
    log: ParquetTable, imported: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Build new log records from `source_id` and `imported_file` rows, assigning IDs in `position` order.

    The timestamp is `at` if given. Otherwise it is the later of the current time and the log's latest
    timestamp, so that import order is preserved despite clock skew.
    """
    last_id, last_epoch_seconds = (
        log.read().agg(F.max("log_id"), F.max(unix_seconds("imported_at"))).first()
    )
    epoch_seconds = at.timestamp() if at else max(time.time(), last_epoch_seconds or 0)
    log_columns = {
        "log_id": col("position") + (last_id or 0),
        "imported_at": timestamp_seconds(lit(int(epoch_seconds))),
    }
    return imported.withColumns(log_columns)


def append_to_log(
    log: ParquetTable, imported: DataFrame, at: datetime | None = None
) -> None:
    """Append the records built by `next_records` to the log."""
    log.append(next_records(log, imported, at))


def get_last_log_id(log: ParquetTable) -> int:
    """Return the highest `log_id`, or 0 if the log is empty."""
    return log.read().agg(F.max("log_id")).first()[0] or 0


def is_missing_file_name() -> Column:
    """Return whether a record's file name is null or empty."""
    return expr("coalesce(imported_file, '') = ''")


def check_log_integrity(log: DataFrame) -> DataFrame:
    """Count each source's records and how many of them are missing a file name."""
    return log.groupBy("source_id").agg(
        count("*").alias("records"),
        count_if(is_missing_file_name()).alias("nameless"),
        F.min(when(is_missing_file_name(), col("log_id"))).alias("first_nameless_id"),
        (~bool_or(is_missing_file_name())).alias("ok"),
    )


def find_faulty_sources(log: DataFrame) -> DataFrame:
    """List the known sources that have a record without a file name. The result is small enough to broadcast."""
    is_known_source = col("source_id").isin(
        sorted({importer.source_id for importer in IMPORTERS.values()})
    )
    return broadcast(
        log.filter(is_missing_file_name() & is_known_source)
        .select("source_id")
        .distinct()
    )


def match_records_to_importers(log: DataFrame) -> DataFrame:
    """Label log records with the `pattern` of each matching importer, excluding faulty sources."""
    return match_importers(
        log.join(find_faulty_sources(log), "source_id", "left_anti"), "imported_file"
    )


def get_completed_folders(log: DataFrame) -> DataFrame:
    """List the (`pattern`, `folder`) pairs that need no reimport, with a broadcast hint if the result is small."""
    always_run_patterns = [
        importer.pattern for importer in IMPORTERS.values() if importer.always
    ]
    records = match_importers(log, "imported_file").filter(
        ~col("pattern").isin(always_run_patterns)
    )
    return broadcast_if_small(
        records.select(
            "pattern", paths.folder("imported_file").alias("folder")
        ).distinct()
    )


def get_import_history(log: DataFrame) -> DataFrame:
    """Number each importer's records in import order."""
    numbered_df = with_position(
        match_records_to_importers(log), ["pattern"], IMPORT_ORDER
    )
    return numbered_df.select(
        "source_id", "pattern", "log_id", "imported_file", "imported_at", "position"
    )


def get_latest_imports(log: DataFrame) -> DataFrame:
    """Return each importer's most recent record and its month, which after a backfill is not the latest month."""
    return get_latest_records(
        match_records_to_importers(log), ["pattern"], IMPORT_ORDER
    ).select(
        "source_id",
        "pattern",
        "imported_file",
        "imported_at",
        months.from_path("imported_file").alias("month"),
    )


def get_last_loaded_month(log: DataFrame) -> date | None:
    """Return the most recently loaded prescribing month, or None if there is none or the log is faulty."""
    is_load = col("imported_file").endswith("_formatted.CSV")
    last_file = max_by("imported_file", when(is_load, struct(*IMPORT_ORDER)))
    month = when(~bool_or(is_missing_file_name()), months.from_path(last_file))
    return log.filter(col("source_id") == PRESCRIBING).agg(month).first()[0]


def filter_importable_files(stored_files: DataFrame) -> DataFrame:
    """Return the landed files directly under a source's folders, with one row per matching importer `pattern`."""
    landed_files = stored_files.filter("store = 'landing'").withColumn(
        "source_id", paths.landed_source("path")
    )
    return match_importers(landed_files, "path")


def find_pending_files(stored_files: DataFrame, log: DataFrame) -> DataFrame:
    """List each importer's files in folders it has not imported. A new file in an imported folder is not pending."""
    return (
        filter_importable_files(stored_files)
        .withColumn("folder", paths.folder("path"))
        .join(find_faulty_sources(log), "source_id", "left_anti")
        .join(get_completed_folders(log), ["pattern", "folder"], "left_anti")
        .select("source_id", "pattern", "path", "folder")
    )


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source for log records without a file name."""
    return check_log_integrity(load(spark, data_dir, "import_log"))


def import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each importer's log records, numbered in import order."""
    return get_import_history(load(spark, data_dir, "import_log"))


def last_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each importer's most recent import and the month it covers."""
    return get_latest_imports(load(spark, data_dir, "import_log"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that each importer has yet to import."""
    return find_pending_files(
        load(spark, data_dir, "stored_files"),
        load_or_empty(spark, data_dir, "import_log"),
    )


def mark_imported(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = DEFAULT_MARK_TIME,
) -> DataFrame:
    """Log all pending files as imported without loading them, after a manual import or to skip them permanently.

    The records are timestamped with `run_time`, or the current time if it is None. Returns the full log, in
    which only the pre-existing records have an `old_log_id`.
    """
    log = adopt_log(data_dir, Warehouse(spark, output_dir))
    pending_df = find_pending_files(
        load(spark, data_dir, "stored_files"), log.read()
    ).selectExpr("source_id", "path AS imported_file")
    last_existing_id = get_last_log_id(log)
    append_to_log(
        log, with_position(pending_df.distinct(), [], ["imported_file"]), run_time
    )
    old_log_id = when(col("log_id") <= last_existing_id, col("log_id")).alias(
        "old_log_id"
    )
    return log.read().select(old_log_id, "source_id", "imported_file", "imported_at")
