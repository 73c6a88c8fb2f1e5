"""Track the import lag of landed files and identify files that have not been imported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from rxspark.functions import months
from rxspark.plans.ingest.ledger import is_missing_file_name
from rxspark.sources.storage import KeyedTable, Warehouse
from rxspark.streaming.arrivals import start_upsert_stream, stream_table

_IMPORT_STATUS_SCHEMA = (
    "path string, imports bigint, first_imported_at timestamp, wait_seconds bigint"
)


def compute_import_lag(stored_files: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each landed file's import count and the lag until its first import, from batch or streaming inputs.

    The inputs are unioned and aggregated instead of joined. This keeps one small state row per path,
    handles log records that arrive before their file, and emits unimported files without a watermark.
    """
    landed_files = stored_files.filter("store = 'landing'").select("path", "created_at")
    import_records = log.filter(~is_missing_file_name()).selectExpr(
        "imported_file AS path", "imported_at"
    )
    return (
        landed_files.unionByName(import_records, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.min("created_at").alias("created_at"),
            count("imported_at").alias("imports"),
            F.min("imported_at").alias("first_imported_at"),
        )
        .filter("created_at IS NOT NULL")
        .withColumn(
            "wait_seconds",
            expr(
                "(unix_micros(first_imported_at) - unix_micros(created_at)) div 1000000"
            ),
        )
        .drop("created_at")
    )


def import_status_table(
    warehouse: Warehouse, keep_versions: int | None = None
) -> KeyedTable:
    """Return the table of `compute_import_lag` results, partitioned by month as files land and are imported per folder."""
    return warehouse.live_table(
        "import_status",
        _IMPORT_STATUS_SCHEMA,
        ["path"],
        months.from_path("path"),
        keep_versions,
    )


def track_import_lag(
    stored_files: DataFrame,
    log: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each landed file's import status from the file listing and the import log."""
    table = import_status_table(warehouse, keep_versions)
    return start_upsert_stream(
        table, compute_import_lag(stored_files, log), warehouse, "import_lag", every
    )


def stream_import_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Match newly listed files to import log records and return the import lag of each file."""
    warehouse = Warehouse(spark, output_dir)
    listing, log = (
        stream_table(spark, name, data_dir, files_per_batch)
        for name in ("stored_files", "import_log")
    )
    track_import_lag(listing, log, warehouse, every, keep_versions).awaitTermination()
    return import_status_table(warehouse).read()
