"""Synchronise the landing zone and the archive.

The jobs compare file listings and write transfer manifests. The transfer itself is left to the
storage system's own bulk-copy tool.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from rxspark.functions import paths
from rxspark.operators.newest import get_latest_records
from rxspark.operators.ranking import with_position
from rxspark.plans.ingest.ledger import filter_importable_files
from rxspark.runtime import checkpoint, run_concurrently
from rxspark.sources.importers import IMPORTERS, match_importers
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

# Archived objects are ordered by upload time, regardless of the month their data covers.
UPLOAD_ORDER = ("created_at", "path")

_IMPORTER_SCHEMA = "source_id string, pattern string"


def archived(stored_files: DataFrame, prefix: str = "", pattern: str = "") -> DataFrame:
    """Filter to archived objects whose path starts with the literal `prefix` and matches the regex `pattern`."""
    path = col("path")
    return stored_files.filter("store = 'archive'").filter(
        path.startswith(prefix) & path.rlike(pattern)
    )


def list_archived_files(
    stored_files: DataFrame, prefix: str, pattern: str
) -> DataFrame:
    """Return the matching archived objects, numbered by upload time, oldest first."""
    objects = archived(stored_files, prefix, pattern).drop("store")
    return with_position(objects, [], UPLOAD_ORDER).drop("group_size")


def get_latest_files(stored_files: DataFrame) -> DataFrame:
    """Return each source's latest file: by path in the landing zone, by upload time in the archive."""
    is_archived = col("store") == "archive"
    source_id = when(is_archived, paths.archived_source("path")).when(
        col("store") == "landing", paths.landed_source("path")
    )
    files = stored_files.select(
        "store", source_id.alias("source_id"), "path", "created_at"
    ).dropna(subset="source_id")
    return get_latest_records(
        files, ["store", "source_id"], [when(is_archived, col("created_at")), "path"]
    )


def find_unarchived_files(stored_files: DataFrame) -> DataFrame:
    """List the importable landed files whose exact object name is missing from the archive."""
    return (
        filter_importable_files(stored_files)
        .select(
            "source_id",
            "path",
            paths.to_archive("path").alias("object_name"),
            "size_bytes",
        )
        .join(
            archived(stored_files).selectExpr("path AS object_name"),
            "object_name",
            "left_anti",
        )
        .select("source_id", "path", "object_name", "size_bytes")
        .distinct()
    )


def select_files_to_restore(stored_files: DataFrame) -> DataFrame:
    """Select each importer's most recently archived object, and flag it as `needed` unless it has already landed."""
    objects = match_importers(
        archived(stored_files).withColumn("source_id", paths.archived_source("path")),
        "path",
    )
    latest_objects = get_latest_records(objects, ["pattern"], UPLOAD_ORDER).withColumn(
        "local_path", paths.to_landing("path")
    )
    latest_objects = checkpoint(
        latest_objects.selectExpr(
            "source_id", "pattern", "path AS object_name", "size_bytes", "local_path"
        )
    )
    landed_files = stored_files.filter("store = 'landing'").selectExpr(
        "path AS local_path", "false AS needed"
    )
    # Both broadcast DataFrames have at most one row per importer.
    already_landed = landed_files.join(
        broadcast(latest_objects), "local_path", "left_semi"
    )
    flagged_objects = latest_objects.join(
        broadcast(already_landed), "local_path", "left"
    )
    return flagged_objects.select(*latest_objects.columns, "needed").fillna(
        True, "needed"
    )


def file_inventory(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "raw/prescribing",
    pattern: str = r"\.CSV$",
) -> DataFrame:
    """List the archived objects that match a prefix and name pattern, oldest first."""
    return list_archived_files(load(spark, data_dir, "stored_files"), prefix, pattern)


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest file in the landing zone and in the archive."""
    return get_latest_files(load(spark, data_dir, "stored_files"))


def archive_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the upload manifest and the file listing expected after the upload.

    The listing is published as `stored_files`, so a rerun with the warehouse as `data_dir` finds nothing to upload.
    """
    warehouse = Warehouse(spark, output_dir)
    stored_files = load(spark, data_dir, "stored_files")
    uploads = warehouse.publish("upload_list", find_unarchived_files(stored_files))
    new_objects = uploads.selectExpr(
        "object_name AS path", "'archive' AS store", "size_bytes", "now() AS created_at"
    )
    warehouse.publish("stored_files.parquet", stored_files.unionByName(new_objects))
    return uploads


def archive_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the download manifest for a fresh environment, and report importers with no archived files."""
    warehouse = Warehouse(spark, output_dir)
    restore_plan = checkpoint(
        select_files_to_restore(load(spark, data_dir, "stored_files"))
    )
    importers = create_literal_df(
        spark, [(i.source_id, i.pattern) for i in IMPORTERS.values()], _IMPORTER_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: warehouse.publish(
            "download_list", restore_plan.filter("needed").drop("needed")
        ),
        lambda: warehouse.report(
            "importers_without_archive",
            importers.join(restore_plan, "pattern", "left_anti"),
        ),
    )
    return restore_plan
