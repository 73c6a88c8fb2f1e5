"""Build the current practice, CCG and postcode tables from downloaded organisation and postcode zips."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    regexp_extract,
    unix_micros,
)

from rxspark.functions import text
from rxspark.functions.rows import map_lookup
from rxspark.operators.newest import get_latest_records
from rxspark.plans.fetch.archives import (
    snapshot_member_name,
    classify_snapshot_downloads,
)
from rxspark.plans.ingest.dimension_files import (
    FileLayout,
    override_layouts,
    build_dimension_writers,
    typed_table,
)
from rxspark.plans.ingest.ledger import log_table
from rxspark.plans.ingest.manifest import ImportRun, WriteStep
from rxspark.runtime import broadcast_if_small, checkpoint
from rxspark.sources import zips
from rxspark.sources.downloads import filter_by_kind
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.landing import get_source_tree
from rxspark.sources.storage import KeyedTable, Warehouse
from rxspark.sources.tables import load

logger = logging.getLogger(__name__)

# File name and layout for each importer, as published upstream.
FILE_NAMES = {
    "practices": "epraccur.csv",
    "ccgs": "eccg.csv",
    "postcodes": "gridall.csv",
}
PUBLISHED_LAYOUTS = {
    "practices": FileLayout(
        "org_records",
        ["code"],
        ["code", "name", "address", "postcode", "ccg"],
        False,
        plain=True,
    ),
    "ccgs": FileLayout(
        "org_records", ["code"], ["code", "name", "address"], False, plain=True
    ),
    "postcodes": FileLayout(
        "postcodes", ["postcode"], ["postcode", "lon", "lat"], False, plain=True
    ),
}

_DETAIL_SCHEMAS = {
    "org_records": "name string, address string, postcode string, ccg string",
    "postcodes": "postcode string, lon double, lat double",
}

# Landed snapshot file names start with the fetch timestamp (in microseconds) and the download id.
_TIMESTAMPED_PATH_PATTERN = r"/(-?\d+)_(-?\d+)_[^/]*\z"


def current_table(name: str, warehouse: Warehouse) -> KeyedTable:
    """Return an importer's current-state table: the latest details per code and the count of `snapshots` listing it."""
    detail_schema = _DETAIL_SCHEMAS[PUBLISHED_LAYOUTS[name].table]
    schema = f"code string, {detail_schema}, folder string, download_id bigint, snapshots bigint"
    return warehouse.keyed_table(f"current/{name}", schema, ["code"])


def land_snapshots(downloads: DataFrame, landing: str, warehouse: Warehouse) -> None:
    """Extract each changed snapshot into its month folder if not already present, and report unusable downloads."""
    outcomes = checkpoint(classify_snapshot_downloads(downloads))
    tree = get_source_tree(warehouse.spark, landing, None)
    if not warehouse.report(
        "unusable_org_downloads", outcomes.filter("sha256 IS NULL")
    ).isEmpty():
        logger.warning(
            "Some downloads could not be used; see the report unusable_org_downloads"
        )
    archives = filter_by_kind(downloads, "org_zip").withColumn(
        "member", snapshot_member_name()
    )
    source_id = map_lookup(
        "member", {file: IMPORTERS[name].source_id for name, file in FILE_NAMES.items()}
    )
    path_suffix = format_string(
        "/%s/%016d_%019d_%s",
        "folder",
        unix_micros("fetched_at"),
        "download_id",
        "member",
    )
    missing_files = (
        archives.join(outcomes.filter("outcome = 'changed'"), "download_id")
        .select("download_id", concat(source_id, path_suffix).alias("file"))
        .dropna()
        .join(tree.listing(), "file", "left_anti")
    )
    zips.extract_members(
        archives.join(broadcast_if_small(missing_files), "download_id"), tree
    )


def _write_and_upsert(
    run: ImportRun, name: str, layout: FileLayout, store: WriteStep
) -> DataFrame:
    """Write an importer's pending folders, then recompute and upsert the current row for each code in them."""
    write_results = store()
    records = typed_table(IMPORTERS[name], layout, run.warehouse).read()
    fetched, download_id = (
        regexp_extract("path", _TIMESTAMPED_PATH_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    code = text.postcode_key("postcode") if layout.table == "postcodes" else col("code")
    records = records.withColumns(
        {"code": code, "fetched": fetched, "download_id": download_id}
    )
    affected_codes = (
        records.filter(col("folder").isin(run.folders[name])).select("code").distinct()
    )
    latest_per_file = get_latest_records(
        records.join(broadcast_if_small(affected_codes), "code", "left_semi"),
        ["code", "path"],
        ["row_id"],
    )
    latest = get_latest_records(
        latest_per_file,
        ["code"],
        ["folder", "fetched", "download_id", "row_id"],
        snapshots=count("*"),
    )
    table = current_table(name, run.warehouse)
    table.upsert(latest.select(table.columns))
    return write_results


def org_zip_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    log_dir: str | None = None,
    fields: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract and import changed snapshots from the downloaded zips, and return the union of the three current tables.

    Snapshots are extracted as CSV files under `landing`, which defaults to the warehouse's landing directory.
    A folder is imported whenever it contains an unlogged file, so a second change within a month is not missed.
    Each code takes its details from its latest valid line and is retained even if later files omit it. Invalid
    lines go to `quarantine/<importer>`. See `dimension_files_import` for `fields` and `headers`. Only
    `downloads` is read from `data_dir`; the import log is in `log_dir`, which defaults to the warehouse.
    """
    warehouse = Warehouse(spark, output_dir)
    layouts = override_layouts(PUBLISHED_LAYOUTS, fields, headers)
    landing = landing or warehouse.path("landing")
    land_snapshots(load(spark, data_dir, "downloads"), landing, warehouse)
    run = ImportRun(
        landing,
        warehouse,
        log_table(Warehouse(spark, log_dir or warehouse.root)),
        layouts,
        by_file=True,
    )
    writers = build_dimension_writers(run, layouts).items()
    run.execute(
        {
            name: partial(_write_and_upsert, run, name, layouts[name], writer)
            for name, writer in writers
        }
    )
    tables = (
        current_table(name, warehouse)
        .read()
        .withColumn("source_id", lit(IMPORTERS[name].source_id))
        for name in layouts
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).select(
        "source_id",
        "code",
        "name",
        "address",
        "postcode",
        "ccg",
        "lon",
        "lat",
        "folder",
        "download_id",
        "snapshots",
    )
