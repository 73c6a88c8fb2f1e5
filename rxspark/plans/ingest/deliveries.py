"""Import each source's new monthly folders into raw tables, in dependency order.

A *delivery* is one importer's rows in one folder. It overwrites that folder's partition in the importer's
raw table and is logged afterwards, so an interrupted run never loses or duplicates rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit

from rxspark.functions import paths
from rxspark.functions.amounts import row_count, sum_columns
from rxspark.operators.ranking import with_position
from rxspark.plans.ingest.ledger import (
    adopt_log,
    append_to_log,
    find_faulty_sources,
    get_completed_folders,
    filter_importable_files,
    check_log_integrity,
    log_table,
)
from rxspark.plans.measures.population import weighted_list_size
from rxspark.runtime import checkpoint, collect_bounded, run_concurrently
from rxspark.sources.importers import IMPORTERS, LIST_SIZES, MAX_FOLDERS, Importer
from rxspark.sources.landing import (
    is_data_line,
    is_file_tree,
    resolve_landing_path,
    read_lines,
)
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import load_or_empty
from rxspark.sources.trees import list_store

logger = logging.getLogger(__name__)

# Importers that read from an input table, mapped to (table name, file name to log).
# In the file name, %s is a placeholder for the month.
TABLE_FEEDS = {
    "bnf_codes": ("bnf_codes", "bnf_codes.csv"),
    "list_weights": ("list_weights", "prescribing_units.xlsx"),
    "adqs": ("adqs", "adqs_%s.csv"),
    "ccgs": ("org_records", "eccg.csv"),
    "practices": ("org_records", "epraccur.csv"),
    "postcodes": ("postcodes", "gridall.csv"),
    "addresses": ("org_records", "T%sADDR+BNFT.CSV"),
    "dispensing": ("org_records", "dispensing_practices_%s.csv"),
    "list_sizes": ("list_sizes", "patient_list_size_new.csv"),
}

# Importers that read their files from the landing zone.
LINE_FEEDS = ("chemicals", "raw_extracts")


@dataclass(frozen=True)
class Feed:
    """An importer's input: `rows` with a `folder` column, and a `path` expression for each row's source file."""

    importer: Importer
    rows: DataFrame
    path: Column


@dataclass(frozen=True)
class ImportHooks:
    """Callbacks invoked before and after a source's imports on every run, unless its log is faulty."""

    before: Sequence[Callable[[], object]] = ()
    after: Sequence[Callable[[], object]] = ()


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    landing_path: str | None = None,
    where: Column | bool = True,
) -> list[Feed]:
    """Load the table-backed and file-backed feeds of a data directory.

    Files whose `path` satisfies `where` are read from `landing_path`, by default the directory's landing zone.
    """
    default_landing = resolve_landing_path(spark, data_dir)
    feeds = load_table_feeds(
        spark, data_dir, as_files=not is_file_tree(default_landing)
    )
    for importer in map(IMPORTERS.get, LINE_FEEDS):
        lines = read_lines(
            spark,
            landing_path or default_landing,
            importer.source_id,
            importer.matches("path") & where,
        )
        rows = lines.filter(is_data_line()).withColumn("folder", paths.folder("path"))
        feeds.append(Feed(importer, rows, col("path")))
    return feeds


def load_table_feeds(
    spark: SparkSession, data_dir: str, as_files: bool = True
) -> list[Feed]:
    """Load the feeds that are backed by input tables.

    If `as_files` is true, they are logged under the names of the files they represent; otherwise as
    `<table>.parquet/<folder>/<importer>`. It must be false when a landing tree exists, or real files
    would be treated as already imported.
    """
    feeds = []
    period = expr(
        "coalesce(nullif(regexp_replace(folder, '[^0-9]', ''), ''), '000000')"
    )
    for name, (table, file_name) in TABLE_FEEDS.items():
        importer = IMPORTERS[name]
        rows = load_or_empty(spark, data_dir, table)
        if "source_id" in rows.columns:
            rows = rows.filter(col("source_id") == importer.source_id)
        path = (
            f"{paths.LANDING_ROOT}{importer.source_id}/%s/{file_name}"
            if as_files
            else f"{table}.parquet/%s/{name}"
        )
        feeds.append(Feed(importer, rows, format_string(path, "folder", period)))
    return feeds


def raw_table(feed: Feed, warehouse: Warehouse) -> ParquetTable:
    """Return the raw table that stores a feed's deliveries unmodified, partitioned by folder."""
    return warehouse.table(f"raw/{feed.importer.name}", feed.rows.schema, ["folder"])


def classify_delivered_files(feeds: Sequence[Feed], log_df: DataFrame) -> DataFrame:
    """Count the rows of each delivered file and assign its `status`: 'imported', 'skipped' or 'log_error'."""
    labelled_dfs = (
        feed.rows.select(
            lit(feed.importer.source_id).alias("source_id"),
            lit(feed.importer.pattern).alias("pattern"),
            "folder",
            feed.path.alias("imported_file"),
        )
        for feed in feeds
    )
    all_rows = reduce(DataFrame.union, labelled_dfs)
    files = all_rows.groupBy(*all_rows.columns).agg(row_count())
    table_imports = log_df.filter(
        col("imported_file").rlike(r"^\w+\.parquet/") & (col("source_id") != LIST_SIZES)
    )
    return (
        files.join(
            find_faulty_sources(log_df).withColumn("faulty", lit("log_error")),
            "source_id",
            "left",
        )
        .join(
            get_completed_folders(log_df).withColumn("finished", lit("skipped")),
            ["pattern", "folder"],
            "left",
        )
        .join(
            table_imports.selectExpr("imported_file", "'skipped' AS logged").distinct(),
            "imported_file",
            "left",
        )
        .selectExpr(
            *files.columns, "coalesce(faulty, finished, logged, 'imported') AS status"
        )
    )


def import_feeds(
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    steps: Mapping[str, ImportHooks] | None = None,
) -> DataFrame:
    """Import the feeds' new deliveries, lower layers first, and return every delivery with its status.

    `steps` maps source IDs to hooks. Sources with a faulty log are skipped and listed in the `faulty_logs` report.
    """
    log = log_table(warehouse)
    log_df = log.read()
    files, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            with_position(
                classify_delivered_files(feeds, log_df),
                ["source_id", "status"],
                ["imported_file"],
            )
        ),
        lambda: warehouse.report(
            "faulty_logs", check_log_integrity(log_df).filter("NOT ok")
        ),
    )
    deliveries = files.groupBy("source_id", "pattern", "folder", "status").agg(
        *sum_columns("row_count")
    )
    delivery_rows = collect_bounded(deliveries, MAX_FOLDERS * len(feeds), "deliveries")
    faulty_sources = {
        row.source_id for row in delivery_rows if row.status == "log_error"
    }

    sorted_feeds = sorted(
        feeds, key=lambda feed: (feed.importer.layer, feed.importer.source_id)
    )
    for source_id, source_feeds in groupby(
        sorted_feeds, key=lambda feed: feed.importer.source_id
    ):
        if source_id in faulty_sources:
            logger.error(
                "Nothing of %s was imported: its import log has a record without a file name",
                source_id,
            )
            continue
        hooks = (steps or {}).get(source_id, ImportHooks())
        for hook in hooks.before:
            hook()
        for feed in source_feeds:
            pattern = feed.importer.pattern
            if folders := [
                row.folder
                for row in delivery_rows
                if row.pattern == pattern and row.status == "imported"
            ]:
                raw_table(feed, warehouse).replace_partitions(
                    feed.rows.filter(col("folder").isin(folders))
                )
                append_to_log(
                    log,
                    files.filter(
                        (col("pattern") == pattern) & (col("status") == "imported")
                    ),
                )
        for hook in hooks.after:
            hook()
    return deliveries.select("source_id", "pattern", "folder", "row_count", "status")


def run_importers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Mapping[str, ImportHooks] | None = None,
) -> DataFrame:
    """Import all sources' new folders. The default `steps` refresh the practice statistics after the list sizes.

    Completed folders in a landing tree are not read. Their row counts come from the raw tables, and
    are null if this warehouse has not imported them.
    """
    warehouse = Warehouse(spark, output_dir)
    landing_path = resolve_landing_path(spark, data_dir)
    log = adopt_log(data_dir, warehouse)
    if steps is None:
        steps = {
            LIST_SIZES: ImportHooks(
                after=[partial(weighted_list_size, spark, data_dir, warehouse.root)]
            )
        }
    if not is_file_tree(landing_path):
        return import_feeds(load_feeds(spark, data_dir), warehouse, steps)
    completed_df, is_completed = _find_imported_deliveries(landing_path, log.read())
    feeds = load_feeds(spark, data_dir, where=~is_completed)
    grouped_tables = (
        raw_table(feed, warehouse)
        .read()
        .groupBy(lit(feed.importer.pattern).alias("pattern"), "folder")
        for feed in feeds
        if feed.importer.name in LINE_FEEDS
    )
    counts = reduce(
        DataFrame.union, (grouped.agg(row_count()) for grouped in grouped_tables)
    )
    skipped_df = checkpoint(completed_df.join(counts, ["pattern", "folder"], "left"))
    return import_feeds(feeds, warehouse, steps).unionByName(skipped_df)


def _find_imported_deliveries(
    landing_path: str, log_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the completed `LINE_FEEDS` deliveries, found from the file listing, and a `path` filter matching them."""
    importers = [IMPORTERS[name] for name in LINE_FEEDS]
    landed_files = filter_importable_files(
        list_store(log_df.sparkSession, landing_path, "landing")
    )
    completed_df = checkpoint(
        landed_files.filter(
            col("pattern").isin([importer.pattern for importer in importers])
        )
        .select("source_id", "pattern", paths.folder("path").alias("folder"))
        .distinct()
        .join(get_completed_folders(log_df), ["pattern", "folder"], "left_semi")
        .join(
            find_faulty_sources(log_df).withColumn("status", lit("log_error")),
            "source_id",
            "left",
        )
        .fillna({"status": "skipped"})
    )
    completed_rows = collect_bounded(
        completed_df, MAX_FOLDERS * len(importers), "deliveries"
    )
    is_completed = lit(False)
    for importer in importers:
        folders = [
            row.folder for row in completed_rows if row.pattern == importer.pattern
        ]
        is_completed |= importer.matches("path") & paths.folder("path").isin(folders)
    return completed_df, is_completed
