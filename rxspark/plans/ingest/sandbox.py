"""Build a small but complete development warehouse from each importer's latest archived delivery."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from rxspark.functions import paths
from rxspark.functions.amounts import MONEY_TOTAL_TYPE, sum_columns
from rxspark.plans.ingest.archive import archive_restore
from rxspark.plans.ingest.deliveries import Feed, import_feeds, load_feeds, raw_table
from rxspark.plans.ingest.dimension_files import (
    LAYOUTS,
    read_records,
    cast_and_validate_records,
)
from rxspark.plans.ingest.ledger import append_to_log, log_table
from rxspark.plans.ingest.prescribing import (
    build_log_entries,
    prescribing_table,
    with_ids,
)
from rxspark.plans.spending.summaries import (
    LEVEL_PAIRS,
    hierarchy_totals,
    summaries_table,
)
from rxspark.runtime import checkpoint, run_concurrently
from rxspark.sources import files
from rxspark.sources.extracts import parse_extracts, format_rejected_lines
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse

_CONTENTS_SCHEMA = f"kind string, name string, folder string, row_count bigint, actual_cost {MONEY_TOTAL_TYPE}"


def sandbox_setup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a development warehouse from scratch, using each importer's latest archived folder.

    `data_dir` contains either an `archive` directory tree, or tables with the archive listing and deliveries.
    `output_dir` must be new or an existing sandbox. Invalid prescribing lines go to
    `quarantine/extract_rows`. Importers with no archived object or an empty delivery are listed in the
    `sandbox_gaps` report.

    Returns the `row_count` of each stored 'delivery' (named by its pattern), of the 'loaded' and 'invalid'
    'fact' rows, and of each 'summary', with the `actual_cost` where available.
    """
    warehouse = _mark_as_sandbox(Warehouse(spark, output_dir))
    restored = archive_restore(spark, data_dir, warehouse.root)
    latest_folders = dict(
        restored.select("pattern", paths.folder("object_name")).collect()
    )
    folder_filters = {
        importer.pattern: col("folder") == latest_folders.get(importer.pattern)
        for importer in IMPORTERS.values()
    }
    feeds = {
        feed.importer.pattern: feed
        for feed in _load_archived_feeds(data_dir, latest_folders, warehouse)
    }
    import_feeds(
        [
            replace(feed, rows=feed.rows.filter(folder_filters[pattern]))
            for pattern, feed in feeds.items()
        ],
        warehouse,
    )
    deliveries = {
        pattern: raw_table(feed, warehouse).read().filter(folder_filters[pattern])
        for pattern, feed in feeds.items()
    }

    invalid_lines = _load_prescribing(
        deliveries[IMPORTERS["raw_extracts"].pattern].drop("folder"), warehouse
    )
    prescribing = prescribing_table(warehouse)
    summaries = summaries_table(warehouse)
    summaries.refresh(prescribing, hierarchy_totals)

    default_rows = [
        ("delivery", pattern, latest_folders.get(pattern), 0, None) for pattern in feeds
    ]
    default_rows += [("fact", "loaded", None, 0, 0), ("fact", "invalid", None, 0, None)]
    default_rows += [("summary", "/".join(pair), None, 0, 0) for pair in LEVEL_PAIRS]
    content_dfs = [
        create_literal_df(spark, default_rows, _CONTENTS_SCHEMA),
        *(
            _to_contents_rows(df, "delivery", lit(pattern))
            for pattern, df in deliveries.items()
        ),
        _to_contents_rows(prescribing.read(), "fact", lit("loaded")),
        _to_contents_rows(invalid_lines, "fact", lit("invalid")),
        _to_contents_rows(
            summaries.read(), "summary", concat_ws("/", "code_level", "org_level")
        ),
    ]
    aggregations = F.max("folder").alias("folder"), *sum_columns(
        "row_count", "actual_cost"
    )
    contents = checkpoint(
        reduce(DataFrame.union, content_dfs).groupBy("kind", "name").agg(*aggregations)
    )
    gaps = contents.filter("kind = 'delivery' AND row_count = 0").selectExpr(
        "name AS pattern",
        "folder",
        "if(folder IS NULL, 'not_archived', 'empty_delivery') AS problem",
    )
    warehouse.report("sandbox_gaps", gaps)
    return contents


def _load_archived_feeds(
    data_dir: str, latest_folders: Mapping[str, str], warehouse: Warehouse
) -> Iterator[Feed]:
    """Yield each importer's feed from the `latest_folders` of the archive tree if it exists, otherwise from tables."""
    spark = warehouse.spark
    archive_path = f"{data_dir}/archive"
    folder = paths.folder("path")
    has_archive_tree = files.exists(spark, archive_path)
    for feed in load_feeds(
        spark,
        data_dir,
        archive_path if has_archive_tree else None,
        folder.isin(list(latest_folders.values())),
    ):
        importer = feed.importer
        if (
            has_archive_tree
            and importer.name in LAYOUTS
            and importer.pattern in latest_folders
        ):
            in_source = col("path").startswith(
                f"{paths.LANDING_ROOT}{importer.source_id}/"
            )
            path_filter = (
                in_source
                & importer.matches("path")
                & (folder == latest_folders[importer.pattern])
            )
            records = read_records(
                spark, archive_path, {importer.name: path_filter}, LAYOUTS
            )
            typed_records = cast_and_validate_records(
                records, LAYOUTS[importer.name], warehouse
            ).filter("is_data OR reason IS NOT NULL")
            feed = Feed(
                importer,
                typed_records.drop("is_data").withColumn("folder", folder),
                col("path"),
            )
        yield feed


def _mark_as_sandbox(warehouse: Warehouse) -> Warehouse:
    """Write the sandbox marker file. Raise for a non-empty, unmarked directory to avoid overwriting its tables."""
    marker_path = warehouse.path("_sandbox")
    if not files.exists(warehouse.spark, marker_path):
        if any(files.list_children(warehouse.spark, warehouse.root)):
            raise FileExistsError(f"{warehouse.root} is in use and is not a sandbox")
        files.write_note(warehouse.spark, marker_path, "Built by sandbox_setup.\n")
    return warehouse


def _load_prescribing(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the prescribing table with the valid lines, log the files as loaded, and return the invalid lines."""
    table = prescribing_table(warehouse)
    log = log_table(warehouse)
    parsed = checkpoint(parse_extracts(lines))
    _, invalid_lines, entries = run_concurrently(
        warehouse.spark,
        lambda: table.replace(
            with_ids(table, parsed.filter("valid"), [], table.months())
        ),
        lambda: warehouse.publish(
            "quarantine/extract_rows", format_rejected_lines(parsed.filter("NOT valid"))
        ),
        lambda: build_log_entries(parsed).join(
            log.read(), ["source_id", "imported_file"], "left_anti"
        ),
    )
    append_to_log(log, entries)
    return invalid_lines


def _to_contents_rows(df: DataFrame, kind: str, name: Column) -> DataFrame:
    cost = col("actual_cost") if "actual_cost" in df.columns else lit(None)
    return df.select(lit(kind), name, lit(None), lit(1), cost)
