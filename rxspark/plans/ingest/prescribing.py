"""Load monthly extracts into the prescribing table.

The table and the import log cannot be written atomically, so each month partition is overwritten
first and logged afterwards. A run that fails in between leaves the month pending, and the reload is
idempotent: it produces the same rows with the same ids.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit, pmod

from rxspark.functions import months, paths
from rxspark.functions.amounts import row_count, sum_columns
from rxspark.operators.ranking import with_position, with_total_before
from rxspark.plans.ingest.ledger import (
    adopt_log,
    append_to_log,
    is_missing_file_name,
    log_table,
)
from rxspark.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_concurrently,
)
from rxspark.sources.extracts import (
    is_valid_for_folder_month,
    parse_extracts,
    format_rejected_lines,
)
from rxspark.sources.importers import IMPORTERS, MAX_FOLDERS, PRESCRIBING
from rxspark.sources.landing import resolve_landing_path, read_lines
from rxspark.sources.storage import MonthlyTable, Warehouse
from rxspark.sources.tables import SCHEMAS, load_or_empty

logger = logging.getLogger(__name__)

CCG_BUCKETS = 8

# Parquet only writes a Bloom filter when a column's cardinality is too high for dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "50000",
    "parquet.bloom.filter.enabled#practice": "true",
    "parquet.bloom.filter.expected.ndv#practice": "50000",
}


@dataclass(frozen=True)
class ImportOutcome:
    """Result of an import: the `loaded` months and the reason, if any, that it stopped early.

    `folders` maps each pending folder to its loaded row count, or None if it was not loaded.
    `bad_lines` is the number of invalid lines in the rejected folder (`refused_folder`).
    """

    loaded: tuple[date, ...] = ()
    refused_folder: str | None = None
    faulty_log: bool = False
    folders: Mapping[str, int | None] = field(default_factory=dict, compare=False)
    bad_lines: int = field(default=0, compare=False)


def prescribing_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the fact table, partitioned by month and sorted for data skipping on drug, CCG and practice.

    Each file is sorted by CCG hash bucket and then by drug. A row group therefore covers a narrow range of drugs
    (pruned by min/max statistics) and few organisations (pruned by dictionaries and Bloom filters).
    """
    sort_order = [pmod(F.hash("pct"), lit(CCG_BUCKETS)), "bnf_code", "practice"]
    return warehouse.monthly_table(
        "prescribing.parquet",
        SCHEMAS["prescribing"],
        sort_order,
        options=_PARQUET_OPTIONS,
    )


def adopt_prescribing(data_dir: str, warehouse: Warehouse) -> None:
    """Initialise the warehouse fact table from the one in `data_dir`, unless it already exists."""
    prescribing_table(warehouse).create(
        load_or_empty(warehouse.spark, data_dir, "prescribing")
    )


def bootstrap_warehouse(data_dir: str, warehouse: Warehouse) -> None:
    """Initialise the prescribing table and import log from `data_dir`. Existing tables are left unchanged."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(init_table, data_dir, warehouse)
            for init_table in (adopt_prescribing, adopt_log)
        )
    )


def get_loaded_folders(log: DataFrame) -> list[str]:
    """Return the folders that have a formatted detailed extract in the import log."""
    entries = log.filter(
        (col("source_id") == PRESCRIBING)
        & IMPORTERS["formatted_extracts"].matches("imported_file")
    )
    folders = collect_bounded(
        entries.select(paths.folder("imported_file")).dropna().distinct(),
        MAX_FOLDERS,
        "folders",
    )
    return [row[0] for row in folders]


def is_pending_extract(log: DataFrame) -> Column:
    """Return a predicate for whether `path` is a detailed extract in a folder not listed by `get_loaded_folders`."""
    return IMPORTERS["raw_extracts"].matches("path") & ~paths.folder("path").isin(
        get_loaded_folders(log)
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and checkpoint extracts, flagging lines as `accepted` if they are valid and match their folder's month.

    The flag is null for headers and empty lines. This is the only intermediate copy that an import
    materialises and all later steps reuse it, so the loaded data is exactly what was validated.
    """
    parsed = parse_extracts(lines, all_lines=True).withColumn(
        "accepted", is_valid_for_folder_month()
    )
    return checkpoint(parsed.withColumn("line", expr("if(accepted, NULL, line)")))


def with_ids(
    table: MonthlyTable,
    accepted: DataFrame,
    touched: Collection[date],
    replaced: Collection[date],
) -> DataFrame:
    """Add a surrogate `id` to parsed lines that fall in the `touched` months and fully overwrite the `replaced` months.

    Each file is allocated an id range above the maximum retained id, and each line's id is its offset
    within that range, which avoids a global sort. Empty lines leave gaps in the ids.
    """
    file_keys = ["month", "path"]
    line_counts = accepted.groupBy(*file_keys).agg(
        (F.max("line_no") - 1).alias("lines")
    )
    max_id, file_offsets = run_concurrently(
        table.spark,
        lambda: _get_max_retained_id(table, touched, replaced),
        lambda: broadcast_if_small(with_total_before(line_counts, file_keys, "lines")),
    )
    return accepted.join(file_offsets, file_keys).withColumn(
        "id", expr("total_before + line_no - 1") + max_id
    )


def build_log_entries(lines: DataFrame) -> DataFrame:
    """Build `append_to_log` entries for the raw and formatted file of each extract in `lines`, in folder order."""
    extracts = lines.select("path").distinct()
    entries = extracts.select(
        lit(PRESCRIBING).alias("source_id"),
        paths.folder("path").alias("folder"),
        explode(array("path", paths.formatted_file_name("path"))).alias(
            "imported_file"
        ),
    )
    return with_position(entries, [], ["folder", "imported_file"])


def import_prescribing(
    landing: str,
    warehouse: Warehouse,
    pending: Column | None = None,
    before_logging: Callable[[DataFrame], object] | None = None,
) -> ImportOutcome:
    """Load the pending month folders of a landing zone into the warehouse's prescribing table, and log them.

    Folders load in ascending order, and each is all-or-nothing. The first folder with an invalid line
    or a line from another month stops the run, so the table has no gaps before its latest month. That
    folder's rejected lines are written to the `refused_lines` report.

    `pending` is a predicate on `path` that overrides the log-based file selection. `before_logging` is
    called with the `row_count` of each loaded `path`.
    """
    spark, log = warehouse.spark, log_table(warehouse)
    log_records = log.read()
    folder = paths.folder("path")
    lines = read_lines(
        spark,
        landing,
        PRESCRIBING,
        is_pending_extract(log_records) if pending is None else pending,
    )
    if not log_records.filter(
        (col("source_id") == PRESCRIBING) & is_missing_file_name()
    ).isEmpty():
        logger.error(
            "No prescribing was loaded: its import log has a record without a file name"
        )
        pending_folders = collect_bounded(
            lines.select(folder).distinct(), MAX_FOLDERS, "folders"
        )
        return ImportOutcome(
            faulty_log=True,
            folders=dict.fromkeys(sorted(row[0] for row in pending_folders)),
        )

    validated = parse_and_validate_lines(lines)
    counts = count("accepted").alias("lines"), count_if(~col("accepted")).alias(
        "bad_lines"
    )
    folder_stats = (
        validated.groupBy(folder.alias("folder"))
        .agg(*counts)
        .withColumn("month", months.from_folder("folder"))
    )
    folder_stats = sorted(collect_bounded(folder_stats, MAX_FOLDERS, "folders"))
    valid_folders = list(takewhile(lambda row: not row.bad_lines, folder_stats))
    rejected_folder = (
        folder_stats[len(valid_folders)].folder
        if len(valid_folders) < len(folder_stats)
        else None
    )
    loaded_months = tuple(row.month for row in valid_folders if row.month is not None)
    lines_to_load = validated.filter(folder.isin([row.folder for row in valid_folders]))
    table = prescribing_table(warehouse)
    if rejected_folder is not None:
        logger.error(
            "Folder %s and later ones were not loaded; see the report refused_lines",
            rejected_folder,
        )

    def load_months() -> None:
        if loaded_months:
            table.replace_months(
                with_ids(
                    table,
                    lines_to_load.filter("accepted"),
                    loaded_months,
                    loaded_months,
                ),
                loaded_months,
            )

    entries, *_ = run_concurrently(
        spark,
        lambda: build_log_entries(lines_to_load),
        lambda: warehouse.report(
            "refused_lines",
            format_rejected_lines(
                validated.filter(~col("accepted") & (folder == rejected_folder))
            ),
        ),
        load_months,
    )
    if valid_folders:
        if before_logging:
            before_logging(
                lines_to_load.groupBy("path").agg(count("accepted").alias("row_count"))
            )
        append_to_log(log, entries)
    row_counts = dict.fromkeys(row.folder for row in folder_stats) | {
        row.folder: row.lines for row in valid_folders
    }
    bad_lines = (
        0 if rejected_folder is None else folder_stats[len(valid_folders)].bad_lines
    )
    return ImportOutcome(
        loaded_months, rejected_folder, folders=row_counts, bad_lines=bad_lines
    )


def _get_max_retained_id(
    table: MonthlyTable, touched: Collection[date], replaced: Collection[date]
) -> int:
    """Return the maximum id outside the `replaced` months, without a full table scan.

    The maximum is almost always in a `touched` month or the month before. Using that as a lower bound
    for the second query lets Parquet skip row groups using min/max statistics.
    """
    retained = table.read().filter(~col("month").isin(list(replaced)))
    recent_months = [*touched, *(months.shift_month(month, -1) for month in touched)]
    recent_max_id = (
        retained.filter(col("month").isin(recent_months)).agg(F.max("id")).first()[0]
        or 0
    )
    return (
        retained.filter(col("id") > recent_max_id).agg(F.max("id")).first()[0]
        or recent_max_id
    )


def prescribing_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load newly landed months, and return the whole table's totals by month and practice."""
    warehouse = Warehouse(spark, output_dir)
    bootstrap_warehouse(data_dir, warehouse)
    outcome = import_prescribing(resolve_landing_path(spark, data_dir), warehouse)
    return (
        prescribing_table(warehouse)
        .read()
        .groupBy("month", "practice")
        .agg(row_count(), *sum_columns("items", "net_cost", "actual_cost", "quantity"))
        .withColumn("loaded", col("month").isin(list(outcome.loaded)))
    )
