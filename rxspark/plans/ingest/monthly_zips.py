"""Import prescribing rows, practice addresses and chemical names from landed monthly zip files.

A month may be split across several archives. Archives are therefore tracked individually, and a folder with
a new archive is reloaded from all of its valid archives. Tables are written before the import log, and
each write overwrites whole months, so a run can be interrupted at any point and safely retried.
"""

import logging
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from rxspark.functions import drug_codes, months, paths, text
from rxspark.functions.amounts import SPENDING_COLUMNS, row_count, sum_columns
from rxspark.operators.newest import get_latest_records
from rxspark.operators.ranking import with_position
from rxspark.plans.dimensions.drugs import import_chemicals
from rxspark.plans.ingest.dimension_files import (
    FileLayout,
    cast_and_validate_records,
    typed_table,
)
from rxspark.plans.ingest.ledger import (
    adopt_log,
    append_to_log,
    is_missing_file_name,
    get_last_loaded_month,
    log_table,
)
from rxspark.plans.ingest.prescribing import (
    ImportOutcome,
    adopt_prescribing,
    parse_and_validate_lines,
    get_loaded_folders,
    prescribing_table,
    with_ids,
)
from rxspark.runtime import ScratchSpace, checkpoint, collect_bounded, run_concurrently
from rxspark.sources import zips
from rxspark.sources.extracts import format_rejected_lines
from rxspark.sources.importers import IMPORTERS, MAX_FOLDERS, PRESCRIBING
from rxspark.sources.landing import is_data_line, get_source_tree
from rxspark.sources.literals import empty
from rxspark.sources.records import parse_single_line_records, strip_bom
from rxspark.sources.storage import ParquetTable, Warehouse

logger = logging.getLogger(__name__)

# File name substrings that identify an archive's three members: the extract, the address file and the chemical file.
EXTRACT, ADDRESSES, CHEMICALS = MEMBER_MARKS = ("PDPI", "ADDR", "CHEM")

ADDRESS_LAYOUT = FileLayout(
    "org_records",
    ["code"],
    [None, "code", "name", "postcode"],
    header=False,
    plain=True,
)

_BAD_LINE_COLUMNS = ("path", "member", "line_no", "line", "reason")


def address_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of monthly addresses, which is part of the warehouse's `org_records`."""
    return typed_table(IMPORTERS["addresses"], ADDRESS_LAYOUT, warehouse)


def monthly_chemicals_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of chemical names by month. The latest names are also merged into `chemicals`."""
    schema = "code string, name string, path string, line_no bigint, folder string"
    return warehouse.table("monthly_chemicals", schema, ["folder"])


def zip_quarantine_table(warehouse: Warehouse) -> ParquetTable:
    """Return the quarantine table for invalid lines from all archive members. `path` identifies the archive."""
    schema = "path string, member string, line_no bigint, line string, reason string, folder string"
    return warehouse.table("quarantine/zipped_lines", schema, ["folder"])


class PendingArchives:
    """The archives in a landing tree that are not yet in the import log, ignoring those in `excluded_folders`.

    Each archive is read in full to verify it before loading. Those flagged 'unreadable' or 'wrong_members' are listed in
    the `refused_zips` report. `sound` lists the folders with a new valid archive, and `refused` those with a rejected one.
    """

    def __init__(
        self,
        landing: str,
        warehouse: Warehouse,
        log: ParquetTable,
        excluded_folders: Collection[str] = (),
    ) -> None:
        self._warehouse = warehouse
        self._log = log
        self._tree = get_source_tree(warehouse.spark, landing, PRESCRIBING)
        is_archive = paths.landed_source("path").isNotNull() & lower("path").endswith(
            ".zip"
        )
        is_candidate = is_archive & ~paths.folder("path").isin(list(excluded_folders))
        self._archives = checkpoint(
            self._tree.listing().filter(is_candidate).select("path", "file")
        )
        logged_paths = (
            log.read()
            .filter(col("source_id") == PRESCRIBING)
            .selectExpr("imported_file AS path")
        )
        if self._archives.isEmpty():
            self._new = empty(
                warehouse.spark, "path string, members array<string>, problem string"
            )
        else:
            new_archives = zips.list_members(
                self._tree,
                self._archives.join(logged_paths, "path", "left_anti"),
                verify=True,
            )
            self._new = checkpoint(
                new_archives.withColumn("problem", _archive_error_reason()).drop("file")
            )
        warehouse.report("refused_zips", self._new.dropna(subset="problem"))
        folder_statuses = self._new.select(
            paths.folder("path"), isnull("problem")
        ).distinct()
        folder_statuses = sorted(
            collect_bounded(folder_statuses, 2 * MAX_FOLDERS, "folders")
        )
        self.sound = [folder for folder, is_valid in folder_statuses if is_valid]
        self.refused = [folder for folder, is_valid in folder_statuses if not is_valid]
        if self.refused:
            logger.error("Some archives were not imported; see the report refused_zips")

    def load(self, folders: Sequence[str]) -> list[Row]:
        """Load the given folders from all their valid archives, and return rows of `folder`, `month` and `row_count`."""
        if not folders:
            return []
        archives = self._archives.filter(paths.folder("path").isin(folders))
        archives = archives.join(
            self._new.dropna(subset="problem").select("path"), "path", "left_anti"
        )
        # A logged archive that has become unreadable must fail the run, or its month would lose rows.
        members = (
            zips.list_members(self._tree, archives)
            .withColumn("member", explode_outer("members"))
            .drop("members")
        )
        # Each member is decompressed by a single task, so materialize its lines to parse them in parallel.
        with ScratchSpace(self._warehouse.spark) as scratch:
            return _write_archive_lines(
                scratch.table(zips.read_members(self._tree, members)),
                folders,
                self._warehouse,
            )

    def record(
        self, folders: Sequence[str], watermark_folders: Sequence[str] = ()
    ) -> None:
        """Append the new archives of the loaded folders to the import log.

        Archives in `watermark_folders` are also logged as formatted extracts, which advances the last loaded month.
        """
        if folders:
            file_names = array(
                "path",
                when(
                    paths.folder("path").isin(list(watermark_folders)),
                    paths.formatted_file_name("path"),
                ),
            )
            loaded_archives = self._new.filter(
                isnull("problem") & paths.folder("path").isin(folders)
            )
            log_entries = loaded_archives.select(
                lit(PRESCRIBING).alias("source_id"),
                explode(file_names).alias("imported_file"),
            )
            append_to_log(
                self._log, with_position(log_entries.dropna(), [], ["imported_file"])
            )


def import_monthly_zips(
    landing: str, warehouse: Warehouse, log: ParquetTable
) -> list[str]:
    """Load every landing folder that has a valid archive not yet in the import log, and return the folder names."""
    if (
        not log.read()
        .filter((col("source_id") == PRESCRIBING) & is_missing_file_name())
        .isEmpty()
    ):
        logger.error(
            "No archive was imported: the import log has a record without a file name"
        )
        return []
    archives = PendingArchives(landing, warehouse, log)
    archives.load(archives.sound)
    archives.record(archives.sound)
    return archives.sound


def import_zipped_months(
    landing: str, warehouse: Warehouse, extract_outcome: ImportOutcome
) -> ImportOutcome:
    """Import the months delivered only as archives, and return the outcome combined with the earlier `extract_outcome`.

    Published months must be complete, so folders load in ascending order and a rejected archive or extract
    blocks its folder and all later ones. Months already loaded from a detailed extract are not overwritten.
    An archive only moves the watermark (the last loaded month) forward, and only if its month has rows.
    """
    log = log_table(warehouse)
    log_df = log.read()
    archives = PendingArchives(
        landing, warehouse, log, {*get_loaded_folders(log_df), *extract_outcome.folders}
    )
    has_log_error = not log_df.filter(
        (col("source_id") == PRESCRIBING) & is_missing_file_name()
    ).isEmpty()
    first_rejected = min(
        filter(None, [extract_outcome.refused_folder, *archives.refused]), default=None
    )
    folders_to_load = (
        []
        if has_log_error
        else [
            folder
            for folder in archives.sound
            if first_rejected is None or folder < first_rejected
        ]
    )
    load_results = archives.load(folders_to_load)
    watermark = get_last_loaded_month(log_df) if load_results else None
    archives.record(
        folders_to_load,
        [
            row.folder
            for row in load_results
            if watermark is None or row.month > watermark
        ],
    )
    row_counts = (
        dict.fromkeys([*archives.sound, *archives.refused])
        | dict.fromkeys(folders_to_load, 0)
        | dict(extract_outcome.folders)
    )
    return ImportOutcome(
        loaded=tuple(
            sorted([*extract_outcome.loaded, *(row.month for row in load_results)])
        ),
        refused_folder=first_rejected,
        faulty_log=has_log_error,
        folders=dict(
            sorted(
                (
                    row_counts | {row.folder: row.row_count for row in load_results}
                ).items()
            )
        ),
        bad_lines=(
            extract_outcome.bad_lines
            if first_rejected == extract_outcome.refused_folder
            else 0
        ),
    )


def compute_totals_with_names(warehouse: Warehouse) -> DataFrame:
    """Aggregate prescribing by month, practice and chemical, and join the names from that month's own files."""
    practice_names = _get_latest_names(
        address_table(warehouse).read(), "practice", "row_id"
    )
    chemical_names = _get_latest_names(
        monthly_chemicals_table(warehouse).read(), "chemical", "line_no"
    )
    return (
        prescribing_table(warehouse)
        .read()
        .groupBy(
            "month",
            "practice",
            drug_codes.truncate_to_level("chemical").alias("chemical"),
        )
        .agg(row_count(), *sum_columns(*SPENDING_COLUMNS))
        .join(practice_names, ["month", "practice"], "left")
        .join(chemical_names, ["month", "chemical"], "left")
        .select(
            "month",
            "practice",
            "chemical",
            "practice_name",
            "chemical_name",
            "row_count",
            *SPENDING_COLUMNS,
        )
    )


def _archive_error_reason() -> Column:
    actual_markers = transform(
        "members",
        lambda name: F.filter(
            lit(list(MEMBER_MARKS)), lambda marker: name.contains(marker)
        ),
    )
    expected_markers = array(*(array(lit(marker)) for marker in sorted(MEMBER_MARKS)))
    return when(isnull("members"), "unreadable").when(
        sort_array(actual_markers) != expected_markers, "wrong_members"
    )


def _write_archive_lines(
    lines: DataFrame, folders: Sequence[str], warehouse: Warehouse
) -> list[Row]:
    lines = lines.withColumn("line", strip_bom())
    extract_lines, address_lines, chemical_lines = (
        lines.filter(col("member").contains(marker)) for marker in MEMBER_MARKS
    )
    (load_results, invalid_extract_df), *invalid_dimension_dfs = run_concurrently(
        warehouse.spark,
        lambda: _write_extracts(extract_lines, warehouse),
        lambda: _write_addresses(address_lines, folders, warehouse),
        lambda: _write_chemicals(chemical_lines, folders, warehouse),
    )
    bad_lines = reduce(
        DataFrame.union,
        (
            df.select(*_BAD_LINE_COLUMNS)
            for df in (invalid_extract_df, *invalid_dimension_dfs)
        ),
    )
    zip_quarantine_table(warehouse).replace_partitions(
        bad_lines.withColumn("folder", paths.folder("path")), folders
    )
    return load_results


def _write_extracts(
    lines: DataFrame, warehouse: Warehouse
) -> tuple[list[Row], DataFrame]:
    parsed_df = parse_and_validate_lines(lines)
    table = prescribing_table(warehouse)
    valid_df = parsed_df.filter("accepted")
    row_counts = valid_df.groupBy(paths.folder("path").alias("folder"), "month").agg(
        row_count()
    )
    row_counts = collect_bounded(row_counts, MAX_FOLDERS, "months")
    if loaded_months := [row.month for row in row_counts]:
        table.replace_months(
            with_ids(table, valid_df, loaded_months, loaded_months), loaded_months
        )
    return row_counts, format_rejected_lines(parsed_df.filter("NOT accepted"), "member")


def _write_addresses(
    lines: DataFrame, folders: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    records = parse_single_line_records(
        lines.withColumn("width", lit(len(ADDRESS_LAYOUT.order())))
    )
    provenance_columns = {"folder": paths.folder("path"), "run": lit(None).cast("int")}
    typed_df = (
        cast_and_validate_records(records, ADDRESS_LAYOUT, warehouse, "member")
        .filter("is_data")
        .withColumns(provenance_columns)
    )
    address_table(warehouse).replace_partitions(
        typed_df.filter("reason IS NULL"), folders
    )
    return typed_df.filter("reason IS NOT NULL")


def _write_chemicals(
    lines: DataFrame, folders: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    lines = checkpoint(lines.filter(is_data_line()))
    records = parse_single_line_records(
        lines.withColumn("width", greatest(size(text.csv_fields("line")), lit(2)))
    )
    code, name = (text.trim_to_null(get("fields", index)) for index in range(2))
    reason = coalesce("reason", when(code.isNull(), "missing"))
    typed_df = records.withColumns(
        {"code": code, "name": name, "reason": reason, "folder": paths.folder("path")}
    )
    run_concurrently(
        warehouse.spark,
        lambda: monthly_chemicals_table(warehouse).replace_partitions(
            typed_df.filter("reason IS NULL"), folders
        ),
        lambda: import_chemicals(typed_df.filter("reason IS NULL"), warehouse),
    )
    return typed_df.filter("reason IS NOT NULL")


def _get_latest_names(df: DataFrame, entity: str, order_column: str) -> DataFrame:
    """Return the latest non-null name for each month and code. Archives with numeric file names are ordered numerically."""
    names_df = df.dropna(subset="name").select(
        "folder", "code", "name", "path", order_column
    )
    archive_number = substring_index(paths.file_name("path"), ".", 1).try_cast("bigint")
    latest_df = get_latest_records(
        names_df, ["folder", "code"], [archive_number, "path", order_column]
    ).withColumn("month", months.from_folder("folder"))
    return latest_df.selectExpr("month", f"code AS {entity}", f"name AS {entity}_name")


def monthly_zip_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Load the new zip files under `<data_dir>/landing/prescribing`, and return totals by month, practice and chemical.

    An archive must hold just an extract, an address file and a chemical file. It is streamed, so it may be
    of any size. The valid lines of its folder's month replace that month, and bad lines go to
    `quarantine/zipped_lines`. The import log is the one in `log_dir`, by default the warehouse.
    """
    warehouse = Warehouse(spark, output_dir)
    log, _ = run_concurrently(
        spark,
        lambda: adopt_log(data_dir, Warehouse(spark, log_dir or warehouse.root)),
        lambda: adopt_prescribing(data_dir, warehouse),
    )
    import_monthly_zips(f"{data_dir}/landing", warehouse, log)
    return compute_totals_with_names(warehouse)
