"""Import every source of a landing tree in a single incremental run."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from rxspark.plans.ingest.boundary_files import BOUNDARY_SOURCE, store_boundaries
from rxspark.plans.ingest.dimension_files import (
    LAYOUTS,
    FileLayout,
    override_layouts,
    build_dimension_writers,
)
from rxspark.plans.ingest.ledger import log_table
from rxspark.plans.ingest.list_size_bands import LIST_SIZES_IMPORTER, store_bands
from rxspark.plans.ingest.manifest import ImportRun
from rxspark.plans.ingest.prescribing import (
    ImportOutcome,
    bootstrap_warehouse,
    import_prescribing,
)
from rxspark.runtime import checkpoint
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.landing import is_data_line, read_lines
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.tables import SCHEMAS

_CHEMICALS = "chemicals"
_EXTRACTS = "raw_extracts"


def chemical_lines_table(warehouse: Warehouse) -> ParquetTable:
    """Return the raw table that stores the data lines of imported chemical files."""
    return warehouse.table(
        f"raw/{_CHEMICALS}", f"{SCHEMAS['landed_lines']}, folder string", ["folder"]
    )


def import_landing_tree(
    landing_path: str,
    warehouse: Warehouse,
    before: date | None = None,
    layouts: Mapping[str, FileLayout] = LAYOUTS,
    list_weights: DataFrame | None = None,
) -> tuple[DataFrame, ImportOutcome]:
    """Import all pending folders, lower layers first. Return the deliveries and the prescribing import outcome.

    If `list_weights` is given, list-size files are parsed and weighted using the age bands in their headers.
    """
    run = ImportRun(
        landing_path,
        warehouse,
        log_table(warehouse),
        [*layouts, BOUNDARY_SOURCE, _CHEMICALS, _EXTRACTS],
        before,
    )
    blocked_folders = run.blocked.get(_EXTRACTS, [])
    outcomes = [
        ImportOutcome(
            faulty_log=bool(blocked_folders), folders=dict.fromkeys(blocked_folders)
        )
    ]
    custom_writers = {
        BOUNDARY_SOURCE: partial(store_boundaries, run),
        _CHEMICALS: partial(_write_chemicals, run),
        _EXTRACTS: lambda: outcomes.append(_load_extracts(run)),
    }
    if list_weights is not None:
        custom_writers[LIST_SIZES_IMPORTER] = partial(store_bands, run, list_weights)
    run.execute(
        build_dimension_writers(
            run, {name: layouts[name] for name in layouts if name not in custom_writers}
        )
        | custom_writers
    )
    return run.deliveries(), outcomes[-1]


def _write_chemicals(run: ImportRun) -> DataFrame:
    lines = checkpoint(
        read_lines(
            run.spark,
            run.landing,
            IMPORTERS[_CHEMICALS].source_id,
            run.is_pending(_CHEMICALS),
        )
    )
    data_lines = run.with_origin(lines.filter(is_data_line()))
    chemical_lines_table(run.warehouse).replace_partitions(
        data_lines, run.folders[_CHEMICALS]
    )
    counts = lines.groupBy("path").agg(count_if(is_data_line()).alias("row_count"))
    return counts.selectExpr("*", "0L AS bad_lines", "string(NULL) AS problem")


def _load_extracts(run: ImportRun) -> ImportOutcome:
    outcome = import_prescribing(
        run.landing,
        run.warehouse,
        run.is_pending(_EXTRACTS),
        partial(run.note, _EXTRACTS),
    )
    for folder, row_count in outcome.folders.items():
        if folder == outcome.refused_folder:
            run.hold_back(_EXTRACTS, folder, "refused", outcome.bad_lines)
        elif row_count is None:
            run.hold_back(_EXTRACTS, folder, "waiting")
    return outcome


def landing_tree_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
    fields: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import every source under `<data_dir>/landing`, without reading files in completed folders.

    Dimension files go to their typed tables, boundaries and chemical lines to their own tables, and extracts to
    the prescribing table. Each imported file is recorded in `import_manifest` with its size, timestamp and row
    count, and then in the import log. See `dimension_files_import` for `before`, `fields` and `headers`.

    Returns each importer's folders with their stored `row_count`, their `bad_lines` and a `status`:
    'imported', 'skipped' (already completed), 'refused', 'waiting' (blocked by a rejected prescribing month)
    or 'log_error'. The `refused_lines`, `refused_files` and `faulty_logs` reports list the errors to fix.
    """
    warehouse = Warehouse(spark, output_dir)
    layouts = override_layouts(LAYOUTS, fields, headers)
    bootstrap_warehouse(data_dir, warehouse)
    return import_landing_tree(f"{data_dir}/landing", warehouse, before, layouts)[0]
