"""Run importers over a landing tree and maintain a manifest of the imported files.

Pending files are determined from file names and the import log alone, and earlier results are read from the
manifest, so the cost of a run does not grow with the files already imported. A run writes the data, then the
manifest, then the log. A folder stays pending until the log is written, and reimporting it overwrites its rows.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxspark.functions import paths
from rxspark.functions.amounts import sum_columns
from rxspark.functions.rows import map_lookup
from rxspark.operators.ranking import with_position
from rxspark.plans.ingest import ledger
from rxspark.plans.ingest.ledger import append_to_log
from rxspark.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_concurrently,
)
from rxspark.sources import files
from rxspark.sources.importers import IMPORTERS, MAX_FOLDERS
from rxspark.sources.literals import empty, create_literal_df
from rxspark.sources.storage import ParquetTable, Warehouse
from rxspark.sources.trees import list_store

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "source_id string, pattern string, folder string, path string, size_bytes bigint, created_at timestamp, "
    "row_count bigint, bad_lines bigint, run int"
)

_DELIVERY_KEYS = ["pattern", "folder"]
_FILE_RESULT_SCHEMA = "path string, row_count bigint, bad_lines bigint, problem string"

# Loads an importer's pending files and returns one row per file with `path`, `row_count`, `bad_lines` and, if
# the file was rejected, `problem`. Importers that write their own log entries return None.
WriteStep = Callable[[], DataFrame | None]


def manifest_table(warehouse: Warehouse) -> ParquetTable:
    """Return the append-only table that records every file import."""
    return warehouse.table("import_manifest", MANIFEST_SCHEMA)


def get_current_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the manifest entries for currently loaded files, i.e. those from the latest run for each pattern and folder."""
    manifest = manifest_table(warehouse).read()
    latest_runs = broadcast_if_small(
        manifest.groupBy(*_DELIVERY_KEYS).agg(F.max("run").alias("run"))
    )
    return manifest.join(latest_runs, [*_DELIVERY_KEYS, "run"], "left_semi").select(
        manifest.columns
    )


class ImportRun:
    """A numbered run of the named importers over a landing tree, optionally limited to months earlier than `before`.

    `folders` maps each importer to its pending folders, and `blocked` to those blocked by an invalid import
    log. A folder is complete once any of its files is logged or, with `by_file`, once all of them are.
    """

    def __init__(
        self,
        landing: str,
        warehouse: Warehouse,
        log: ParquetTable,
        importer_names: Collection[str],
        before: date | None = None,
        by_file: bool = False,
    ) -> None:
        self.spark = warehouse.spark
        self.landing = landing
        self.warehouse = warehouse
        self.log = log
        self._by_file = by_file
        counter_path = warehouse.path("_import_runs")
        self.number = (
            int(files.read_text_file(self.spark, counter_path) or self._last_run()) + 1
        )
        files.write_note(self.spark, counter_path, str(self.number))
        names_by_pattern = {IMPORTERS[name].pattern: name for name in importer_names}
        log_df = log.read()
        self._files, _ = run_concurrently(
            self.spark,
            lambda: self._survey(list(names_by_pattern), log_df, before),
            lambda: warehouse.report(
                "faulty_logs", ledger.check_log_integrity(log_df).filter("NOT ok")
            ),
        )
        deliveries = self._files.select(
            "source_id", *_DELIVERY_KEYS, "status", "finished"
        ).distinct()
        deliveries = sorted(
            collect_bounded(
                deliveries, MAX_FOLDERS * len(names_by_pattern), "deliveries"
            )
        )
        for source_id in dict.fromkeys(
            row.source_id for row in deliveries if row.status == "log_error"
        ):
            logger.error(
                "Nothing of %s was imported: its import log has a record without a file name",
                source_id,
            )
        self.folders: dict[str, list[str]] = {}
        self.blocked: dict[str, list[str]] = {}
        for row in (row for row in deliveries if not row.finished):
            folders_by_importer = (
                self.blocked if row.status == "log_error" else self.folders
            )
            folders_by_importer.setdefault(names_by_pattern[row.pattern], []).append(
                row.folder
            )
        self._held_back: list[tuple[str, str, str, int]] = []

    def is_pending(self, importer_name: str) -> Column:
        """Return a predicate for an importer's pending files. It uses only `path`, so scans can skip all other files."""
        in_source = col("path").startswith(
            f"{paths.LANDING_ROOT}{IMPORTERS[importer_name].source_id}/"
        )
        in_folder = (
            paths.folder("path").isin(self.folders.get(importer_name, []))
            & paths.landed_source("path").isNotNull()
        )
        return in_source & in_folder & IMPORTERS[importer_name].matches("path")

    def pending_files(self) -> DataFrame:
        """Return the files that were pending when the run started, with the `run` number."""
        pending = self._files.filter("status = 'imported'")
        return pending.select(
            "source_id", *_DELIVERY_KEYS, "path", lit(self.number).alias("run")
        )

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Add provenance columns: the `folder` derived from `path`, and the `run` number."""
        return df.withColumns({"folder": paths.folder("path"), "run": lit(self.number)})

    def hold_back(
        self,
        importer_name: str,
        folder: str,
        status: str = "refused",
        bad_lines: int = 0,
    ) -> None:
        """Record that an importer left one of its folders pending."""
        self._held_back.append(
            (IMPORTERS[importer_name].pattern, folder, status, bad_lines)
        )

    def execute(self, write_steps: Mapping[str, WriteStep]) -> None:
        """Run the `WriteStep` of each importer with pending folders, in ascending layer order, and record the files.

        Rejected files are listed in the `refused_files` report and left out of the import log.
        """
        pending_importers = sorted(
            (IMPORTERS[name] for name in write_steps if name in self.folders),
            key=lambda importer: importer.layer,
        )
        result_dfs = [empty(self.spark, f"{_FILE_RESULT_SCHEMA}, pattern string")]
        for batch in (
            list(layer)
            for _, layer in groupby(pending_importers, lambda importer: importer.layer)
        ):
            batch_results = run_concurrently(
                self.spark, *(write_steps[importer.name] for importer in batch)
            )
            result_dfs += [
                df.withColumn("pattern", lit(importer.pattern))
                for importer, df in zip(batch, batch_results)
                if df
            ]
        file_results = checkpoint(
            self._files.join(
                reduce(DataFrame.unionByName, result_dfs), ["pattern", "path"]
            )
        )
        rejected_files = file_results.dropna(subset="problem").select(
            "source_id", *_DELIVERY_KEYS, "path", "problem"
        )
        if first_rejected := self.warehouse.report(
            "refused_files", rejected_files
        ).first():
            logger.error(
                "%s was not imported (%s); see the report refused_files",
                first_rejected.path,
                first_rejected.problem,
            )
        if pending_importers:
            imported_files = file_results.filter("problem IS NULL")
            manifest_table(self.warehouse).append(self.with_origin(imported_files))
            log_entries = imported_files.withColumnRenamed("path", "imported_file")
            if self._by_file:
                log_entries = log_entries.join(
                    self.log.read(), ["source_id", "imported_file"], "left_anti"
                )
            append_to_log(self.log, log_entries)

    def note(self, importer_name: str, row_counts: DataFrame) -> None:
        """Append the `row_count` of each `path` to the manifest, for an importer that writes its own log entries."""
        importer_files = self._files.filter(
            col("pattern") == IMPORTERS[importer_name].pattern
        ).join(row_counts, "path")
        manifest_table(self.warehouse).append(
            self.with_origin(importer_files).withColumn("bad_lines", lit(0))
        )

    def deliveries(self) -> DataFrame:
        """Return each discovered delivery with its `status`, and its `row_count` and `bad_lines` from the manifest.

        The counts are null for a delivery that this run did not process and that no earlier run imported.
        """
        held_back_df = create_literal_df(
            self.spark,
            self._held_back,
            "pattern string, folder string, held string, offences long",
        )
        manifest_counts = (
            get_current_manifest(self.warehouse)
            .groupBy(*_DELIVERY_KEYS)
            .agg(*sum_columns("row_count", "bad_lines"))
        )
        deliveries_df = self._files.select(
            "source_id", *_DELIVERY_KEYS, "status"
        ).distinct()
        default_count = "if(status = 'imported', 0, NULL)"
        return checkpoint(
            deliveries_df.join(manifest_counts, _DELIVERY_KEYS, "left")
            .join(held_back_df, _DELIVERY_KEYS, "left")
            .selectExpr(
                f"{self.number} AS run",
                "source_id",
                *_DELIVERY_KEYS,
                "coalesce(held, status) AS status",
                f"if(held IS NULL, coalesce(row_count, {default_count}), 0) AS row_count",
                f"coalesce(offences, bad_lines, {default_count}) AS bad_lines",
            )
        )

    def _last_run(self) -> int:
        return manifest_table(self.warehouse).read().agg(F.max("run")).first()[0] or 0

    def _survey(
        self, patterns: list[str], log_df: DataFrame, before: date | None
    ) -> DataFrame:
        """List the importers' files with their `status` and their `position` in the import order."""
        landed_files = ledger.filter_importable_files(
            list_store(self.spark, self.landing, "landing")
        ).drop("store")
        landed_files = landed_files.filter(col("pattern").isin(patterns)).withColumn(
            "folder", paths.folder("path")
        )
        if before:
            landed_files = landed_files.filter(col("folder") < f"{before:%Y_%m}")
        completed = (
            _get_fully_logged_deliveries(landed_files, log_df)
            if self._by_file
            else _get_completed_or_loaded_folders(log_df)
        )
        files_with_status = (
            landed_files.join(
                ledger.find_faulty_sources(log_df).withColumn(
                    "faulty", lit("log_error")
                ),
                "source_id",
                "left",
            )
            .join(
                completed.withColumn("finished", lit("skipped")), _DELIVERY_KEYS, "left"
            )
            .selectExpr(
                *landed_files.columns,
                "finished",
                "coalesce(faulty, finished, 'imported') AS status",
            )
            .withColumn(
                "layer",
                map_lookup(
                    "pattern",
                    {
                        importer.pattern: importer.layer
                        for importer in IMPORTERS.values()
                    },
                ),
            )
        )
        return with_position(
            files_with_status, [], ["status", "layer", "path", "pattern"]
        )


def _get_completed_or_loaded_folders(log_df: DataFrame) -> DataFrame:
    """Like `get_completed_folders`, but raw extracts are complete only once loaded, i.e. logged as formatted extracts."""
    raw_pattern, formatted_pattern = (
        IMPORTERS[name].pattern for name in ("raw_extracts", "formatted_extracts")
    )
    return (
        ledger.get_completed_folders(log_df)
        .filter(col("pattern") != raw_pattern)
        .replace(formatted_pattern, raw_pattern, "pattern")
    )


def _get_fully_logged_deliveries(
    landed_files: DataFrame, log_df: DataFrame
) -> DataFrame:
    unlogged_files = landed_files.join(
        log_df.selectExpr("source_id", "imported_file AS path"),
        ["source_id", "path"],
        "left_anti",
    )
    return landed_files.select(*_DELIVERY_KEYS).subtract(
        unlogged_files.select(*_DELIVERY_KEYS).distinct()
    )
