"""Status reports on sources and files that need manual action before the monthly update."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
)

from rxspark.functions import months, paths
from rxspark.plans.ingest.ledger import (
    find_faulty_sources,
    filter_importable_files,
    get_latest_imports,
    find_pending_files,
)
from rxspark.sources.importers import IMPORTERS
from rxspark.sources.literals import create_literal_df
from rxspark.sources.tables import load, load_or_empty

# Each source's publication interval in months (None if irregular), and whether it must be
# downloaded manually.
SCHEDULES = {
    "bnf_codes": (1, True),
    "ccg_boundaries": (None, True),
    "patient_list_weightings": (None, True),
    "adqs": (12, True),
    "ccg_details": (1, False),
    "practice_details": (1, False),
    "nhs_postcode_file": (1, False),
    "prescribing_metadata": (1, False),
    "prescribing": (1, True),
    "dispensing_practices": (3, True),
    "patient_list_size": (3, False),
}


def build_import_checklist(
    stored_files: DataFrame, log: DataFrame, anchor: date
) -> DataFrame:
    """Return each importer's latest landed month, last imported month and pending file count.

    An importer is `due` if nothing has landed, or if a newer release is scheduled in or before the `anchor` month.
    `log_error` flags sources blocked by an invalid import log; their pending file count is unknown (null).
    """
    importers = create_literal_df(
        stored_files.sparkSession,
        [
            (i.source_id, i.pattern, i.layer, *SCHEDULES[i.source_id])
            for i in IMPORTERS.values()
        ],
        "source_id string, pattern string, layer int, every int, by_hand boolean",
    )
    landed_month = months.from_folder(paths.folder("path"))
    latest_landed = (
        filter_importable_files(stored_files)
        .groupBy("pattern")
        .agg(F.max(landed_month).alias("landed_month"))
    )
    latest_imported = get_latest_imports(log).selectExpr(
        "pattern", "month AS imported_month"
    )
    pending_counts = (
        find_pending_files(stored_files, log)
        .groupBy("pattern")
        .agg(count("*").alias("pending_files"))
    )
    is_due = coalesce(
        add_months("landed_month", col("every")) <= anchor, isnull("landed_month")
    )
    return (
        importers.join(latest_landed, "pattern", "left")
        .join(latest_imported, "pattern", "left")
        .join(pending_counts, "pattern", "left")
        .join(
            find_faulty_sources(log).withColumn("is_faulty", lit(True)),
            "source_id",
            "left",
        )
        .select(
            "source_id",
            "pattern",
            "layer",
            "by_hand",
            "landed_month",
            "imported_month",
            expr("if(is_faulty, NULL, coalesce(pending_files, 0)) AS pending_files"),
            is_due.alias("due"),
            isnotnull("is_faulty").alias("log_error"),
        )
    )


def find_extension_case_mismatches(stored_files: DataFrame) -> DataFrame:
    """Return landed `.csv` files that match no importer but would match one if renamed to `.CSV`.

    `clashes` is true if a landed file already exists at `proper_path`.
    """
    landed = stored_files.filter("store = 'landing'")
    unmatched = landed.filter("endswith(path, '.csv')").join(
        filter_importable_files(stored_files), "path", "left_anti"
    )
    renamed = unmatched.withColumns(
        {"old_path": col("path"), "path": paths.with_upper_suffix("path")}
    )
    return (
        filter_importable_files(renamed)
        .join(landed.selectExpr("path", "true AS clashes"), "path", "left")
        .selectExpr(
            "source_id",
            "pattern",
            "old_path AS path",
            "path AS proper_path",
            "clashes IS NOT NULL AS clashes",
        )
    )


def source_checklist(
    spark: SparkSession, data_dir: str, anchor: date = months.DEFAULT_ANCHOR
) -> DataFrame:
    """Return each importer's status, including whether its source is due and needs a manual download."""
    return build_import_checklist(
        load(spark, data_dir, "stored_files"),
        load_or_empty(spark, data_dir, "import_log"),
        anchor,
    )


def misnamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files that the importers skip only because their extension is lowercase."""
    return find_extension_case_mismatches(load(spark, data_dir, "stored_files"))
