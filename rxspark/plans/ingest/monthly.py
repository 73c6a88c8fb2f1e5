"""Monthly update pipeline: import landed files and publish the derived metrics."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxspark.plans.dimensions import ccgs, dispensing, drugs, geography, practices
from rxspark.plans.ingest.archive import archive_sync
from rxspark.plans.ingest.deliveries import (
    ImportHooks,
    import_feeds,
    load_table_feeds,
    run_importers,
)
from rxspark.plans.ingest.dimension_files import LAYOUTS, FileLayout, override_layouts
from rxspark.plans.ingest.landing_tree import chemical_lines_table, import_landing_tree
from rxspark.plans.ingest.ledger import get_last_loaded_month, log_table
from rxspark.plans.ingest.list_size_bands import (
    band_counts_table,
    compute_monthly_band_sizes,
)
from rxspark.plans.ingest.monthly_zips import import_zipped_months
from rxspark.plans.ingest.prescribing import (
    ImportOutcome,
    adopt_prescribing,
    bootstrap_warehouse,
    import_prescribing,
    prescribing_table,
)
from rxspark.plans.measures.definitions import load_measures
from rxspark.plans.measures.population import weighted_list_size
from rxspark.plans.measures.values import (
    aggregate_national,
    refresh_values,
    with_calc_value,
)
from rxspark.plans.quality.smoke import write_expectations
from rxspark.plans.spending.series import CHECK_SERIES, compute_named_series
from rxspark.plans.spending.summaries import hierarchy_totals, summaries_table
from rxspark.runtime import checkpoint, run_concurrently
from rxspark.sources import files
from rxspark.sources.landing import is_file_tree, resolve_landing_path
from rxspark.sources.literals import empty
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load, load_or_empty, get_table_path

_HEADLINE_SCHEMA = "kind string, name string, month date, value double"

_LANDED_TABLES = sorted({layout.table for layout in LAYOUTS.values()})


def monthly_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: bool = False,
    fields: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    age_bands: bool = False,
) -> DataFrame:
    """Archive and import landed data, rebuild the published tables, and return the headline metrics.

    Rejected folders and sources with an invalid import log are reported under `reports/` without failing the
    update. Every stage is idempotent, so an interrupted update can simply be rerun. Summaries and measures
    are refreshed incrementally: only months whose inputs changed are recomputed. With `dimensions`,
    the drug, CCG and practice tables are refreshed as well.

    A landing tree is imported as in `landing_tree_import`, which takes `fields` and `headers`. Its dimension files
    then also feed the metrics, with each imported folder overriding that folder's rows in the data directory.
    Months delivered only as zip files are loaded from those archives. With `age_bands`, list-size files are parsed
    using the bands in their headers; this stays enabled once the warehouse contains imported bands.

    The result has one row per `kind`, `name` and `month`: the total cost ('summary'), each national
    measure ('measure') and the cost of each check series ('series').
    """
    warehouse = Warehouse(spark, output_dir)
    import_landed_data(
        data_dir,
        warehouse,
        dimensions,
        override_layouts(LAYOUTS, fields, headers),
        age_bands,
    )
    return publish_metrics(data_dir, warehouse)


def import_landed_data(
    data_dir: str,
    warehouse: Warehouse,
    dimensions: bool = False,
    layouts: Mapping[str, FileLayout] = LAYOUTS,
    age_bands: bool = False,
) -> tuple[DataFrame, ImportOutcome]:
    """Run the ingestion stage of the update, and return the importers' deliveries and the prescribing import outcome."""
    spark = warehouse.spark
    landing = resolve_landing_path(warehouse.spark, data_dir)

    def build_hooks() -> dict[str, ImportHooks]:
        return _build_dimension_hooks(data_dir, warehouse) if dimensions else {}

    def archive_then_import() -> DataFrame:
        archive_sync(spark, data_dir, warehouse.root)
        return run_importers(spark, data_dir, warehouse.root, build_hooks())

    if not is_file_tree(landing):
        deliveries, _ = run_concurrently(
            spark, archive_then_import, lambda: adopt_prescribing(data_dir, warehouse)
        )
        return deliveries, import_prescribing(landing, warehouse)
    archive_sync(spark, data_dir, warehouse.root)
    bootstrap_warehouse(data_dir, warehouse)
    use_age_bands = age_bands or band_counts_table(warehouse).exists()
    list_weights = load(spark, data_dir, "list_weights") if use_age_bands else None
    file_deliveries, extract_outcome = import_landing_tree(
        landing, warehouse, layouts=layouts, list_weights=list_weights
    )
    outcome = import_zipped_months(landing, warehouse, extract_outcome)
    if _resolve_input_dir(data_dir, warehouse) != data_dir:
        tables = (*_LANDED_TABLES, "list_weights")
        run_concurrently(
            spark,
            *(partial(_merge_input, table, data_dir, warehouse) for table in tables),
        )
    table_deliveries = import_feeds(
        load_table_feeds(spark, data_dir, as_files=False), warehouse, build_hooks()
    )
    return (
        table_deliveries.unionByName(file_deliveries.select(table_deliveries.columns)),
        outcome,
    )


def publish_metrics(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run the publishing stage of the update, and return the headline metrics."""
    # Assign versions to newly loaded months up front, so that both concurrent refreshes record the same ones.
    prescribing_table(warehouse).versions()
    summary, measures, series = run_concurrently(
        warehouse.spark,
        lambda: _publish_summaries(warehouse),
        lambda: _publish_measures(data_dir, warehouse),
        lambda: _publish_check_series(warehouse),
    )
    return summary.unionByName(measures).unionByName(series)


def _resolve_input_dir(data_dir: str, warehouse: Warehouse) -> str:
    """Return the directory to read dimension tables from: `data_dir`, or the merged inputs if imported files extend it."""
    spark = warehouse.spark
    has_imports = any(
        files.exists(spark, get_table_path(warehouse.root, table))
        for table in _LANDED_TABLES
    )
    is_separate_dir = files.qualify_path(spark, data_dir) != files.qualify_path(
        spark, warehouse.root
    )
    return (
        warehouse.path("inputs")
        if has_imports
        and is_separate_dir
        and is_file_tree(resolve_landing_path(spark, data_dir))
        else data_dir
    )


def _merge_input(table: str, data_dir: str, warehouse: Warehouse) -> None:
    """Write a table's imported rows plus the data directory's rows for all other deliveries, keeping row IDs unique."""
    base_df, imported_df = (
        load_or_empty(warehouse.spark, directory, table)
        for directory in (data_dir, warehouse.root)
    )
    delivery_keys = [
        name for name in ("source_id", "folder") if name in base_df.columns
    ]
    retained_df = base_df.join(
        imported_df.select(delivery_keys).distinct(), delivery_keys, "left_anti"
    )
    renumbered_df = imported_df.withColumn(
        "row_id", col("row_id") + (base_df.agg(F.max("row_id")).first()[0] or 0)
    )
    warehouse.publish(f"inputs/{table}.parquet", retained_df.unionByName(renumbered_df))


def _build_dimension_hooks(
    data_dir: str, warehouse: Warehouse
) -> dict[str, ImportHooks]:
    """Return the post-import hooks that refresh the dimension tables, keyed by source ID."""
    spark = warehouse.spark
    input_dir = _resolve_input_dir(data_dir, warehouse)

    def bind_job(job_fn: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        return partial(job_fn, spark, input_dir, warehouse.root)

    def import_downloaded_boundaries() -> None:
        if files.exists(spark, get_table_path(data_dir, "downloads")):
            geography.ccg_boundaries(spark, data_dir, warehouse.root)

    def refresh_chemicals() -> DataFrame:
        if is_file_tree(resolve_landing_path(spark, data_dir)):
            return drugs.import_chemicals(
                chemical_lines_table(warehouse).read(), warehouse
            )
        return drugs.chemical_dimension(spark, data_dir, warehouse.root)

    jobs_by_source = {
        "bnf_codes": [bind_job(drugs.bnf_codes_import)],
        "adqs": [lambda: drugs.import_adqs(load(spark, input_dir, "adqs"), warehouse)],
        "ccg_details": [import_downloaded_boundaries, bind_job(ccgs.ccg_dimension)],
        "practice_details": [bind_job(practices.practice_dimension)],
        "nhs_postcode_file": [bind_job(geography.geocode_practices)],
        "prescribing_metadata": [
            refresh_chemicals,
            bind_job(practices.practice_history),
        ],
        "dispensing_practices": [bind_job(dispensing.dispensing_status)],
    }
    return {
        source_id: ImportHooks(after=jobs) for source_id, jobs in jobs_by_source.items()
    }


def _to_headline_rows(df: DataFrame, kind: str, name: str, value: str) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        col(name).alias("name"),
        "month",
        col(value).cast("double").alias("value"),
    )


def _publish_summaries(warehouse: Warehouse) -> DataFrame:
    summaries = summaries_table(warehouse)
    summaries.refresh(prescribing_table(warehouse), hierarchy_totals)
    totals = summaries.read().filter("code_level = 'all' AND org_level = 'all'")
    return _to_headline_rows(totals, "summary", name="code_level", value="actual_cost")


def _publish_statistics(input_dir: str, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    if not band_counts_table(warehouse).exists():
        return weighted_list_size(spark, input_dir, warehouse.root)
    sizes = compute_monthly_band_sizes(
        warehouse,
        load(spark, input_dir, "list_sizes"),
        load(spark, input_dir, "list_weights"),
    )
    return warehouse.publish("practice_statistics", sizes)


def _publish_measures(data_dir: str, warehouse: Warehouse) -> DataFrame:
    measures = load_measures(load(warehouse.spark, data_dir, "measure_defs"))
    practice_statistics = _publish_statistics(
        _resolve_input_dir(data_dir, warehouse), warehouse
    )
    practice_values = refresh_values(
        prescribing_table(warehouse), measures, practice_statistics, warehouse
    )
    return _to_headline_rows(
        with_calc_value(aggregate_national(practice_values)),
        "measure",
        name="measure_id",
        value="calc_value",
    )


def _publish_check_series(warehouse: Warehouse) -> DataFrame:
    last_loaded_month = get_last_loaded_month(log_table(warehouse).read())
    if last_loaded_month is None:
        return empty(warehouse.spark, _HEADLINE_SCHEMA)
    series = checkpoint(
        compute_named_series(
            prescribing_table(warehouse).read(), CHECK_SERIES, last_loaded_month
        )
    )
    write_expectations(series, last_loaded_month, warehouse.path("expectations"))
    return _to_headline_rows(series, "series", name="series", value="actual_cost")
