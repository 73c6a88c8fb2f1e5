"""Monthly release pipeline: run the update, warehouse copy and checks, and report an overall status for a scheduler."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, expr

from rxspark.plans.ingest.dimension_files import LAYOUTS, override_layouts
from rxspark.plans.ingest.ledger import get_last_loaded_month, log_table
from rxspark.plans.ingest.monthly import import_landed_data, publish_metrics
from rxspark.plans.ingest.prescribing import ImportOutcome, prescribing_table
from rxspark.plans.ingest.uploads import warehouse_upload
from rxspark.plans.measures.values import values_table
from rxspark.plans.quality import smoke
from rxspark.plans.quality.completeness import freshness
from rxspark.plans.spending.series import CHECK_SERIES, compute_named_series
from rxspark.runtime import run_concurrently
from rxspark.sources import files
from rxspark.sources.importers import PRESCRIBING
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "stage string, name string, status string, figure bigint, anchor date"

# Takes the updated table and its anchor month, and returns the check series as served to users,
# in the schema of `smoke.read_served_series`.
SeriesProvider = Callable[[DataFrame, date], DataFrame]


class StageResult(NamedTuple):
    """One row of the stage report."""

    stage: str
    name: str
    status: str
    figure: int | None = None


def monthly_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: bool = False,
    copy: bool = True,
    checks: bool = True,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    schemas: Mapping[str, str] | None = None,
    serve: SeriesProvider | None = None,
    fields: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    age_bands: bool = False,
) -> DataFrame:
    """Run the monthly update, warehouse copy and checks, and report whether the month can be released.

    If `jdbc_url` is set, the application's tables are copied after the imports and before the measures.
    Smoke tests validate the responses saved under `<data_dir>/served`, falling back to the stored table
    up to the anchor month. A failed stage does not stop later stages. `fields`, `headers` and `age_bands`
    describe landed dimension files. A source fails if its log is invalid or a dimension folder is rejected.

    The result, also written as the `release` report, has a `status` of 'passed', 'failed' or 'skipped'
    for each source ('import'), pending folder ('load'), the 'copy', each check series ('smoke'), each
    measure ('freshness') and the overall 'release', which fails if any other row fails or no month is
    loaded. Depending on the stage, `figure` is a folder's row count, a test's mismatch count, a measure's
    lag in months, or the total number of failures. `anchor` is the most recently loaded month.
    """
    warehouse = Warehouse(spark, output_dir)
    deliveries, outcome = import_landed_data(
        data_dir,
        warehouse,
        dimensions,
        override_layouts(LAYOUTS, fields, headers),
        age_bands,
    )
    is_import_ok = expr(
        f"status != 'log_error' AND (status != 'refused' OR source_id = '{PRESCRIBING}')"
    )
    source_statuses = deliveries.groupBy("source_id").agg(every(is_import_ok)).collect()
    results = [
        StageResult("import", source_id, _format_status(passed))
        for source_id, passed in sorted(source_statuses)
    ]
    results += _get_load_results(outcome)

    def copy_tables() -> list[StageResult]:
        if not (copy and jdbc_url):
            return [StageResult("copy", "warehouse", "skipped")]
        warehouse_upload(spark, jdbc_url, warehouse.root, jdbc_properties, schemas)
        return [StageResult("copy", "warehouse", "passed")]

    results += _run_stage("copy", "warehouse", copy_tables)
    publish_metrics(data_dir, warehouse)

    anchor = get_last_loaded_month(log_table(warehouse).read())
    if checks and anchor:
        serve = serve or partial(_get_default_served_series, data_dir)
        smoke_results, freshness_results = run_concurrently(
            spark,
            partial(
                _run_stage,
                "smoke",
                "all",
                partial(_run_smoke_tests, warehouse, anchor, serve),
            ),
            partial(
                _run_stage,
                "freshness",
                "all",
                partial(_check_freshness, data_dir, warehouse, anchor),
            ),
        )
        results += smoke_results + freshness_results
    failure_count = sum(result.status == "failed" for result in results)
    results.append(
        StageResult(
            "release",
            "all",
            _format_status(anchor is not None and not failure_count),
            failure_count,
        )
    )
    report = create_literal_df(
        spark, [(*result, anchor) for result in results], _REPORT_SCHEMA
    )
    return warehouse.report("release", report.coalesce(1))


def _format_status(passed: bool) -> str:
    return "passed" if passed else "failed"


def _run_stage(
    stage: str, name: str, run: Callable[[], list[StageResult]]
) -> list[StageResult]:
    """Run a stage. On a Spark error, such as a database outage, log the exception and return a failed result."""
    try:
        return run()
    except (PySparkException, Py4JJavaError):
        logger.exception("The stage %s could not be finished", stage)
        return [StageResult(stage, name, "failed")]


def _get_load_results(outcome: ImportOutcome) -> list[StageResult]:
    unloaded_statuses = {outcome.refused_folder: "failed"}
    return [
        StageResult(
            "load",
            folder,
            unloaded_statuses.get(folder, "skipped") if row_count is None else "passed",
            row_count,
        )
        for folder, row_count in outcome.folders.items()
    ]


def _get_default_served_series(
    data_dir: str, prescribing: DataFrame, anchor: date
) -> DataFrame:
    if files.exists(prescribing.sparkSession, served_path := f"{data_dir}/served"):
        return smoke.read_served_series(prescribing.sparkSession, served_path)
    return smoke.to_served_format(
        compute_named_series(
            prescribing.filter(col("month") <= anchor), CHECK_SERIES, anchor
        )
    )


def _run_smoke_tests(
    warehouse: Warehouse, anchor: date, serve: SeriesProvider
) -> list[StageResult]:
    expected = smoke.read_expectations(warehouse.spark, warehouse.path("expectations"))
    tests = smoke.evaluate_smoke_tests(
        serve(prescribing_table(warehouse).read(), anchor), expected
    ).collect()
    return sorted(
        StageResult(
            "smoke", test.test_name, _format_status(test.passed), test.mismatches
        )
        for test in tests
    )


def _check_freshness(
    data_dir: str, warehouse: Warehouse, anchor: date
) -> list[StageResult]:
    definitions = load(warehouse.spark, data_dir, "measure_defs")
    measures = freshness(values_table(warehouse).read(), definitions, anchor).collect()
    return sorted(
        StageResult(
            "freshness", row.measure_id, _format_status(row.fresh), row.months_behind
        )
        for row in measures
    )
