"""Batch processing of spending requests using the summary tables and a single scan of the prescribing table.

A request has `codes` (drug code prefixes), an `org_type` of 'all', 'ccg' or 'practice', the `orgs` of
that type and an `anchor` month. Any other columns are labels. Rows with the same labels, type and anchor
are merged into one request, so a long list of organisations can be split across many rows.
"""

import logging
import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from rxspark.functions import drug_codes, months
from rxspark.functions.amounts import SPENDING_COLUMNS, fixed, sum_columns
from rxspark.functions.rows import explode_rows
from rxspark.plans.ingest.ledger import get_last_loaded_month
from rxspark.plans.ingest.prescribing import bootstrap_warehouse, prescribing_table
from rxspark.plans.spending.summaries import (
    CurrentSummaries,
    find_covering_level,
    get_current_summaries,
    hierarchy_totals,
    summaries_table,
)
from rxspark.runtime import broadcast_if_small, checkpoint, run_concurrently
from rxspark.sources.literals import create_literal_df
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load, load_or_empty

logger = logging.getLogger(__name__)

REQUEST_SCHEMA = "codes array<string>, org_type string, orgs array<string>, anchor date"

# The empty prefix matches every code.
ALL_DRUGS = ("",)

# SQL expression that identifies a row's organisation, for each organisation type.
ORG_COLUMNS = {"all": "'all'", "ccg": "pct", "practice": "practice"}

# Maximum number of distinct prefixes to push down as a scan filter.
_MAX_SCAN_PREFIXES = 1000


def compute_requested_series(
    prescribing: DataFrame,
    requests: DataFrame,
    summaries: CurrentSummaries | None = None,
) -> DataFrame:
    """Compute a monthly series per request and `org`, for the months after the anchor minus five years.

    Rows are pre-aggregated by each distinct requested prefix, so the work on the fact table does not
    grow with the number of requests. Each request then sums the totals for its own prefixes, dropping
    any covered by a shorter one to avoid double counting. Nulls match nothing.

    If `summaries` is given, each prefix is aggregated from the coarsest level that covers it. The fact table
    is then read only for stale months and for practice-level prefixes longer than a chemical code.
    """
    request_keys = [name for name in requests.columns if name not in ("codes", "orgs")]
    is_covered = "exists(codes, other -> other != code AND startswith(code, other))"
    exploded_requests = checkpoint(
        requests.filter(col("anchor").isNotNull() & col("org_type").isin(*ORG_COLUMNS))
        .withColumn(
            "org",
            expr("explode(if(org_type = 'all', array('all'), array_compact(orgs)))"),
        )
        .groupBy(*request_keys, "org")
        .agg(
            expr("array_distinct(array_compact(flatten(collect_set(codes)))) AS codes")
        )
        .select(
            *request_keys,
            "org",
            expr(f"explode(filter(codes, code -> NOT {is_covered})) AS _prefix"),
        )
    )
    grains = collect_set(struct("org_type", F.length("_prefix").alias("length")))
    (min_anchor, grains), prefixes = run_concurrently(
        requests.sparkSession,
        exploded_requests.agg(F.min("anchor"), grains).first,
        lambda: broadcast_if_small(exploded_requests.select("_prefix").distinct()),
    )
    scan_prefixes = [row[0] for row in prefixes.take(_MAX_SCAN_PREFIXES + 1)]
    scope = _RequestScope(
        min_anchor,
        sorted(grains),
        prefixes,
        scan_prefixes if len(scan_prefixes) <= _MAX_SCAN_PREFIXES else None,
    )
    totals = (
        (
            _read_from_summaries(prescribing, summaries, scope)
            if summaries
            else _read_from_fact_table(prescribing, scope)
        )
        .groupBy("_prefix", "org_type", "org", "month")
        .agg(*sum_columns(*SPENDING_COLUMNS))
    )
    return (
        exploded_requests.join(totals, ["_prefix", "org_type", "org"])
        .filter(col("month") > add_months("anchor", -months.WINDOW_MONTHS))
        .groupBy(*request_keys, "org", "month")
        .agg(*sum_columns(*SPENDING_COLUMNS))
        .withColumn("actual_cost", fixed("actual_cost"))
    )


class _RequestScope(NamedTuple):
    """The combined scope of all requests: their (organisation type, prefix length) `kinds` and distinct `prefixes`."""

    earliest: date | None
    kinds: list[tuple[str, int]]
    prefixes: DataFrame
    listed: list[str] | None

    def narrow(self, df: DataFrame, code_column: str) -> DataFrame:
        """Filter to the date window and emit one row for each requested `_prefix` that matches the row's code."""
        df = df.filter(months.in_window(self.earliest) if self.earliest else lit(False))
        lengths = sorted({length for _, length in self.kinds} or {0})
        if self.listed is not None:
            df = df.filter(
                drug_codes.starts_with_any(
                    [prefix for prefix in self.listed if len(prefix) in lengths],
                    code_column,
                )
            )
        candidate_prefixes = array_distinct(
            array(*(substring(code_column, 1, length) for length in lengths))
        )
        return df.withColumn("_prefix", explode(candidate_prefixes)).join(
            self.prefixes, "_prefix", "left_semi"
        )


def _read_from_fact_table(prescribing: DataFrame, scope: _RequestScope) -> DataFrame:
    org_types = sorted({org_type for org_type, _ in scope.kinds} or {"all"})
    organisations = explode_rows(
        {"org_type": org_type, "org": expr(ORG_COLUMNS[org_type])}
        for org_type in org_types
    )
    return scope.narrow(prescribing, "bnf_code").select(
        "_prefix", "month", *SPENDING_COLUMNS, organisations
    )


def _read_from_summaries(
    prescribing: DataFrame, summaries: CurrentSummaries, scope: _RequestScope
) -> DataFrame:
    """Return the equivalent of `_read_from_fact_table`, using pre-aggregated rows where a summary level covers it."""

    def any_of(conditions: list[Column]) -> Column:
        return reduce(operator.or_, conditions, lit(False))

    level_filters = []
    grain_filters = []
    uncovered_grains = []
    prefix_length = F.length("_prefix")
    for org_type, length in scope.kinds:
        if level := find_covering_level(length, org_type):
            level_filters.append(
                (col("code_level") == level) & (col("org_level") == org_type)
            )
            grain_filters.append(level_filters[-1] & (prefix_length == length))
        else:
            uncovered_grains.append((org_type, length))
    summary_rows = scope.narrow(
        summaries.rows.filter(any_of(level_filters)), "code"
    ).filter(any_of(grain_filters))
    is_stale = col("month").isin(summaries.stale)
    detail_rows = _read_from_fact_table(
        prescribing.filter(~is_stale), scope._replace(kinds=uncovered_grains)
    )
    return (
        _read_from_fact_table(prescribing.filter(is_stale), scope)
        .union(
            detail_rows.filter(
                prefix_length.isin([length for _, length in uncovered_grains])
            )
        )
        .union(
            summary_rows.selectExpr(
                "_prefix",
                "month",
                *SPENDING_COLUMNS,
                "org_level",
                "if(org_level = 'all', 'all', org)",
            )
        )
    )


def process_requests(
    data_dir: str, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run requests against a data directory, defaulting a missing anchor to the last loaded month.

    Invalid requests ('no_anchor' or 'unknown_org_type') are written to the `unanswered_requests` report.
    """
    spark = warehouse.spark
    last_loaded_month = lit(
        get_last_loaded_month(load_or_empty(spark, data_dir, "import_log"))
    ).cast("date")
    requests = requests.withColumn("anchor", coalesce("anchor", last_loaded_month))
    is_known_type = col("org_type").isin(*ORG_COLUMNS)
    rejection_reason = when(isnull("anchor"), "no_anchor").when(
        ~is_known_type.eqNullSafe(True), "unknown_org_type"
    )
    invalid_requests = requests.withColumn("problem", rejection_reason).dropna(
        subset="problem"
    )
    unanswered, series = run_concurrently(
        spark,
        lambda: warehouse.report("unanswered_requests", invalid_requests),
        lambda: compute_requested_series(
            load(spark, data_dir, "prescribing"),
            requests,
            get_current_summaries(Warehouse(spark, data_dir)),
        ),
    )
    if not unanswered.isEmpty():
        logger.error(
            "Some requests were not answered; see the report unanswered_requests"
        )
    return series


def spending_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: str | None = None,
    codes: Sequence[str] = ALL_DRUGS,
    org_type: str = "all",
    orgs: Sequence[str] = (),
    anchor: date | None = None,
) -> DataFrame:
    """Compute spending series for the given drugs, organisations and anchor, or for a table of such requests.

    `requests` is the path to a Parquet table with the `REQUEST_SCHEMA` columns and optional labels. If it is
    omitted, the other options define a single request. A missing anchor defaults to the last loaded month.
    If the data directory is a warehouse, its summaries are used for every month in which they are up to date.
    """
    single_request = [(list(codes), org_type, list(orgs), anchor)]
    requests_df = (
        spark.read.parquet(requests)
        if requests
        else create_literal_df(spark, single_request, REQUEST_SCHEMA)
    )
    return process_requests(data_dir, requests_df, Warehouse(spark, output_dir))


def spending_from_summaries(
    spark: SparkSession, data_dir: str, requests: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a warehouse's summaries and use them to process a Parquet table of spending requests.

    A new warehouse is bootstrapped from the data directory. The refresh is incremental and recomputes only
    changed months, so this suits frequent requests.
    """
    warehouse = Warehouse(spark, output_dir)
    bootstrap_warehouse(data_dir, warehouse)
    summaries_table(warehouse).refresh(prescribing_table(warehouse), hierarchy_totals)
    return process_requests(warehouse.root, spark.read.parquet(requests), warehouse)
