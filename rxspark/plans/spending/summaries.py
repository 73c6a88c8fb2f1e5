"""Materialized summary tables that let reports avoid scanning the prescribing table."""

import math
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit

from rxspark.functions import drug_codes
from rxspark.functions.amounts import (
    MONEY_TOTAL_TYPE,
    SPENDING_COLUMNS,
    row_count,
    sum_columns,
)
from rxspark.functions.rows import explode_rows
from rxspark.operators.subtotals import compute_subtotals
from rxspark.plans.ingest.prescribing import (
    bootstrap_warehouse,
    import_prescribing,
    prescribing_table,
)
from rxspark.sources.landing import resolve_landing_path
from rxspark.sources.storage import MonthlyTable, Warehouse
from rxspark.sources.tables import load

CODE_LEVELS = ("all", "chapter", "section", "chemical", "presentation")
ORG_LEVELS = ("all", "ccg", "practice")
LEVEL_PAIRS = [
    pair
    for pair in product(CODE_LEVELS, ORG_LEVELS)
    if pair != ("presentation", "practice")
]

# Target number of prescribing rows whose subtotals each task rolls up and sorts.
ROWS_PER_TASK = 400_000

AMOUNTS_SCHEMA = (
    "row_count bigint, items bigint, actual_cost decimal(28,5), quantity bigint"
)
SECTION_TOTALS_SCHEMA = f"month date, pct string, section string, {AMOUNTS_SCHEMA}"
_SUMMARIES_SCHEMA = f"month date, code_level string, code string, org_level string, org string, {AMOUNTS_SCHEMA}"

_AMOUNT_COLUMNS = ("row_count", *SPENDING_COLUMNS)


def hierarchy_totals(prescribing: DataFrame) -> DataFrame:
    """Aggregate monthly totals for every combination of drug level and organisation level.

    Presentation by practice is excluded because it would be as large as the source table.

    Each organisation level is pre-aggregated map-side at its finest drug level, which limits even the
    largest organisation to one row per drug in each chunk. A single range shuffle then serves both the
    rollup to coarser levels and the write: it splits a large month across several tasks, and leaves
    each task only a few month partitions to write.
    """
    grouping_sets = [
        ("month", "bnf_code"),
        ("month", "pct", "bnf_code"),
        ("month", "practice", "chemical"),
    ]
    amounts = {
        "row_count": lit(1).cast("bigint"),
        "actual_cost": col("actual_cost").cast(MONEY_TOTAL_TYPE),
    }
    detail_rows = prescribing.withColumns(
        {"chemical": drug_codes.truncate_to_level("chemical"), **amounts}
    )
    subtotals = compute_subtotals(detail_rows, grouping_sets, _AMOUNT_COLUMNS).select(
        "month",
        get(lit(list(ORG_LEVELS)), "grouping").alias("org_level"),
        get(array(lit(""), "pct", "practice"), "grouping").alias("org"),
        coalesce("bnf_code", "chemical").alias("bnf_code"),
        *_AMOUNT_COLUMNS,
    )
    return (
        subtotals.repartitionByRange(
            _estimate_partition_count(prescribing), "month", "org_level", "org"
        )
        .select(
            "*",
            explode_rows(
                {"code_level": level, "code": _code(level)} for level in CODE_LEVELS
            ),
        )
        .filter("NOT (code_level = 'presentation' AND org_level = 'practice')")
        .groupBy("month", "code_level", "code", "org_level", "org")
        .agg(*sum_columns(*_AMOUNT_COLUMNS))
    )


def summaries_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table that stores `hierarchy_totals`.

    It is partitioned by month and sorted by level pair, so filters on either skip most of the data. Within
    a pair, rows are clustered by drug code because similar amounts compress well.
    """
    sort_columns = ["code_level", "org_level", "code", "org"]
    options = {"compression": "zstd"}
    return warehouse.monthly_table(
        "summaries", _SUMMARIES_SCHEMA, sort_columns, rebalance=False, options=options
    )


class CurrentSummaries(NamedTuple):
    """The summary `rows` that are in sync with the prescribing table, and the table's remaining `stale` months."""

    rows: DataFrame
    stale: list[date]


def get_current_summaries(warehouse: Warehouse) -> CurrentSummaries | None:
    """Return the warehouse's up-to-date summaries, or None if there are none. Checks version metadata only."""
    prescribing = prescribing_table(warehouse)
    summaries = summaries_table(warehouse)
    if not (current_months := summaries.current_months(prescribing)):
        return None
    return CurrentSummaries(
        summaries.read_months(current_months),
        sorted(set(prescribing.months()).difference(current_months)),
    )


def find_covering_level(prefix_length: int, org_level: str) -> str | None:
    """Return the coarsest code level that can be aggregated to prefix totals at the given organisation level."""
    lengths = {
        "all": 0,
        **drug_codes.LEVEL_PREFIX_LENGTHS,
        "presentation": prefix_length,
    }
    return next(
        (
            code
            for code, org in LEVEL_PAIRS
            if org == org_level and lengths[code] >= prefix_length
        ),
        None,
    )


def section_totals(prescribing: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by month, CCG and drug section."""
    section = drug_codes.truncate_to_level("section").alias("section")
    return prescribing.groupBy("month", "pct", section).agg(
        row_count(), *sum_columns(*SPENDING_COLUMNS)
    )


def section_summary_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table that stores `section_totals`."""
    return warehouse.monthly_table("section_summary", SECTION_TOTALS_SCHEMA)


def _estimate_partition_count(prescribing: DataFrame) -> int:
    """Size the rollup by row count. AQE uses shuffle bytes, but the data expands many times within each task."""
    parallelism = prescribing.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(prescribing.count() / ROWS_PER_TASK))


def _code(level: str) -> Column:
    return lit("") if level == "all" else drug_codes.truncate_to_level(level)


def summary_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored monthly totals at each level of the drug and organisation hierarchies."""
    table = summaries_table(Warehouse(spark, output_dir))
    table.replace(hierarchy_totals(load(spark, data_dir, "prescribing")))
    return table.read()


def summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the pending months and incrementally refresh the section summary for those months only.

    `refreshed` flags the months recomputed by the most recent run that had any to recompute.
    """
    warehouse = Warehouse(spark, output_dir)
    prescribing = prescribing_table(warehouse)
    summary = section_summary_table(warehouse)
    bootstrap_warehouse(data_dir, warehouse)
    summary.build(prescribing, section_totals)
    import_prescribing(resolve_landing_path(spark, data_dir), warehouse)
    summary.refresh(prescribing, section_totals)
    return summary.read().withColumn(
        "refreshed", col("month").isin(summary.last_refreshed())
    )
