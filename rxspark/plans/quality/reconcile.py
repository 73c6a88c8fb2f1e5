"""Reconcile the loaded table against the published extracts, which are delivered independently."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, struct, try_element_at

from rxspark.functions import months, paths
from rxspark.functions.amounts import (
    MONEY_TOTAL_TYPE,
    rounded_divide,
    percent,
    sum_where,
)
from rxspark.functions.rows import explode_rows
from rxspark.plans.measures.definitions import Measure, load_measures
from rxspark.plans.measures.population import load_weighted_sizes
from rxspark.plans.measures.values import compute_fractions, roll_up_by_quarter
from rxspark.plans.spending.series import Selection
from rxspark.runtime import checkpoint
from rxspark.sources.extracts import parse_extracts, read_published_lines
from rxspark.sources.landing import resolve_landing_path
from rxspark.sources.tables import load

# The default quarter for reconciling measures against independent figures.
RECONCILIATION_QUARTER = date(2015, 7, 1)


def compute_file_totals(lines: DataFrame, selection: Selection) -> DataFrame:
    """Sum each extract's valid lines for the 'all' and 'selected' scopes. Totals are 0 if no lines match."""
    scope_filters = {
        "all": col("valid"),
        "selected": col("valid") & selection.condition(),
    }
    metrics = {
        "line_count": lit(1),
        "cost": "actual_cost",
        "items": "items",
        "quantity": "quantity",
    }
    scope_totals = (
        {
            "scope": scope,
            **{name: sum_where(col(scope), metric) for name, metric in metrics.items()},
        }
        for scope in scope_filters
    )
    return (
        parse_extracts(lines, all_lines=True)
        .withColumns(scope_filters)
        .groupBy("path")
        .agg(explode_rows(scope_totals))
    )


def reconcile_with_table(lines: DataFrame, prescribing: DataFrame) -> DataFrame:
    """Compare the extracts' valid lines with the table by month and practice. Differences are loaded minus raw.

    Each line's month is taken from its folder. Only months with valid lines are read from the table
    and compared.
    """
    folder_month = months.from_folder(paths.folder("path"))
    raw_df = (
        parse_extracts(lines)
        .filter("valid")
        .withColumn("month", folder_month)
        .dropna(subset="month")
    )
    raw_totals_df = checkpoint(_aggregate_by_month_and_practice(raw_df, "raw"))
    # Safe to collect: there is only one row per month.
    raw_months = [
        row.month for row in raw_totals_df.select("month").distinct().collect()
    ]
    loaded_totals_df = _aggregate_by_month_and_practice(
        prescribing.filter(col("month").isin(raw_months)), "loaded"
    )
    return (
        raw_totals_df.join(loaded_totals_df, ["month", "practice"], "full")
        .fillna(0)
        .selectExpr(
            "month",
            "practice",
            "raw_rows",
            "loaded_rows",
            "loaded_items - raw_items AS items_diff",
            f"CAST(loaded_cost - raw_cost AS {MONEY_TOTAL_TYPE}) AS cost_diff",
            "loaded_quantity - raw_quantity AS quantity_diff",
        )
        .selectExpr(
            "*",
            "raw_rows = loaded_rows AND items_diff = 0 AND cost_diff = 0 AND quantity_diff = 0 AS agrees",
        )
    )


def compute_quarter_fractions(
    prescribing: DataFrame,
    measures: Sequence[Measure],
    weighted_sizes: DataFrame,
    quarter: date,
) -> DataFrame:
    """Compute each practice's measures for one quarter, reading only its three months."""
    in_quarter = col("month").between(quarter, months.shift_month(quarter, 2))
    return roll_up_by_quarter(
        compute_fractions(
            prescribing.filter(in_quarter), measures, weighted_sizes.filter(in_quarter)
        )
    )


def compare_measures(
    loaded: DataFrame, published: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Compare two tables of fractions by measure and practice, at the precision of the published figures.

    The status is 'match' if the numerators are equal, the denominators are equal when rounded to integers and
    the values are equal to the measure's decimal places. It is 'missing' if either table has no row.
    """
    scale_by_measure = create_map(
        *(lit(item) for m in measures for item in (m.measure_id, 100 * 10**m.places))
    )
    scale = try_element_at(scale_by_measure.cast("map<string,int>"), "measure_id")
    numerator = col("numerator")
    denominator = col("denominator")
    rounded_values = struct(
        numerator.cast("decimal(38,5)").alias("numerator"),
        denominator.cast("decimal(38,0)").alias("denominator"),
        rounded_divide(numerator * scale, denominator).alias("value"),
    )

    def select_comparison_columns(fractions: DataFrame, name: str) -> DataFrame:
        value = percent(numerator, denominator).alias(f"{name}_value")
        return fractions.select(
            "measure_id", "practice", value, rounded_values.alias(name)
        )

    status_sql = "CASE loaded = published WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'missing' END AS status"
    joined_df = select_comparison_columns(loaded, "loaded").join(
        select_comparison_columns(published, "published"),
        ["measure_id", "practice"],
        "full",
    )
    return joined_df.selectExpr(
        "measure_id", "practice", "loaded_value", "published_value", status_sql
    )


def _aggregate_by_month_and_practice(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("month", "practice").agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum("items").alias(f"{prefix}_items"),
        F.sum("actual_cost").alias(f"{prefix}_cost"),
        F.sum("quantity").alias(f"{prefix}_quantity"),
    )


def raw_file_totals(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = ("0304",),
    practices: Sequence[str] = ("A81015",),
) -> DataFrame:
    """Compute cost, item and quantity totals directly from each published extract, overall and for a selection."""
    lines = read_published_lines(spark, resolve_landing_path(spark, data_dir))
    return compute_file_totals(lines, Selection(prefixes=codes, practices=practices))


def raw_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published extracts with the prescribing table by month and practice."""
    lines = read_published_lines(spark, resolve_landing_path(spark, data_dir))
    return reconcile_with_table(lines, load(spark, data_dir, "prescribing"))


def reconcile_measures(
    spark: SparkSession, data_dir: str, quarter: date = RECONCILIATION_QUARTER
) -> DataFrame:
    """Compare each practice's measures for a quarter with the same measures derived from the published extracts."""
    measures = load_measures(load(spark, data_dir, "measure_defs"))
    weighted_sizes = load_weighted_sizes(spark, data_dir)
    extracts_df = parse_extracts(
        read_published_lines(spark, resolve_landing_path(spark, data_dir))
    ).filter("valid")
    loaded_df = compute_quarter_fractions(
        load(spark, data_dir, "prescribing"), measures, weighted_sizes, quarter
    )
    return compare_measures(
        loaded_df,
        compute_quarter_fractions(extracts_df, measures, weighted_sizes, quarter),
        measures,
    )
