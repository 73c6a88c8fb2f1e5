"""Identify practices that also dispense drugs. The source list has names and addresses but no practice codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, when

from rxspark.functions import text
from rxspark.functions.amounts import safe_divide, sum_columns
from rxspark.operators.ranking import with_position
from rxspark.plans.dimensions.practices import (
    DISPENSING_COLUMNS,
    get_current_practices,
    import_practices,
)
from rxspark.plans.measures.population import cost_per_patient
from rxspark.runtime import checkpoint, run_concurrently
from rxspark.sources.importers import DISPENSING_LIST
from rxspark.sources.storage import Warehouse
from rxspark.sources.tables import load

_JOIN_KEY = ["_name", "_postcode"]


def get_latest_dispensing_list(org_records_df: DataFrame) -> DataFrame:
    """Return the entries of the latest dispensing list."""
    entries_df = org_records_df.filter(col("source_id") == DISPENSING_LIST)
    latest_folder = entries_df.agg(F.max("folder")).first()[0]
    return entries_df.filter(col("folder") == latest_folder).select(
        "row_id", "name", "address", "postcode", "gp_count"
    )


def match_entries(entries_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Count the practices that match each distinct entry on normalised name and postcode.

    Uses a union and one aggregation, so duplicate keys on both sides yield one row without join fan-out.
    """
    entry_keys_df = _with_join_key(entries_df).select(*_JOIN_KEY, "row_id", "gp_count")
    practice_keys_df = (
        _with_join_key(practices_df).select(*_JOIN_KEY, "practice").dropna()
    )
    return (
        entry_keys_df.unionByName(practice_keys_df, allowMissingColumns=True)
        .groupBy(*_JOIN_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            F.max("gp_count").alias("gp_count"),
            count("practice").alias("practices"),
        )
        .filter("row_id IS NOT NULL")
    )


def flag_practices(practices_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Set `dispensing` and `gp_count` from `match_entries`; practices that match the same entry are `ambiguous`."""
    joined_df = _with_join_key(practices_df.drop(*DISPENSING_COLUMNS)).join(
        matches_df.drop("row_id"), _JOIN_KEY, "left"
    )
    flag_cols = {
        "dispensing": isnotnull("practices"),
        "ambiguous": expr("coalesce(practices > 1, false)"),
    }
    return joined_df.withColumns(flag_cols).drop(*_JOIN_KEY, "practices")


def compare_costs(costs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Compare dispensing and non-dispensing practices monthly by overall and exact median cost per weighted patient."""
    flagged_costs_df = costs_df.filter("astro_pu > 0").join(
        flags_df.select("practice", "dispensing"), "practice"
    )
    flagged_costs_df = flagged_costs_df.select(
        "month",
        "dispensing",
        "practice",
        "actual_cost",
        "astro_pu",
        "cost_per_astro_pu",
    )
    numbered_df = with_position(
        flagged_costs_df, ["month", "dispensing"], ["cost_per_astro_pu", "practice"]
    )
    is_median_row = expr("abs(2 * position - group_size - 1) <= 1")
    return numbered_df.groupBy("month", "dispensing").agg(
        count("*").alias("practices"),
        *sum_columns("actual_cost"),
        F.sum("astro_pu").cast("decimal(28,2)").alias("astro_pu"),
        safe_divide(F.sum("actual_cost"), F.sum("astro_pu")).alias("cost_per_astro_pu"),
        avg(when(is_median_row, col("cost_per_astro_pu"))).alias(
            "median_cost_per_astro_pu"
        ),
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_name": text.name_key("name"), "_postcode": text.postcode_key("postcode")}
    )


def dispensing_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag dispensing practices in the practice table, and report unmatched or ambiguous entries."""
    warehouse = Warehouse(spark, output_dir)
    org_records_df = load(spark, data_dir, "org_records")
    table = import_practices(org_records_df, warehouse)
    matches_df = checkpoint(
        match_entries(get_latest_dispensing_list(org_records_df), table.read())
    )
    unresolved_df = matches_df.filter("practices != 1").selectExpr(
        "row_id",
        "_name AS name",
        "_postcode AS postcode",
        "if(practices = 0, 'unmatched', 'ambiguous') AS problem",
    )
    run_concurrently(
        spark,
        lambda: table.update(
            lambda practices_df: flag_practices(practices_df, matches_df)
        ),
        lambda: warehouse.report("doubtful_dispensing_entries", unresolved_df),
    )
    return table.read().select("practice", *DISPENSING_COLUMNS)


def dispensing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cost per weighted patient between dispensing and non-dispensing practices."""
    org_records_df = load(spark, data_dir, "org_records")
    practices_df = get_current_practices(org_records_df).select(
        "practice", "name", "postcode"
    )
    matches_df = checkpoint(
        match_entries(get_latest_dispensing_list(org_records_df), practices_df)
    )
    return compare_costs(
        cost_per_patient(spark, data_dir), flag_practices(practices_df, matches_df)
    )
