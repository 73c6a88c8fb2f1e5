"""Spending attributed to each practice's current CCG or historical postcode.

The prescribing table is pre-aggregated by practice and month before any join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, year

from rxspark.functions import months, text
from rxspark.functions.amounts import MONEY_TOTAL_TYPE, sum_where, sum_columns
from rxspark.operators.asof import asof_join
from rxspark.operators.newest import ARRIVAL_ORDER, get_latest_records
from rxspark.plans.dimensions.geography import get_latest_postcode_locations
from rxspark.sources.importers import ADDRESS_FILES, PRACTICE_REGISTER
from rxspark.sources.tables import load

UNASSIGNED = "unassigned"


def aggregate_by_current_ccg(
    prescribing: DataFrame, org_records: DataFrame
) -> DataFrame:
    """Aggregate monthly spending by each practice's current CCG.

    `moved_cost` is the cost originally recorded under a different CCG. Practices with no CCG in the
    register are grouped under 'unassigned', so monthly totals are preserved.
    """
    register = org_records.filter(col("source_id") == PRACTICE_REGISTER).select(
        col("code").alias("practice"),
        text.trim_to_null("ccg").alias("ccg"),
        *ARRIVAL_ORDER,
    )
    monthly_totals = prescribing.groupBy("practice", "pct", "month").agg(
        *sum_columns("items", "actual_cost")
    )
    return (
        monthly_totals.join(
            get_latest_records(register, ["practice"]), "practice", "left"
        )
        .fillna(UNASSIGNED, "ccg")
        .groupBy("ccg", "month")
        .agg(
            count_distinct("practice").alias("practices"),
            *sum_columns("items", "actual_cost"),
            sum_where(expr("pct != ccg"), "actual_cost")
            .cast(MONEY_TOTAL_TYPE)
            .alias("moved_cost"),
        )
    )


def aggregate_by_historical_postcode(
    prescribing: DataFrame, org_records: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Aggregate yearly spending by the postcode in each practice's latest address file as of the prescribing month.

    Spending with no matching address is kept under an empty postcode.
    """
    addresses = org_records.filter(
        (col("source_id") == ADDRESS_FILES) & col("code").isNotNull()
    ).select(
        col("code").alias("practice"),
        text.postcode_key("postcode").alias("postcode_key"),
        *ARRIVAL_ORDER,
    )
    monthly_totals = prescribing.groupBy("practice", "month").agg(
        *sum_columns("items", "actual_cost")
    )
    with_postcodes = asof_join(
        monthly_totals.withColumn("folder", months.format_month_folder("month")),
        get_latest_records(addresses, ["practice", "folder"]),
        key="practice",
        time="folder",
    )
    yearly_totals = (
        with_postcodes.fillna("", "postcode_key")
        .groupBy(year("month").alias("year"), "postcode_key")
        .agg(
            count_distinct("practice").alias("practices"),
            *sum_columns("items", "actual_cost"),
        )
    )
    return yearly_totals.join(
        get_latest_postcode_locations(postcodes), "postcode_key", "left"
    ).select(*yearly_totals.columns, "lon", "lat")


def spending_by_current_ccg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical spending by current CCG membership, including the cost recorded under other CCGs."""
    return aggregate_by_current_ccg(
        load(spark, data_dir, "prescribing"), load(spark, data_dir, "org_records")
    )


def spending_by_historic_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly spending by each practice's postcode at the time, with coordinates for mapping."""
    return aggregate_by_historical_postcode(
        load(spark, data_dir, "prescribing"),
        load(spark, data_dir, "org_records"),
        load(spark, data_dir, "postcodes"),
    )
