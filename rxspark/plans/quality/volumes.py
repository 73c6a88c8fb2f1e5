"""Volume checks on the prescribing table that detect partial, missing or duplicate loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    lit,
    median,
    when,
)

from rxspark.functions import months
from rxspark.functions.amounts import MONEY_TOTAL_TYPE, row_count
from rxspark.runtime import checkpoint
from rxspark.sources.tables import load

# Number of months on each side of a month that form its baseline.
NEIGHBOUR_MONTHS = 3


def check_monthly_volumes(prescribing: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Compare the row count of each month in the table's date range with the median of its loaded neighbours.

    `status` is 'missing' if the month has no rows, 'low' or 'high' if the count deviates from the median
    by more than the fraction `tolerance`, and 'ok' otherwise.
    """
    counts = checkpoint(prescribing.groupBy("month").agg(row_count()))
    calendar = counts.agg(
        explode(months.between(F.min("month"), F.max("month"))).alias("month")
    )
    offsets = [
        offset for offset in range(-NEIGHBOUR_MONTHS, NEIGHBOUR_MONTHS + 1) if offset
    ]
    baseline = (
        counts.withColumn("offset", explode(lit(offsets)))
        .groupBy(add_months("month", col("offset")).alias("month"))
        .agg(median("row_count").alias("usual_rows"))
    )
    actual_count = col("row_count")
    baseline_count = col("usual_rows")
    status = (
        when(actual_count == 0, "missing")
        .when(actual_count < baseline_count * (1 - tolerance), "low")
        .when(actual_count > baseline_count * (1 + tolerance), "high")
        .otherwise("ok")
    )
    comparison = (
        calendar.join(counts, "month", "left")
        .fillna(0, "row_count")
        .join(baseline, "month", "left")
    )
    return comparison.withColumn("status", status)


def summarize_duplicates(prescribing: DataFrame) -> DataFrame:
    """Aggregate duplicate rows (identical to an earlier row except for `id`) by month and practice.

    Reports do not deduplicate these rows, since they may be legitimate. This measures the potential overcount.
    """
    duplicate_counts = prescribing.groupBy(*prescribing.drop("id").columns).agg(
        (count("*") - 1).alias("surplus")
    )
    return (
        duplicate_counts.filter("surplus > 0")
        .groupBy("month", "practice")
        .agg(
            F.sum("surplus").alias("surplus_rows"),
            F.sum(expr("surplus * items")).alias("surplus_items"),
            F.sum(expr("surplus * actual_cost"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("surplus_cost"),
        )
    )


def month_volume_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.25
) -> DataFrame:
    """Flag months whose row count is far below or above that of the surrounding months."""
    return check_monthly_volumes(load(spark, data_dir, "prescribing"), tolerance)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, items and cost that may be double-counted, by month and practice."""
    return summarize_duplicates(load(spark, data_dir, "prescribing"))
